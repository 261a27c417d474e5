"""DuckDB reference queries that the tests use to verify the evaluation jobs."""


def _roc_points_sql(scores_sql: str, group_cols: str) -> str:
    """Build a query for each group's ROC points from the (score, is_positive) rows given."""
    return f"""
    WITH steps AS (
        SELECT {group_cols}, score, count(*) FILTER (NOT is_positive) AS neg,
               count(*) FILTER (is_positive) AS pos
        FROM ({scores_sql}) GROUP BY ALL),
    points AS (
        SELECT {group_cols}, score AS threshold, (sum(neg) OVER falling)::BIGINT AS fp,
               (sum(pos) OVER falling)::BIGINT AS tp
        FROM steps WINDOW falling AS (PARTITION BY {group_cols} ORDER BY score DESC)
        QUALIFY row_number() OVER falling = 1
             OR [neg, pos] IS DISTINCT FROM lead([neg, pos]) OVER falling
        UNION ALL
        SELECT DISTINCT {group_cols}, NULL, 0, 0 FROM steps)
    SELECT {group_cols}, row_number() OVER (curve ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
           threshold, fp, tp, fp / nullif(max(fp) OVER curve, 0) AS fpr,
           tp / nullif(max(tp) OVER curve, 0) AS tpr
    FROM points WINDOW curve AS (PARTITION BY {group_cols})"""


def _auc_sql(scores_sql: str, group_cols: str) -> str:
    """Build a query for each group's AUC from its positives' midranks (Mann and Whitney, 1947)."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (is_positive) AS n_positive,
           count(*) FILTER (NOT is_positive) AS n_negative,
           (sum(twice_rank) FILTER (is_positive) - n_positive * (n_positive + 1))
               / nullif(2 * n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER rising + count(*) OVER rising AS twice_rank
        FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {group_cols} ORDER BY score))
    GROUP BY {group_cols}"""


def _is_finite_sql(vector_col: str) -> str:
    return f"list_bool_and([coalesce(isfinite(x), false) FOR x IN {vector_col}])"


RISK_TRUTH_PAIRS = """
    SELECT DISTINCT score_id, model_id, patient_id, probability, ahd AS actual,
           if(probability > 0.5, 'Yes', 'No') AS predicted, actual = predicted AS is_correct
    FROM risk_scores JOIN patients USING (patient_id)
    WHERE probability BETWEEN 0 AND 1 AND ahd IN ('No', 'Yes')"""

_RISK_ENTRIES = f"""
    SELECT model_id, probability AS score, actual = 'Yes' AS is_positive
    FROM ({RISK_TRUTH_PAIRS})"""

RISK_BINARY_RATES = f"""
    SELECT model_id,
           count(*) FILTER (actual = 'No' AND is_correct) AS tn,
           count(*) FILTER (actual = 'No' AND NOT is_correct) AS fp,
           count(*) FILTER (actual = 'Yes' AND NOT is_correct) AS fn,
           count(*) FILTER (actual = 'Yes' AND is_correct) AS tp,
           (tn + tp) / count(*) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
           tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS "precision",
           2 * "precision" * sensitivity / nullif("precision" + sensitivity, 0) AS f1
    FROM ({RISK_TRUTH_PAIRS}) GROUP BY model_id"""

RISK_CONFUSION_MATRIX = f"""
    SELECT model_id, unnest(['No', 'No', 'Yes', 'Yes']) AS actual,
           unnest(['No', 'Yes', 'No', 'Yes']) AS predicted, unnest([tn, fp, fn, tp]) AS n
    FROM ({RISK_BINARY_RATES})"""

RISK_CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_id, accuracy, unnest(['No', 'Yes']) AS line, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS claims, unnest([tn + fp, tp + fn]) AS support
        FROM ({RISK_BINARY_RATES})),
    classes AS (
        SELECT model_id, line, hits / greatest(claims, 1) AS "precision",
               hits / greatest(support, 1) AS recall,
               2 * hits / greatest(claims + support, 1) AS f1, support, accuracy
        FROM counts)
    SELECT * FROM classes
    UNION ALL
    SELECT model_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
           max(accuracy)
    FROM classes GROUP BY model_id
    UNION ALL
    SELECT model_id, 'weighted avg', weighted_avg("precision", support),
           weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT,
           max(accuracy)
    FROM classes GROUP BY model_id"""

RISK_ROC_CURVE = _roc_points_sql(_RISK_ENTRIES, "model_id")

RISK_MODEL_RANKING = f"""
    SELECT model_id, n_positive + n_negative AS n_cases, accuracy, auc,
           (row_number() OVER (ORDER BY accuracy DESC, auc DESC NULLS LAST, model_id))::INT
               AS place,
           place = 1 AS is_best
    FROM ({RISK_BINARY_RATES}) JOIN ({_auc_sql(_RISK_ENTRIES, "model_id")}) USING (model_id)"""

_VALID_SCORES = f"""
    SELECT * FROM crop_scores WHERE label >= 0 AND label < len(probs) AND {_is_finite_sql("probs")}"""

_CLASS_ENTRIES = f"""
    SELECT *, class_id = label AS is_positive
    FROM (
        SELECT score_id, model_id, label, unnest(range(len(probs)))::INT AS class_id,
               unnest(probs) AS score
        FROM ({_VALID_SCORES}))"""

TOP_K_ACCURACY = f"""
    SELECT model_id, count(*) AS n_rows, avg((place <= 1)::INT) AS accuracy,
           avg((place <= 5)::INT) AS top5_accuracy, avg((place <= 10)::INT) AS top10_accuracy
    FROM (
        SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY score DESC, class_id) AS place
        FROM ({_CLASS_ENTRIES}))
    WHERE is_positive GROUP BY model_id"""

CLASS_ROC = _roc_points_sql(_CLASS_ENTRIES, "model_id, class_id")

MICRO_ROC = _roc_points_sql(_CLASS_ENTRIES, "model_id")

CLASS_AUC = _auc_sql(_CLASS_ENTRIES, "model_id, class_id")

AUC_SUMMARY = f"""
    SELECT model_id, count(*)::INT AS n_classes, count(classes.auc)::INT AS n_scored_classes,
           max(pooled.auc) AS micro_auc, avg(classes.auc) AS macro_auc
    FROM ({CLASS_AUC}) classes JOIN ({_auc_sql(_CLASS_ENTRIES, "model_id")}) pooled USING (model_id)
    GROUP BY model_id"""

EXTREME_CLASSES = f"""
    WITH classes AS (SELECT * FROM ({CLASS_AUC}) WHERE auc IS NOT NULL)
    SELECT model_id, 'best' AS side,
           (row_number() OVER (PARTITION BY model_id ORDER BY auc DESC, class_id))::INT AS place,
           class_id, auc
    FROM classes QUALIFY place <= 5
    UNION ALL
    SELECT model_id, 'worst',
           (row_number() OVER (PARTITION BY model_id ORDER BY auc, class_id DESC))::INT AS place,
           class_id, auc
    FROM classes QUALIFY place <= 5"""

_LOG_PROBABILITIES = f"""
    WITH finite AS (
        SELECT *, list_max(logits)::DOUBLE AS peak FROM epoch_logits WHERE {_is_finite_sql("logits")}),
    totals AS (SELECT *, ln(list_sum([exp(x - peak) FOR x IN logits])) AS log_total FROM finite)
    SELECT *, [x - peak - log_total FOR x IN logits] AS log_probs,
           list_position(logits, list_max(logits)) - 1 AS predicted
    FROM totals"""

LOGITS_SOFTMAX = f"""
    SELECT run_id, epoch, sample_id, predicted, exp(-log_total) AS confidence,
           [exp(x) FOR x IN log_probs] AS probs
    FROM ({_LOG_PROBABILITIES})"""

EPOCH_METRICS = f"""
    SELECT run_id, epoch, split, count(*) AS n_rows,
           avg(-0.9 * log_probs[label + 1] - 0.1 * list_avg(log_probs)) AS loss,
           100 * count(*) FILTER (predicted = label) / count(*) AS accuracy_pct
    FROM ({_LOG_PROBABILITIES})
    WHERE split IN ('train', 'val') AND label >= 0 AND label < len(logits) GROUP BY ALL"""

EARLY_STOPPING = f"""
    WITH RECURSIVE epochs AS (
        SELECT run_id, epoch, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step,
               unnest(['loss', 'accuracy']) AS monitor, unnest([-loss, accuracy_pct]) AS merit
        FROM ({EPOCH_METRICS}) WHERE split = 'val'),
    walk AS (
        SELECT run_id, monitor, 0::BIGINT AS step, NULL::INT AS epoch, NULL::INT AS best_epoch,
               if(monitor = 'loss', '-inf'::DOUBLE, 0) AS best, 0 AS waited
        FROM epochs WHERE step = 1
        UNION ALL
        SELECT run_id, monitor, epochs.step, epochs.epoch,
               if(merit - best > 1e-9, epochs.epoch, best_epoch),
               if(merit - best > 1e-9, merit, best), if(merit - best > 1e-9, 0, waited + 1)
        FROM walk JOIN epochs USING (run_id, monitor)
        WHERE epochs.step = walk.step + 1 AND waited < 7)
    SELECT run_id, monitor, best_epoch, if(best_epoch IS NULL, NULL, abs(best)) AS best_value,
           epoch AS stop_epoch, waited = 7 AS stopped_early
    FROM walk QUALIFY step = max(step) OVER (PARTITION BY run_id, monitor)"""

"""DuckDB reference queries used to test the patient preprocessing jobs."""

# Parse each coded column as a finite decimal number and format it without a trailing '.0'.
_NORMALIZED_CODES = r"""
    CASE WHEN regexp_full_match(COLUMNS({codes})::VARCHAR,
                                ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(COLUMNS({codes}) AS DOUBLE))
         THEN regexp_replace((try_cast(COLUMNS({codes}) AS DOUBLE) + 0)::VARCHAR, '\.0$', '')
    END""".format(codes="['sex', 'fbs', 'rest_ecg', 'ex_ang', 'slope', 'ca']")

PATIENTS_CLEAN = f"""
    SELECT patient_id, age, sex, chest_pain, rest_bp, chol, fbs, rest_ecg, max_hr, ex_ang, oldpeak,
           slope, ca, thal, ahd, (ahd = 'Yes')::INT AS label
    FROM (SELECT * EXCLUDE (sex, fbs, rest_ecg, ex_ang, slope, ca), {_NORMALIZED_CODES} FROM patients)
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(oldpeak) AND ahd IN ('No', 'Yes')"""

PATIENTS_SPLIT = f"""
    WITH clean AS ({PATIENTS_CLEAN}),
    classes AS (
        SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, (n + 3) // 4 AS t
        FROM clean GROUP BY label),
    quotas AS (
        SELECT label, t * m // n + (
                   row_number() OVER (ORDER BY t * m % n DESC, label) <= t - sum(t * m // n) OVER ()
               )::INT AS quota
        FROM classes)
    SELECT patient_id, label,
           if(row_number() OVER (PARTITION BY label ORDER BY md5('42:split:' || patient_id))
              <= quota, 'test', 'train') AS split
    FROM clean JOIN quotas USING (label)"""

PATIENTS_FOLDS = f"""
    SELECT patient_id, label,
           ((row_number() OVER (ORDER BY label, md5('42:fold:' || patient_id)) - 1) % 5)::INT
               AS fold
    FROM ({PATIENTS_SPLIT}) WHERE split = 'train'"""

CLASS_WEIGHTS = f"""
    SELECT patient_id, label,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
               AS weight
    FROM ({PATIENTS_SPLIT}) WHERE split = 'train'"""

_NUMERIC_COLUMNS = "x FOR name IN (age, rest_bp, chol, max_hr, oldpeak)"
_CATEGORICAL_COLUMNS = (
    "own FOR name IN (sex, chest_pain, fbs, rest_ecg, ex_ang, slope, thal, ca)"
)

_COHORT = f"""
    SELECT * FROM ({PATIENTS_CLEAN}) JOIN ({PATIENTS_SPLIT}) USING (patient_id, label)"""

# Encode a ``records`` table with an ``id`` column, using the encoding fitted on the training set.
_FEATURES = f"""
    WITH train AS (SELECT * FROM ({_COHORT}) WHERE split = 'train'),
    scales AS (
        SELECT name, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation
        FROM train UNPIVOT ({_NUMERIC_COLUMNS}) GROUP BY name),
    levels AS (
        SELECT name, own AS level FROM train UNPIVOT ({_CATEGORICAL_COLUMNS}) GROUP BY name, own
        QUALIFY own > min(own) OVER (PARTITION BY name))
    SELECT id, 'num__' || name AS feature, (x - mean) / deviation AS value
    FROM records UNPIVOT ({_NUMERIC_COLUMNS}) JOIN scales USING (name)
    UNION ALL
    SELECT id, 'cat__' || name || '_' || level, (own IS NOT DISTINCT FROM level)::DOUBLE
    FROM records UNPIVOT INCLUDE NULLS ({_CATEGORICAL_COLUMNS}) JOIN levels USING (name)"""

PATIENTS_FEATURES = f"""
    WITH records AS (SELECT patient_id AS id, * FROM ({_COHORT}))
    SELECT patient_id, feature, split, value FROM ({_FEATURES}) JOIN records USING (id)"""

INTAKE_FEATURES = f"""
    WITH records AS (
        SELECT DISTINCT request_id AS id, age, rest_bp, chol, max_hr, oldpeak, chest_pain, thal,
               {_NORMALIZED_CODES}
        FROM patient_intake WHERE isfinite(oldpeak + age + rest_bp + chol + max_hr))
    SELECT id AS request_id, feature, value FROM ({_FEATURES})"""

# The test set is treated as a sixth fold, scored by a model fitted on the full training set.
NAIVE_BAYES_SEARCH = f"""
    WITH cells AS MATERIALIZED (
        SELECT patient_id, feature, value, split.label, coalesce(fold, 5) AS fold
        FROM ({PATIENTS_FEATURES}) JOIN ({PATIENTS_SPLIT}) split USING (patient_id)
        LEFT JOIN ({PATIENTS_FOLDS}) USING (patient_id)),
    candidates AS (SELECT n::INT AS candidate_no, 10 ** (n - 4) AS smoothing FROM range(1, 8) t(n)),
    models AS (
        SELECT held_out AS fold, feature, 2 * label - 1 AS side, count(*) AS n, avg(value) AS mean,
               var_pop(value) AS variance
        FROM cells JOIN range(6) t(held_out) ON fold NOT IN (held_out, 5) GROUP BY ALL),
    scores AS (
        SELECT candidate_no, fold, patient_id, label,
               round(2 * avg(side * ln(n)) - sum(side * (ln(variance + smoothing)
                     + (value - mean) ** 2 / (variance + smoothing))) / 2, 9) AS log_odds
        FROM cells JOIN models USING (fold, feature), candidates GROUP BY ALL),
    ranks AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank FROM scores
        WINDOW rising AS (PARTITION BY candidate_no, fold ORDER BY log_odds)),
    areas AS (
        SELECT candidate_no, fold, (sum(label * midrank) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM ranks GROUP BY ALL),
    means AS (
        SELECT candidate_no, smoothing, max(auc) FILTER (fold = 5) AS own_test_auc,
               if(count(auc) FILTER (fold < 5) = 5, avg(auc) FILTER (fold < 5), NULL) AS cv_auc
        FROM candidates LEFT JOIN areas USING (candidate_no) GROUP BY ALL)
    SELECT candidate_no, smoothing, cv_auc, is_best, if(is_best, own_test_auc, NULL) AS test_auc
    FROM (
        SELECT *, candidate_no IS NOT DISTINCT FROM (
            SELECT min(candidate_no) FROM means
            WHERE cv_auc >= (SELECT max(cv_auc) FROM means) - 1e-9) AS is_best
        FROM means)"""

"""DuckDB reference queries for the monitoring metrics, used to test the streaming jobs."""

from foldwise.plans.evaluation.sql import EPOCH_METRICS, RISK_BINARY_RATES

MODEL_RATES = f"SELECT model_id, tn, fp, fn, tp, accuracy FROM ({RISK_BINARY_RATES})"

LEARNING_CURVES = f"""
    SELECT run_id, epoch,
           coalesce(max(n_rows) FILTER (split = 'train'), 0) AS n_train,
           coalesce(max(n_rows) FILTER (split = 'val'), 0) AS n_val,
           max(loss) FILTER (split = 'train') AS train_loss,
           max(loss) FILTER (split = 'val') AS val_loss,
           max(accuracy_pct) FILTER (split = 'train') AS train_acc,
           max(accuracy_pct) FILTER (split = 'val') AS val_acc
    FROM ({EPOCH_METRICS}) GROUP BY run_id, epoch"""

"""Reference DuckDB SQL that independently computes the evaluation queries' expected results."""

SERVED_CTE = """served AS (
    SELECT * FROM (SELECT DISTINCT * FROM prediction_log) JOIN labelled_reviews USING (review_id)
    WHERE served_label IS NOT NULL
)"""

# Computes per-class metrics for each `subject` from a `pairs` CTE of actual (`truth`) and
# predicted (`answer`) labels.
PER_CLASS_CTE = """per_class AS (
    SELECT subject, class_label, sum(is_truth)::BIGINT AS support,
        sum(1 - is_truth)::BIGINT AS predicted, sum(is_right)::BIGINT AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        2 * correct / (support + predicted) AS f1_score
    FROM (
        SELECT subject, truth AS class_label, 1 AS is_truth, (truth = answer)::INT AS is_right
        FROM pairs
        UNION ALL SELECT subject, answer, 0, 0 FROM pairs
    ) GROUP BY subject, class_label
)"""

MACRO_AVERAGES = (
    'avg("precision") AS "precision", avg(recall) AS recall, avg(f1_score) AS f1_score'
)

_SERVED_PER_CLASS_CTES = f"""{SERVED_CTE},
pairs AS (SELECT model_name AS subject, sentiment_label AS truth, served_label AS answer
    FROM served),
{PER_CLASS_CTE}"""

_RUN_METRICS_CTES = """
run_values AS (
    SELECT run_id, experiment, run_name, started_at, entry_name AS metric, num_value AS metric_value
    FROM run_records JOIN tracked_runs USING (run_id)
    WHERE kind = 'metric' AND isfinite(num_value) AND run_status = 'FINISHED'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, entry_name ORDER BY logged_at DESC, record_id DESC) = 1
), scored AS (
    SELECT run_id, experiment, run_name, started_at,
        max(metric_value) FILTER (metric = 'precision') AS "precision",
        max(metric_value) FILTER (metric = 'recall') AS recall,
        max(metric_value) FILTER (metric = 'f1_score') AS f1_score
    FROM run_values GROUP BY ALL HAVING f1_score IS NOT NULL
)"""

CONFUSION_MATRIX = f"""
WITH {SERVED_CTE}
SELECT model_name, sentiment_label, served_label, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, sentiment_label) AS label_share
FROM served GROUP BY model_name, sentiment_label, served_label
"""

PER_CLASS_METRICS = f"""
WITH {_SERVED_PER_CLASS_CTES} SELECT subject AS model_name, * EXCLUDE (subject) FROM per_class
"""

MACRO_METRICS = f"""
WITH {_SERVED_PER_CLASS_CTES}
SELECT subject AS model_name, sum(support)::BIGINT AS pairs, count(*)::INT AS n_labels,
    {MACRO_AVERAGES}
FROM per_class GROUP BY subject
"""

MODEL_LEADERBOARD = f"""
WITH {_RUN_METRICS_CTES}
SELECT * EXCLUDE (started_at), (row_number() OVER (
    PARTITION BY experiment ORDER BY f1_score DESC, run_name NULLS LAST, run_id))::INT AS model_rank
FROM scored
"""

BEST_MODEL_VERSIONS = f"""
WITH {_RUN_METRICS_CTES}, improvements AS (
    SELECT * FROM scored
    QUALIFY coalesce(f1_score > max(f1_score) OVER (PARTITION BY experiment
        ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT experiment, (row_number() OVER in_time)::INT AS model_version, run_id, run_name, started_at,
    f1_score, if(lead(run_id) OVER in_time IS NULL, 'current', 'superseded') AS registry_tag
FROM improvements WINDOW in_time AS (PARTITION BY experiment ORDER BY started_at, run_id)
"""

VARIANT_COMPARISON = f"""
WITH {_RUN_METRICS_CTES}
SELECT run_name, count(*) AS runs, count(DISTINCT experiment) AS experiments,
    avg(f1_score) AS mean_f1, median(f1_score) AS median_f1, min(f1_score) AS min_f1,
    max(f1_score) AS max_f1, first(run_id ORDER BY f1_score DESC, run_id) AS best_run_id
FROM scored GROUP BY run_name
"""

HYPERPARAMETER_COMPARISON = f"""
WITH {_RUN_METRICS_CTES}, settings AS (
    SELECT run_id, entry_name AS param_name, try_cast(str_value AS DOUBLE) AS param_value
    FROM run_records WHERE kind = 'param'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, entry_name ORDER BY logged_at DESC, record_id DESC) = 1
)
SELECT string_split(run_name, '_')[1] AS model_family, param_name, param_value, count(*) AS runs,
    avg(f1_score) AS mean_f1, stddev_samp(f1_score) / sqrt(runs) AS standard_error,
    max(f1_score) AS max_f1
FROM scored JOIN settings USING (run_id) WHERE param_value IS NOT NULL
GROUP BY model_family, param_name, param_value
"""

STAGE_METRIC_CHANGES = f"""
WITH {_RUN_METRICS_CTES}
SELECT run_id, metric, experiment, run_name, started_at, metric_value,
    lag(metric_value) OVER (PARTITION BY experiment, run_name, metric ORDER BY started_at, run_id)
        AS previous_value,
    metric_value - previous_value AS value_change
FROM run_values WHERE run_name IN ('bronze', 'validation', 'silver', 'gold')
"""

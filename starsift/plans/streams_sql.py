"""Independent batch DuckDB SQL reference implementations of the streaming queries, used in tests."""

from starsift.plans.evaluation_sql import MACRO_AVERAGES, PER_CLASS_CTE, SERVED_CTE
from starsift.plans.ingestion_sql import (
    GOLD_COLUMNS,
    IS_COMPLETE,
    IS_USABLE,
    IS_VALID,
    LABEL,
    LATEST_DELIVERIES,
    LOADED_ROWS_WITH_FILE,
    SILVER_TYPES,
)
from starsift.plans.training_sql import NAIVE_BAYES_CTES

_DELIVERIES_CTE = f"deliveries AS (SELECT DISTINCT * {SILVER_TYPES} FROM review_feed WHERE {IS_VALID})"

STREAM_BRONZE_INGESTION = LOADED_ROWS_WITH_FILE
STREAM_SILVER_UPSERT = LATEST_DELIVERIES
STREAM_FULL_INGESTION = f"""
SELECT {GOLD_COLUMNS}, delivery_id FROM ({LATEST_DELIVERIES}) WHERE {IS_USABLE}
"""

# The gold stream deduplicates these rows by review ID, keeping whichever row it reads first.
USABLE_DELIVERIES = f"""
WITH {_DELIVERIES_CTE} SELECT {GOLD_COLUMNS}, delivery_id FROM deliveries WHERE {IS_USABLE}
"""

STREAM_DAILY_SENTIMENT = f"""
WITH {_DELIVERIES_CTE}
SELECT review_date, {LABEL} AS sentiment_label, count(*) AS deliveries,
    max(make_timestamp(epoch_us(arrived_at))::DATE - review_date)::INT AS max_delay_days
FROM deliveries GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS rows_read,
    count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_rows,
    count(*) FILTER ({IS_COMPLETE} AND NOT {IS_VALID}) AS bad_rating_rows,
    count(*) FILTER ({IS_VALID} AND NOT {IS_USABLE}) AS short_text_rows,
    count(*) FILTER ({IS_VALID} AND {IS_USABLE}) AS usable_rows,
    usable_rows / rows_read AS usable_ratio
FROM review_feed GROUP BY hour_start
"""

STREAM_PRODUCT_SENTIMENT = f"""
WITH {_DELIVERIES_CTE}, recent AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY review_date DESC, delivery_id DESC) <= 6
)
SELECT product_id, count(*)::INT AS n_recent, avg(sign(star_rating - 3)) AS avg_sentiment_product,
    max(review_date) AS last_review_date
FROM recent GROUP BY product_id
"""

STREAM_SENTIMENT_SCORING = f"""
WITH {NAIVE_BAYES_CTES}
SELECT DISTINCT delivery_id, review_id, predicted_label, log_score
FROM predictions JOIN review_feed ON id = delivery_id::VARCHAR
WHERE model_name = 'NB_alpha02' AND split = 'feed'
"""

STREAM_MODEL_METRICS = f"""
WITH {SERVED_CTE}, pairs AS (
    SELECT struct_pack(model_name,
            week_start := date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE) AS subject,
        sentiment_label AS truth, served_label AS answer
    FROM served
), {PER_CLASS_CTE}
SELECT subject.model_name, subject.week_start, sum(support)::BIGINT AS pairs, {MACRO_AVERAGES}
FROM per_class GROUP BY ALL
"""

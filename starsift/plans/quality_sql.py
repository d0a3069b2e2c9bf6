"""Reference DuckDB SQL that independently computes the quality queries' expected results."""

from starsift.plans.features_sql import IS_SAMPLED
from starsift.plans.ingestion_sql import (
    DATA_LINES_CTE,
    GOLD_QUALITY,
    IS_BLANK,
    LAYER_CTES,
    UNQUOTED_FIELDS_CTE,
    RAW_COLUMNS,
    RETENTION,
    TYPED_FIELDS_CTE,
)

SOURCE_FILE_AUDIT = rf"""
WITH {DATA_LINES_CTE}, {UNQUOTED_FIELDS_CTE}, {TYPED_FIELDS_CTE}, files AS (
    SELECT file_name, count(*) FILTER ({IS_BLANK}) AS blank_lines,
        first(line_text ORDER BY line_no, line_id) FILTER (NOT {IS_BLANK}) AS header
    FROM review_lines GROUP BY file_name
)
SELECT file_name,
    coalesce(lower(header) = regexp_replace('{RAW_COLUMNS}', ',\s+', chr(9), 'g'), false)
        AS header_ok,
    count(texts) AS data_lines, blank_lines,
    count(*) FILTER (len(texts) < 15) AS short_lines,
    count(*) FILTER (len(texts) > 15) AS long_lines,
    count(*) FILTER (list_count(texts[8:10]) > list_count(numbers[8:10])) AS bad_number_lines,
    count(*) FILTER (texts[15] IS NOT NULL AND dates[15] IS NULL) AS bad_date_lines
FROM files LEFT JOIN typed USING (file_name) GROUP BY file_name, header, blank_lines
"""

BRONZE_NULL_COUNTS = r"""
SELECT column_name, null_count, (SELECT count(*) FROM raw_reviews) AS row_count,
    null_count / nullif((SELECT count(*) FROM raw_reviews), 0) AS null_ratio
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM raw_reviews)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""

DUPLICATE_REVIEW_IDS = f"""
SELECT review_id, count(*) AS copies, count(DISTINCT row({RAW_COLUMNS})) AS versions,
    count(DISTINCT source_file) AS loads
FROM raw_reviews GROUP BY review_id HAVING count(*) > 1
"""

LOAD_PROFILE = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, review_id) AS in_load,
        row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp, source_file)
            AS overall
    FROM raw_reviews
)
SELECT source_file, count(*) AS row_count, count(DISTINCT review_id) AS distinct_reviews,
    count(DISTINCT product_id) AS distinct_products,
    count(*) FILTER (in_load = 2) AS duplicate_reviews,
    count(review_id) FILTER (overall = 1) AS new_reviews,
    min(review_date) AS min_review_date, max(review_date) AS max_review_date
FROM numbered GROUP BY source_file
"""

SILVER_RETENTION = f"WITH {LAYER_CTES} {RETENTION}"

LAYER_FUNNEL_BY_CATEGORY = f"""
WITH {LAYER_CTES}, steps AS (
    SELECT product_category, 'bronze' AS step FROM bronze
    UNION ALL SELECT product_category, 'valid' FROM versions
    UNION ALL SELECT product_category, 'silver' FROM silver
    UNION ALL SELECT product_category, 'gold' FROM categorised
)
SELECT product_category, count(*) FILTER (step = 'bronze') AS bronze_rows,
    count(*) FILTER (step = 'valid') AS valid_rows,
    count(*) FILTER (step = 'silver') AS silver_rows,
    count(*) FILTER (step = 'gold') AS gold_rows, gold_rows / bronze_rows AS gold_ratio
FROM steps GROUP BY product_category
"""

GOLD_QUALITY_METRICS = f"WITH {LAYER_CTES} SELECT * FROM ({GOLD_QUALITY})"

CATEGORY_QUALITY_SCORES = f"""
WITH {LAYER_CTES}, shared AS (
    SELECT *, count(DISTINCT sentiment_label) OVER category AS labels,
        count(*) OVER (PARTITION BY product_category, sentiment_label) / count(*) OVER category
            AS share
    FROM categorised WINDOW category AS (PARTITION BY product_category)
)
SELECT product_category, count(*) AS gold_rows, max(labels)::INT AS n_labels,
    avg(length(clean_text)) AS avg_review_length,
    (8 * count(*) + count(helpful_votes) + count(total_votes)) / (10 * count(*))
        AS completeness_score,
    1 - max(abs(share - 1 / labels)) AS balance_score
FROM shared GROUP BY product_category
"""

APPROX_LENGTH_QUANTILES = f"""
WITH {LAYER_CTES}, wanted AS (
    SELECT sentiment_label, unnest([10, 25, 50, 75, 90, 99]) AS pct, count(*) AS reviews,
        list_sort(list(length(clean_text))) AS lengths
    FROM gold GROUP BY sentiment_label
)
SELECT sentiment_label, pct, reviews, lengths[(pct * reviews + 99) // 100]::INT AS n_chars
FROM wanted
"""

SAMPLE_REPRESENTATIVENESS = f"""
WITH {LAYER_CTES}, sizes AS (
    SELECT product_category, sentiment_label, count(*) AS gold_rows,
        count(*) FILTER ({IS_SAMPLED}) AS sample_rows
    FROM categorised GROUP BY ALL
)
SELECT product_category, sentiment_label, gold_rows,
    gold_rows / sum(gold_rows) OVER () AS gold_share, sample_rows,
    sample_rows / nullif(sum(sample_rows) OVER (), 0) AS sample_share
FROM sizes
"""

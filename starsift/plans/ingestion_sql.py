"""Reference DuckDB SQL that independently computes the ingestion queries' expected results."""

RAW_COLUMNS = """marketplace, customer_id, review_id, product_id, product_parent, product_title,
    product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase,
    review_headline, review_body, review_date"""

IS_COMPLETE = """(review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    AND star_rating IS NOT NULL AND review_date IS NOT NULL AND review_body IS NOT NULL)"""
IS_VALID = f"({IS_COMPLETE} AND star_rating BETWEEN 1 AND 5)"
IS_USABLE = "length(trim(review_body, ' ')) > 5"
IS_BLANK = r"regexp_full_match(line_text, '[ \t\n\x0B\f\r]*')"

CLEAN_TEXT = r"""regexp_replace(regexp_replace(
    lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')),
    '<[^>]+>', '', 'g'), '[“”«»„‟]', '"', 'g')"""
LABEL = """CASE WHEN trunc(star_rating) IN (1, 2) THEN 'negative'
    WHEN trunc(star_rating) IN (4, 5) THEN 'positive' ELSE 'neutral' END"""
SILVER_TYPES = """REPLACE (star_rating::FLOAT AS star_rating, coalesce(vine = 'Y', false) AS vine,
    coalesce(verified_purchase = 'Y', false) AS verified_purchase)"""
GOLD_COLUMNS = f"""review_id, product_id, customer_id, {CLEAN_TEXT} AS clean_text,
    {LABEL} AS sentiment_label, trunc(star_rating)::INT AS star_rating, review_date,
    helpful_votes, total_votes, verified_purchase"""

_VERSION_NUMBER = """row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC,
    customer_id, product_id, star_rating, review_body, marketplace NULLS FIRST,
    product_parent NULLS FIRST, product_title NULLS FIRST, product_category NULLS FIRST,
    helpful_votes NULLS FIRST, total_votes NULLS FIRST, coalesce(vine = 'Y', false),
    coalesce(verified_purchase = 'Y', false), review_headline NULLS FIRST,
    ingestion_timestamp, source_file)"""

_SILVER_AND_GOLD_CTES = f"""
versions AS (SELECT *, {_VERSION_NUMBER} AS version FROM bronze WHERE {IS_VALID}),
silver AS (SELECT * EXCLUDE (version) {SILVER_TYPES} FROM versions WHERE version = 1),
categorised AS (SELECT {GOLD_COLUMNS}, product_category FROM silver WHERE {IS_USABLE}),
gold AS (SELECT * EXCLUDE (product_category) FROM categorised)"""

LAYER_CTES = f"bronze AS (SELECT * FROM raw_reviews), {_SILVER_AND_GOLD_CTES}"

DATA_LINES_CTE = f"""data_lines AS (
    SELECT file_name, line_text FROM review_lines WHERE NOT {IS_BLANK}
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) > 1
)"""

# Parses the `cells` list as strings, integers and dates, so each column can be selected from the
# list matching its type.
TYPED_FIELDS_CTE = r"""typed AS (
    SELECT file_name, list_transform(cells, lambda c: nullif(c, '')) AS texts,
        list_transform(cells, lambda c:
            try_cast(regexp_extract(c, '^[+-]?\d+$') AS INT)) AS numbers,
        list_transform(cells, lambda c: CASE WHEN c NOT LIKE '0000%'
            THEN try_cast(regexp_extract(c, '^\d{4}-\d\d?-\d\d?$') AS DATE) END) AS dates
    FROM cells
)"""
UNQUOTED_FIELDS_CTE = (
    "cells AS (SELECT file_name, string_split(line_text, chr(9)) cells FROM data_lines)"
)
_QUOTED_FIELDS_CTE = r"""cells AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || chr(9), '"[^"]*"\t|"[^"]*\t$|[^\t]*\t'),
        lambda c: regexp_replace(c[:-2], '^"([^"]*)"?$', '\1')) AS cells
    FROM data_lines
)"""
_PARSED_COLUMNS = """texts[1] AS marketplace, texts[2] AS customer_id, texts[3] AS review_id,
    texts[4] AS product_id, texts[5] AS product_parent, texts[6] AS product_title,
    texts[7] AS product_category, numbers[8] AS star_rating, numbers[9] AS helpful_votes,
    numbers[10] AS total_votes, texts[11] AS vine, texts[12] AS verified_purchase,
    texts[13] AS review_headline, texts[14] AS review_body, dates[15] AS review_date"""

# These queries omit the ingestion timestamp and source directory, which vary between runs.
LOADED_ROWS_WITH_FILE = f"""
WITH {DATA_LINES_CTE}, {_QUOTED_FIELDS_CTE}, {TYPED_FIELDS_CTE}
SELECT {_PARSED_COLUMNS}, file_name AS source_file FROM typed
"""
BRONZE_INGESTION = f"SELECT * EXCLUDE (source_file) FROM ({LOADED_ROWS_WITH_FILE})"
BRONZE_INGESTION_UNQUOTED = f"""
WITH {DATA_LINES_CTE}, {UNQUOTED_FIELDS_CTE}, {TYPED_FIELDS_CTE}
SELECT {_PARSED_COLUMNS}, file_name AS source_file FROM typed
"""

LAYER_CTES_FROM_FILES = f"""
bronze AS (SELECT *, 0 AS ingestion_timestamp, '' AS source_file FROM ({BRONZE_INGESTION})),
{_SILVER_AND_GOLD_CTES}"""

_PROFILE = """
SELECT count(*) AS row_count, 17 AS column_count, 0 AS missing_columns,
    count(DISTINCT review_id) AS distinct_reviews, count(DISTINCT product_id) AS distinct_products,
    (SELECT count(*) FROM (SELECT 1 FROM bronze GROUP BY review_id HAVING count(*) > 1))
        AS duplicate_reviews,
    min(review_date) AS min_review_date, max(review_date) AS max_review_date
FROM bronze
"""

RETENTION = """
SELECT *, bronze_rows - silver_rows AS invalid_rows,
    round_even(10000 * silver_rows / nullif(bronze_rows, 0), 0) / 10000 AS retention_ratio
FROM (SELECT count(*) AS bronze_rows, (SELECT count(*) FROM silver) AS silver_rows FROM bronze)
"""

GOLD_QUALITY = """
WITH shares AS (
    SELECT sentiment_label, count(*) / sum(count(*)) OVER () AS share, count(*) OVER () AS labels
    FROM gold GROUP BY sentiment_label
), missing AS (
    FROM (SELECT avg((COLUMNS(*) IS NULL)::INT) AS "\\0" FROM gold)
    UNPIVOT INCLUDE NULLS (ratio FOR name IN (COLUMNS(*)))
)
SELECT 'label_ratio_' || sentiment_label AS metric, share AS metric_value FROM shares
UNION ALL SELECT 'avg_review_length', avg(length(clean_text)) FROM gold
UNION ALL SELECT 'missing_ratio_' || name, ratio FROM missing
UNION ALL SELECT 'completeness_score', 1 - avg(ratio) FROM missing
UNION ALL SELECT 'balance_score', 1 - max(abs(share - 1 / labels)) FROM shares
"""

BRONZE_VALIDATION = f"WITH {LAYER_CTES} {_PROFILE}"
SILVER_INGESTION = f"WITH {LAYER_CTES} SELECT * FROM silver"
GOLD_INGESTION = f"WITH {LAYER_CTES} SELECT * FROM gold"
FULL_INGESTION = f"WITH {LAYER_CTES_FROM_FILES} SELECT * FROM gold"

INGESTION_RUN_RECORDS = f"""
WITH {LAYER_CTES_FROM_FILES}, profile AS ({_PROFILE}), retention AS ({RETENTION})
SELECT 'bronze' AS stage, 'rows_read' AS metric, row_count::DOUBLE AS metric_value FROM profile
UNION ALL SELECT 'bronze', 'columns', 17
UNION ALL SELECT 'validation', 'row_count', row_count FROM profile
UNION ALL SELECT 'validation', 'column_count', column_count FROM profile
UNION ALL SELECT 'validation', 'distinct_reviews', distinct_reviews FROM profile
UNION ALL SELECT 'validation', 'distinct_products', distinct_products FROM profile
UNION ALL SELECT 'validation', 'duplicate_reviews', duplicate_reviews FROM profile
UNION ALL SELECT 'silver', 'invalid_rows', invalid_rows FROM retention
UNION ALL SELECT 'silver', 'retention_ratio', retention_ratio FROM retention
UNION ALL SELECT 'gold', * FROM ({GOLD_QUALITY})
"""

SILVER_REJECTS = f"""
WITH {LAYER_CTES}, rejects AS (
    SELECT *, if({IS_COMPLETE}, 'bad_rating', 'missing_field') AS reason
    FROM bronze WHERE NOT {IS_VALID}
    UNION ALL SELECT * EXCLUDE (version), 'duplicate' FROM versions WHERE version > 1
)
SELECT review_id, product_id, customer_id, star_rating, review_date, source_file, reason,
    concat_ws(',', if(review_id IS NULL, 'review_id', NULL),
        if(product_id IS NULL, 'product_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
        if(star_rating IS NULL, 'star_rating', NULL), if(review_date IS NULL, 'review_date', NULL),
        if(review_body IS NULL, 'review_body', NULL)) AS missing_fields
FROM rejects
"""

GOLD_MANIFEST = f"""
WITH {LAYER_CTES}
SELECT sentiment_label, count(*) AS label_rows, (SELECT count(*) FROM gold) AS total_rows
FROM gold GROUP BY sentiment_label
"""

_TYPED_EXPORT_CTE = r"""export AS (
    SELECT review_id, product_id, customer_id,
        try_cast(regexp_extract(star_rating, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS FLOAT)
            AS star_rating,
        try_cast(trunc(try_cast(regexp_extract(helpful_votes, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
            AS DECIMAL(38, 25))) AS INT) AS helpful_votes,
        coalesce(vine = 'Y', false) AS vine,
        coalesce(verified_purchase = 'Y', false) AS verified_purchase,
        try_cast(regexp_extract(review_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS review_date,
        try_cast(regexp_extract(
            regexp_replace(ingestion_timestamp, '(:\d\d:\d\d(\.\d+)?)$', '\1Z'),
            '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
        ) AS TIMESTAMPTZ) AS ingestion_timestamp,
        review_body
    FROM review_exports
)"""

EXPORT_TYPE_CONVERSION = (
    f"WITH {_TYPED_EXPORT_CTE} SELECT * EXCLUDE (review_body) FROM export"
)

EXPORT_TO_GOLD = f"""
WITH {_TYPED_EXPORT_CTE}, survivors AS (
    SELECT *, NULL AS total_votes FROM export WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC, customer_id,
        product_id, star_rating, review_body, helpful_votes NULLS FIRST, vine,
        verified_purchase) = 1
)
SELECT * EXCLUDE (total_votes) FROM (SELECT {GOLD_COLUMNS} FROM survivors WHERE {IS_USABLE})
"""

LATEST_DELIVERIES = f"""
SELECT * {SILVER_TYPES} FROM review_feed WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
"""

SILVER_UPSERT = f"""
WITH {LAYER_CTES}, winners AS ({LATEST_DELIVERIES})
SELECT * FROM silver WHERE review_id NOT IN (SELECT review_id FROM winners)
UNION ALL SELECT {RAW_COLUMNS}, arrived_at, 'feed' FROM winners
"""

GOLD_INCREMENTAL_REFRESH = f"""
SELECT {GOLD_COLUMNS}, strftime(review_date, '%Y-%m') AS review_month
FROM ({SILVER_UPSERT}) WHERE {IS_USABLE}
"""

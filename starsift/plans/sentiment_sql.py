"""Independent DuckDB SQL reference implementations of the sentiment queries, used in tests."""

from starsift.plans.ingestion_sql import CLEAN_TEXT, LABEL, LAYER_CTES

_TEXT_LENGTHS = """length(clean_text)::INT AS n_chars,
    len(string_split(clean_text, ' '))::INT AS n_words"""

_LABEL_COUNTS = """count(*) FILTER (sentiment_label = 'negative') AS n_negative,
    count(*) FILTER (sentiment_label = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment_label = 'positive') AS n_positive"""

_PRODUCT_WINDOW_CTES = f"""{LAYER_CTES},
scored AS (SELECT *, sign(star_rating - 3)::INT AS sentiment_score FROM gold),
along_products AS (
    SELECT *, {_TEXT_LENGTHS}, (row_number() OVER newest)::INT AS recency,
        (rank() OVER (PARTITION BY product_id ORDER BY review_date DESC))::INT AS review_rank,
        avg(sentiment_score) OVER (newest ROWS 5 PRECEDING) AS avg_sentiment_product,
        avg(sentiment_score) OVER (newest ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
            AS avg_sentiment_to_date
    FROM scored WINDOW newest AS (PARTITION BY product_id ORDER BY review_date DESC, review_id)
)"""

SENTIMENT_SUMMARY = f"""
WITH {LAYER_CTES}
SELECT sentiment_label, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS label_ratio,
    avg(n_chars) AS avg_chars, avg(n_words) AS avg_words
FROM (SELECT sentiment_label, {_TEXT_LENGTHS} FROM gold) GROUP BY sentiment_label
"""

GOLD_PREVIEW = f"""
WITH {LAYER_CTES}
SELECT review_id, product_id, clean_text, sentiment_label, star_rating, review_date
FROM gold ORDER BY review_id LIMIT 10
"""

CLEAN_REVIEW_TEXT = f"""
SELECT *, {_TEXT_LENGTHS} FROM (SELECT review_id, {CLEAN_TEXT} AS clean_text FROM raw_reviews)
"""

STRIP_SPECIAL_CHARACTERS = rf"""
WITH {LAYER_CTES}
SELECT review_id, array_to_string(regexp_extract_all(clean_text, '[\pL\pN]+'), ' ') AS plain_text,
    sentiment_label
FROM gold WHERE plain_text <> ''
"""

NUMERIC_LABELS = f"""
SELECT review_id, star_rating, {LABEL} AS sentiment_label,
    list_position(['negative', 'neutral', 'positive'], sentiment_label) - 1 AS label_index
FROM raw_reviews
"""

PRODUCT_REVIEW_RANK = f"""
WITH {_PRODUCT_WINDOW_CTES} SELECT review_id, product_id, review_date, review_rank FROM along_products
"""

PRODUCT_ROLLING_SENTIMENT = f"""
WITH {_PRODUCT_WINDOW_CTES}
SELECT review_id, product_id, review_date, sentiment_score, avg_sentiment_product,
    avg_sentiment_to_date
FROM along_products
"""

REVIEWER_TIMELINE = f"""
WITH {LAYER_CTES}
SELECT review_id, customer_id, product_id, review_date, sentiment_label,
    (row_number() OVER (PARTITION BY customer_id ORDER BY review_date, review_id))::INT
        AS review_number
FROM gold
"""

GOLD_WITH_FEATURES = f"""
WITH {_PRODUCT_WINDOW_CTES}
SELECT * EXCLUDE (sentiment_score, recency, avg_sentiment_to_date),
    year(review_date)::INT AS review_year
FROM along_products
"""

LATEST_PRODUCT_REVIEWS = f"""
WITH {_PRODUCT_WINDOW_CTES}
SELECT product_id, recency, review_id, review_date, sentiment_label, clean_text
FROM along_products WHERE recency <= 5
"""

PRODUCT_SENTIMENT_SUMMARY = f"""
WITH {LAYER_CTES}
SELECT product_id, count(*) AS reviews, count(DISTINCT customer_id) AS reviewers, {_LABEL_COUNTS},
    avg(star_rating) AS avg_rating, avg(verified_purchase::INT) AS verified_ratio,
    coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes,
    coalesce(sum(total_votes), 0)::BIGINT AS total_votes,
    min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM gold GROUP BY product_id
"""

PRODUCT_SENTIMENT_SHIFT = f"""
WITH {_PRODUCT_WINDOW_CTES}
SELECT product_id, count(*) AS reviews,
    avg(sentiment_score) FILTER (recency <= 6) AS recent_sentiment,
    avg(sentiment_score) FILTER (recency > 6) AS earlier_sentiment,
    recent_sentiment - earlier_sentiment AS sentiment_shift
FROM along_products GROUP BY product_id HAVING count(*) > 6
"""

CATEGORY_MONTHLY_SENTIMENT = f"""
WITH {LAYER_CTES}
SELECT product_category, date_trunc('month', review_date)::DATE AS review_month,
    count(*) AS reviews, {_LABEL_COUNTS}, (n_positive - n_negative) / reviews AS avg_sentiment
FROM categorised GROUP BY product_category, review_month
"""

PURCHASE_FLAG_SENTIMENT = f"""
WITH {LAYER_CTES}
SELECT vine, verified_purchase, count(*) AS reviews, {_LABEL_COUNTS},
    (n_positive - n_negative) / reviews AS avg_sentiment
FROM gold JOIN (SELECT review_id, vine FROM silver) USING (review_id)
GROUP BY vine, verified_purchase
"""

"""Reference DuckDB SQL that independently computes the feature queries' expected results."""

from starsift.plans.ingestion_sql import CLEAN_TEXT

IS_SAMPLED = "('0x' || md5('sample:42:' || review_id)[:8])::BIGINT % 10000 < 4000"
_SPLIT_HASH = "('0x' || md5('split:42:' || review_id)[:8])::BIGINT"

_TOKENS = r"regexp_extract_all(lower(review_text), '[\pL\pN_]{2,}')"
_BIGRAMS = (
    "list_transform(list_zip(tokens[:-2], tokens[2:]), lambda p: p[1] || ' ' || p[2])"
)

# Computes TF-IDF weights for labelled reviews and feed deliveries together. The vocabulary and
# IDF are fitted on the 'train' split only.
TFIDF_CTES = f"""
texts AS (
    SELECT review_id AS id, review_text, sentiment_label,
        if({_SPLIT_HASH} % 10000 < 2000, 'test', 'train') AS split
    FROM labelled_reviews
    UNION ALL
    SELECT DISTINCT delivery_id::VARCHAR, {CLEAN_TEXT}, NULL, 'feed'
    FROM review_feed WHERE review_body IS NOT NULL
), counts AS (
    SELECT split, id, term, count(*) AS occurrences
    FROM (
        SELECT split, id, unnest(tokens || {_BIGRAMS}) AS term
        FROM (SELECT split, id, {_TOKENS} AS tokens FROM texts)
    ) GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(occurrences) DESC, term))::INT AS term_rank,
        sum(occurrences)::BIGINT AS term_count, count(*) AS doc_count,
        ln((1 + (SELECT count(*) FROM texts WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE split = 'train' GROUP BY term QUALIFY term_rank <= 50000
), weights AS (
    SELECT split, id, term, occurrences * idf
        / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY split, id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)"""

TRAINING_SAMPLE = f"SELECT * FROM labelled_reviews WHERE {IS_SAMPLED}"

TRAIN_TEST_SPLIT = f"""
SELECT review_id, sentiment_label,
    if(row_number() OVER (ORDER BY {_SPLIT_HASH}, review_id) <= ceil(count(*) OVER () / 5),
        'test', 'train') AS split
FROM labelled_reviews
"""

STRATIFIED_SPLIT = f"""
SELECT review_id, sentiment_label,
    if(row_number() OVER (stratum ORDER BY {_SPLIT_HASH}, review_id)
        <= ceil(count(*) OVER stratum / 5), 'test', 'train') AS split
FROM labelled_reviews WINDOW stratum AS (PARTITION BY sentiment_label)
"""

CLASS_WEIGHTS = """
SELECT sentiment_label, count(*) AS reviews,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM labelled_reviews GROUP BY sentiment_label
"""

REVIEW_TERMS = f"""
SELECT *, {_BIGRAMS} AS bigrams FROM (SELECT review_id, {_TOKENS} AS tokens FROM labelled_reviews)
"""

VOCABULARY_IDF = f"WITH {TFIDF_CTES} SELECT * FROM vocabulary"

TFIDF_FEATURES = f"""
WITH {TFIDF_CTES} SELECT id AS review_id, term, split, weight FROM weights WHERE split <> 'feed'
"""

SAVED_VECTORIZER_FEATURES = f"""
WITH {TFIDF_CTES} SELECT id::BIGINT AS delivery_id, term, weight FROM weights WHERE split = 'feed'
"""

VOCABULARY_COVERAGE = f"""
WITH {TFIDF_CTES}, per_review AS (
    SELECT max_terms, split, id, coalesce(sum(occurrences), 0) AS terms,
        coalesce(sum(occurrences) FILTER (term_rank <= max_terms), 0) AS known
    FROM (SELECT split, id, unnest([1000, 10000, 50000]) AS max_terms FROM texts)
    LEFT JOIN counts USING (split, id) LEFT JOIN vocabulary USING (term)
    WHERE split <> 'feed' GROUP BY ALL
)
SELECT max_terms, split, count(*) AS reviews, sum(terms)::BIGINT AS term_occurrences,
    sum(known)::BIGINT AS known_occurrences, sum(known) / nullif(sum(terms), 0) AS coverage,
    count(*) FILTER (known = 0) AS blank_vectors
FROM per_review GROUP BY max_terms, split
"""

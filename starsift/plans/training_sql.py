"""Independent DuckDB SQL reference implementations of the naive Bayes queries, used in tests."""

from starsift.plans.evaluation_sql import MACRO_AVERAGES, PER_CLASS_CTE
from starsift.plans.features_sql import TFIDF_CTES

NAIVE_BAYES_CTES = f"""{TFIDF_CTES},
smoothing(model_name, alpha) AS (
    VALUES ('NB_alpha1', 1::DOUBLE), ('NB_alpha05', 0.5), ('NB_alpha02', 0.2), ('NB_alpha2', 2)
), priors AS (
    SELECT sentiment_label AS label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM texts WHERE split = 'train' GROUP BY sentiment_label
), totals AS (
    SELECT sentiment_label AS label, term, sum(weight) AS total
    FROM weights JOIN texts USING (split, id) WHERE split = 'train' GROUP BY ALL
), models AS (
    SELECT model_name, label, term, log_prior, ln((coalesce(total, 0) + alpha)
        / sum(coalesce(total, 0) + alpha) OVER (PARTITION BY model_name, label)) AS log_prob
    FROM (FROM smoothing, priors, vocabulary) LEFT JOIN totals USING (label, term)
), evidence AS (
    SELECT model_name, label, split, id, sum(weight * log_prob) AS log_likelihood
    FROM weights JOIN models USING (term) WHERE split <> 'train' GROUP BY ALL
), predictions AS (
    SELECT model_name, split, id, sentiment_label, label AS predicted_label,
        log_prior + coalesce(log_likelihood, 0) AS log_score
    FROM (FROM smoothing, priors, texts) LEFT JOIN evidence USING (model_name, label, split, id)
    WHERE split <> 'train'
    QUALIFY row_number() OVER (
        PARTITION BY model_name, split, id ORDER BY round(log_score, 10) DESC, label) = 1
)"""

NAIVE_BAYES_FIT = f"""
WITH {NAIVE_BAYES_CTES}
SELECT label AS sentiment_label, term, log_prob, log_prior
FROM models WHERE model_name = 'NB_alpha1'
"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {NAIVE_BAYES_CTES}
SELECT id AS review_id, sentiment_label, predicted_label, log_score
FROM predictions WHERE model_name = 'NB_alpha02' AND split = 'test'
"""

NAIVE_BAYES_SWEEP = f"""
WITH {NAIVE_BAYES_CTES}, pairs AS (
    SELECT model_name AS subject, sentiment_label AS truth, predicted_label AS answer
    FROM predictions WHERE split = 'test'
), {PER_CLASS_CTE}
SELECT model_name, alpha, coalesce(sum(support), 0)::BIGINT AS n_test, {MACRO_AVERAGES}
FROM smoothing LEFT JOIN per_class ON subject = model_name GROUP BY model_name, alpha
"""

TOP_TERMS_PER_LABEL = f"""
WITH fit AS ({NAIVE_BAYES_FIT}), ratios AS (
    SELECT own.sentiment_label, term, own.log_prob - max(rival.log_prob) AS log_ratio
    FROM fit AS own JOIN fit AS rival USING (term)
    WHERE own.sentiment_label <> rival.sentiment_label
    GROUP BY own.sentiment_label, term, own.log_prob
)
SELECT sentiment_label,
    (row_number() OVER (PARTITION BY sentiment_label ORDER BY round(log_ratio, 8) DESC, term))::INT
        AS term_rank,
    term, log_ratio
FROM ratios QUALIFY term_rank <= 20
"""

"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document is assigned a sampling hash. A source is repeated in full as many times as its target
allows, and documents whose hash is below the source's threshold get one extra copy. A histogram of
word counts by source and hash prefix locates the bucket containing the threshold; only that bucket
is refined further. Documents can then be filtered without sorting. All budgets use the same hashes,
so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.llm.tables import Materializer, keep, pack, scratch_tables, unpack
from starsift.llm.words import WORD_PATTERN
from starsift.operators.keys import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60
_BUCKET_BITS = 12
_PLAN_KEY = ["source_key", "budget"]


def word_count() -> Column:
    """Return the word count of `text`, used as the document's size in a mix."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute `source_size`, `target`, `passes`, `threshold` and `ties` per source and budget.

    A budget is a fraction of the total word count, allocated to sources by `weights`. A mapping
    assigns weights by source name (unlisted sources get 0); a sequence is assigned round-robin to
    sources in code point order, nulls last. Each target is capped at `max_repeats` times the source
    size, and the excess is redistributed to the other sources by weight.

    The word count sampled from a source is within half a document of its target, apart from
    rounding to whole words. `passes` is the number of full copies of the source. Rows with the same
    doc_id and text share a hash; if it equals the threshold, `ties` of them get an extra copy.

    A null source is treated as a separate source. Null and empty texts count as zero words, and
    long texts are not truncated. A source with no words gets a zero target, and empty input returns
    an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_repeats) < 0
    ):
        raise ValueError("A mix needs weights and budgets, and neither may be negative")

    with scratch_tables(docs.sparkSession) as materialize:
        doc_sizes_df = materialize(
            docs.select(
                _source_key().alias("source_key"),
                _sampling_hash(seed).alias("draw"),
                word_count().alias("size"),
            )
        )
        sources_df = doc_sizes_df.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources_df = materialize(_with_weights(sources_df, weights, materialize))
        total_words = sources_df.agg(F.sum("source_size")).first()[0] or 0
        targets = [
            struct(
                lit(float(budget)).alias("budget"),
                _target_word_count(sources_df, budget * total_words, max_repeats).alias(
                    "target"
                ),
            )
            for budget in sorted(set(budgets))
        ]
        plan_df = sources_df.select(
            "source_key", "source_size", inline(array(*targets))
        ).selectExpr(
            "*",
            "bigint(round(target)) DIV greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        thresholds_df = _compute_sampling_thresholds(
            doc_sizes_df,
            plan_df.filter("rest > 0").select(*_PLAN_KEY, "rest"),
            materialize,
        )
        return keep(
            plan_df.join(thresholds_df, _PLAN_KEY, "left").select(
                "source_key.source",
                "budget",
                "source_size",
                "target",
                "passes",
                coalesce("threshold", lit(0)).alias("threshold"),
                coalesce("ties", lit(0)).alias("ties"),
            )
        )


def _with_weights(
    sources_df: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    source = col("source_key.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))

    # Source cardinality can be high (one per host), so number each range partition in its own task.
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        sources_df.orderBy(source.asc_nulls_last()).withColumns(position_cols)
    )
    partitions_df = sorted_df.groupBy("range").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("range")) - col("size")
    offsets_df = partitions_df.select(
        "range", (preceding_rows - col("first")).alias("shift")
    )
    weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
    weight = get(array(*(lit(float(weight)) for weight in weights)), weight_index)
    indexed_df = sorted_df.join(broadcast(offsets_df), "range")
    return indexed_df.select("source_key", "source_size", weight.alias("weight"))


def _target_word_count(
    sources_df: DataFrame, word_budget: float, max_repeats: int
) -> Column:
    """Allocate `word_budget` by weight, iteratively redistributing the excess of capped sources."""
    cap = col("source_size") * max_repeats
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap < col("weight") * words_per_weight
        capped_count, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return least(cap.cast("double"), col("weight") * words_per_weight)
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _compute_sampling_thresholds(
    doc_sizes_df: DataFrame, remainders_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the hash threshold and tie count that sample `rest` words per (source_key, budget)."""
    pending_df = remainders_df.withColumn("prefix", lit(0).cast("long"))
    cumulative_words = F.sum("words").over(
        Window.partitionBy(*_PLAN_KEY).orderBy("bucket")
    )
    remainder = col("rest")
    bucket_words = col("words")
    hash_bounds = F.min("draw").alias("low"), F.max("draw").alias("high")
    # Among rows that share a hash, sample the number that comes closest to the target.
    sample_count = F.round(remainder / bucket_words * col("rows")).cast("long")
    threshold = col("low") + (sample_count == col("rows")).cast("long")
    threshold_cols = threshold.alias("threshold"), (sample_count % col("rows")).alias(
        "ties"
    )
    resolved_dfs = []
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        prefixed_df = doc_sizes_df.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram_df = (
            lookup_join(prefixed_df, pending_df, ["source_key", "prefix"])
            .groupBy(*_PLAN_KEY, "rest", shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), count("*").alias("rows"), *hash_bounds)
        )
        boundary_df = materialize(
            histogram_df.withColumn(
                "rest", remainder - (cumulative_words - bucket_words)
            ).filter((remainder >= 0) & (remainder < bucket_words))
        )
        resolved_dfs.append(
            boundary_df.filter("low = high").select(*_PLAN_KEY, *threshold_cols)
        )
        pending_df = boundary_df.filter("low < high").selectExpr(
            *_PLAN_KEY, "rest", "bucket AS prefix"
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs)


def with_copies(
    docs: DataFrame, plan_df: DataFrame, *, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target` and `copies` (how many times each document appears in the mix).

    `budget` must be in the plan, and `seed` must match the seed used to build it. Existing columns
    with these names are overwritten; all others are preserved.
    """
    budget_plan_df = plan_df.filter(col("budget") == budget).withColumn(
        "source_key", _source_key()
    )
    joined_df = lookup_join(
        pack(docs, source_key=_source_key(), draw=_sampling_hash(seed)),
        budget_plan_df,
        ["source_key"],
    )
    flagged_df = joined_df.withColumn("once_more", col("draw") < col("threshold"))
    if not budget_plan_df.filter("ties > 0").isEmpty():
        is_tied = col("draw") == col("threshold")
        flagged_df = flagged_df.filter(~is_tied).unionByName(
            _break_ties(joined_df.filter(is_tied))
        )
    return unpack(
        flagged_df,
        source_size=col("source_size"),
        target=col("target"),
        copies=col("passes") + col("once_more").cast("long"),
    )


def _break_ties(tied_df: DataFrame) -> DataFrame:
    """Set `once_more` on each source's first `ties` rows, numbering rows per input partition."""
    group_keys = ["source_key", "split"]
    materialized_df = keep(tied_df.withColumn("split", spark_partition_id()))
    preceding_rows = F.sum("count").over(
        Window.partitionBy("source_key").orderBy("split")
    ) - col("count")
    offsets_df = (
        materialized_df.groupBy(group_keys)
        .count()
        .select(*group_keys, preceding_rows.alias("ahead"))
    )
    row_number = col("ahead") + F.row_number().over(
        Window.partitionBy(group_keys).orderBy("draw")
    )
    return materialized_df.join(offsets_df, group_keys).select(
        *tied_df.columns, (row_number <= col("ties")).alias("once_more")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to `plan_mix`, emitting one unchanged row per sampled copy."""
    plan_df = plan_mix(
        docs, weights, budgets=[budget], max_repeats=max_repeats, seed=seed
    )
    wrapped_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    copy_counts_df = with_copies(wrapped_df, plan_df, budget=budget, seed=seed)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return copy_counts_df.select("document", exploded_copies).select("document.*")

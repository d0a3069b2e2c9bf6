"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.session import get_parallelism

# Groups with fewer rows than this are not worth splitting across tasks.
SMALL_GROUP_ROWS = 10_000
# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 100_000
_ROWS_PER_SALT = 256
_MAX_SALTED_KEYS = 4_096


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    position: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `position`.

    Spark optimizes this pattern into a window group limit before the shuffle, so each input
    partition emits at most `n` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position, row_number).filter(col(position) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`, using the pre-shuffle limit of `top_n_per_key`."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def build_skewed_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching rows with skewed keys, or return None if no key is skewed.

    Any unmatched key has a small group or at most 1/4,096 of the rows. Scans the key columns once.
    """
    key_hash = xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("hash")).count()
    skewed_keys = key_counts.filter(col("count") > SMALL_GROUP_ROWS).orderBy(
        desc("count")
    )
    hashes = [row["hash"] for row in skewed_keys.take(_MAX_SALTED_KEYS)]
    return key_hash.isin(hashes) if hashes else None


def all_but_first_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    """Return the duplicates that `first_per_key` drops. Rows that tie in `order` must be identical.

    Skewed keys are salted with their input partition id, which also spreads exact duplicates.
    The first rows of those salted groups are then ranked in a small second pass. Any other key
    has a small group or at most 1/4,096 of the rows and is ranked in a single pass.
    """
    is_skewed = build_skewed_key_filter(rows, [key])

    def flag_duplicates(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("_lost", row_number > 1)

    if is_skewed is None:
        return flag_duplicates(rows, key).filter("_lost").select(rows.columns)
    salt = when(is_skewed, spark_partition_id())
    first_pass = flag_duplicates(rows.withColumn("_salt", salt), key, "_salt")
    second_pass = flag_duplicates(
        first_pass.filter(~col("_lost") & isnotnull("_salt")), key
    )
    return first_pass.union(second_pass).filter("_lost").select(rows.columns)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized, narrow `table` if it is small; otherwise use `salted_join`."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a table with few rows per key.

    Salts up to 4,096 of the most frequent keys, so any remaining key has at most 1/4,096 of the
    rows. Finding them requires a scan of the join keys in `rows`. `how` must be `inner` or `left`.
    """
    key_hash = xxhash64(*keys)
    target_salts = ceil(col("count") / _ROWS_PER_SALT)
    skewed_keys = (
        rows.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(target_salts > 1)
        .orderBy(desc("count"), "_hash")
        .limit(_MAX_SALTED_KEYS)
        .select(
            "_hash",
            least(target_salts, lit(get_parallelism(rows.sparkSession))).alias(
                "_salts"
            ),
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hash", key_hash).join(
            broadcast(skewed_keys), "_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    row_hash = xxhash64(struct(*rows.columns).cast("string"), spark_partition_id())
    left = with_salt(rows, when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0))
    right = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising `ValueError` instead of truncating if it exceeds `limit`."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Too many {description}: expected at most {limit:,}")
    return collected

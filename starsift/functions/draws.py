"""Deterministic sampling based on a hash of the row key.

Unlike `rand()`, the values are stable across repartitioning and task retries, so a review keeps
its assignment when a split is recomputed.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DRAW_BITS = 32
_SAMPLING_BUCKETS = 10_000


def draw(key: Column, salt: str, seed: int) -> Column:
    """Hash `key` to a uniform 32-bit integer. Different salts or seeds give independent values."""
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), key.cast("string")))
    return conv(substring(digest, 1, DRAW_BITS // 4), 16, 10).cast("bigint")


def is_sampled(key: Column, fraction: float, salt: str, seed: int) -> Column:
    """Return true with probability `fraction`, which may have any number of decimal places.

    Hashes are ordered by bucket (their last four decimal digits), then by the remaining digits. A
    fraction with up to four decimal places therefore depends only on the bucket, and a larger
    fraction always selects a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A chance must lie from 0 to 1, not at {fraction}")
    hash_value = draw(key, salt, seed)
    full_buckets, remainder = divmod(Fraction(str(fraction)) * _SAMPLING_BUCKETS, 1)
    threshold = (
        full_buckets + (hash_value < round(remainder * 2**DRAW_BITS)).cast("int")
        if remainder
        else full_buckets
    )
    return hash_value % _SAMPLING_BUCKETS < threshold

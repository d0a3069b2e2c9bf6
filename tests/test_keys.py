import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.operators import keys
from tests.support import collect_sorted


def test_skewed_key_filter_matches_only_frequent_keys_including_null(spark):
    df = spark.range(30_000).selectExpr("if(id % 2 > 0, NULL, id % 100) AS key", "id")
    assert (
        collect_sorted(df.filter(keys.build_skewed_key_filter(df, ["key"])), "key")
        == [(None,)] * 15_000
    )
    assert keys.build_skewed_key_filter(df, ["key", "id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(
    spark, configure, monkeypatch, how
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr("if(id % 3 > 0, 0, id) AS key", "id")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = keys.lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert (
        joined_df.select("key", spark_partition_id())
        .filter("key = 0")
        .distinct()
        .count()
        > 3
    )

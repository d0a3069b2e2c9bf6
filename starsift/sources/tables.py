"""Named Parquet tables in a data folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, md5, xxhash64

from starsift.session import get_parallelism
from starsift.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path to table `name`, which may be a Parquet file or folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A DataFrame that already has at least one partition per core is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def get_or_create_bucketed_copy(df: DataFrame, join_key: str, folder: str) -> DataFrame:
    """Return a copy of `df` under `folder`, bucketed by `join_key` so joins do not shuffle it.

    The path includes a content hash, so later calls with the same data reuse the existing files.
    """
    spark = df.sparkSession
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    digest = df.agg(md5(concat_ws(":", count("*"), hash_sum))).first()[0]
    num_buckets = get_parallelism(spark)
    path = files.qualify_path(spark, files.join(folder, f"{digest}-{num_buckets}"))
    table_name = f"starsift_{uuid.uuid4().hex}"
    if files.exists(spark, files.join(path, files.SUCCESS_FILE)):
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({join_key}) INTO {num_buckets} BUCKETS LOCATION {{path}}",
            path=path,
        )
    else:
        writer = df.repartition(num_buckets, join_key).write.bucketBy(
            num_buckets, join_key
        )
        writer.saveAsTable(table_name, "parquet", "overwrite", path=path)
    return spark.table(table_name)

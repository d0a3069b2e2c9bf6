"""Pipeline that turns raw documents into shuffled training shards.

    python corpus_pipeline.py DATA OUTPUT

DATA holds `documents.parquet` (doc_id, text, lang, source) and `benchmark.parquet` (item_id, text).
Each stage reads the previous stage's full output from an intermediate Parquet table under
`spark.checkpoint.dir`. Every stage except the last preserves its input columns, regardless of
their names. Any column may contain nulls, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import queries
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.mixing import mix_sources
from starsift.llm.quality import drop_low_quality
from starsift.llm.sharding import write_shards
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tables import scratch_tables
from starsift.session import build_session
from starsift.sources import files
from starsift.sources.tables import read_table, repartition_small_scan
from starsift.sources.workspace import create_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Long texts are checked in full."""
    return drop_low_quality(repartition_small_scan(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(
        repartition_small_scan(docs),
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_BIT_DISTANCE,
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains a benchmark item. Empty texts are kept."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Shuffle rows into shards, placing repeated rows independently. Sets `slot` and `shard`."""
    folder = folder or files.join(create_output_folder(spark, "shards"), "documents")
    return write_shards(docs, folder, queries.SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the shards written to the new folder `output_path`.

    `output_path` defaults to a new folder under `spark.checkpoint.dir`.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    shards = run(build_session(), arguments.data, arguments.output)
    print(f"Wrote {shards.count():,} documents to {arguments.output}")

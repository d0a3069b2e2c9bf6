"""Queries that run each corpus operator on its full input table with production settings.

Each query takes a SparkSession and a directory containing the `documents`, `pages` and `benchmark`
tables. It returns sizes and digests of the operator's output so that runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)
from starsift.llm.html_text import extract_main_text
from starsift.llm.mixing import plan_mix, with_copies, word_count
from starsift.llm.quality import apply_quality_rules, measure_quality
from starsift.llm.repeats import remove_repeats
from starsift.llm.sharding import write_shards
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.warc import archive_pages, index_records, read_archives
from starsift.llm.words import vocabulary_path
from starsift.sources import files
from starsift.sources.tables import read_table, repartition_small_scan
from starsift.sources.workspace import create_output_folder

REPEAT_BYTES = 400
SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated substrings and return each document's removal counts and new digest."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(docs, REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    output_dir = create_output_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return index_records(read_archives(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shuffled_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return each one's shard and slot."""
    output_dir = files.join(create_output_folder(spark, "shards"), "documents")
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), output_dir, SHARDS
    )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    output_dir = create_output_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, vocabulary_path(TOKENIZER_FILE), END_ID, by_word=True
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, SOURCE_WEIGHTS, max_repeats=MAX_REPEATS)
    copy_counts_df = with_copies(docs.withColumn("size", word_count()), plan_df)
    return copy_counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    return apply_quality_rules(measure_quality(docs).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )

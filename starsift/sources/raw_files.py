"""Read tab-separated review files and restore them from a table of archived lines."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    first,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegerType, StringType

from starsift.functions.parsing import parse_date, parse_integer
from starsift.functions.text import is_blank
from starsift.schemas import RAW_SCHEMA

LINES_PER_CHUNK = 50_000
# By default, a file stream ignores files modified more than a week before its newest file, and
# moving a file does not update its modification time.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}

# Matches a tab and the following field. A leading quote starts a quoted field only if the next
# quote ends the field or there is no further quote.
_FIELD_PATTERN = r'\t(?:"(?=[^"]*+(?:"\t|"?\z)))?+((?<=")[^"]*+|[^\t]*+)"?'
_PARSERS = {
    IntegerType(): parse_integer,
    DateType(): parse_date,
    StringType(): lambda value: when(value != "", value),
}


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file's first split. Only split IDs are sent to Python."""

    @arrow_udf("boolean")
    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_split_id = 0
        for batch in batches:
            split_ids = np.append(previous_split_id, batch.to_numpy())
            previous_split_id = split_ids[-1]
            yield pa.array(split_ids[1:] != split_ids[:-1])

    offset = col("_metadata.file_block_start")
    # The UDF depends on the previous row, so mark it nondeterministic to prevent filter pushdown.
    is_first = is_first_in_split.asNondeterministic()(
        xxhash64("_metadata.file_path", offset)
    )
    is_header = is_first & (offset == 0)
    return lines_df.withColumn("is_header", is_header).filter(~col("is_header"))


def _parse_lines(lines_df: DataFrame, quoted: bool) -> DataFrame:
    """Parse lines into the columns of `RAW_SCHEMA`.

    Spark's CSV reader is not used because it skips lines of control characters, fails on lines
    with too many fields, treats NUL as a quote, and parses '2020' as a date.
    """
    line = col("value")
    values = split(line, "\t", len(RAW_SCHEMA) + 1)
    if quoted:
        has_quoted_field = line.startswith('"') | line.contains('\t"')
        unquoted_values = regexp_extract_all(
            concat(lit("\t"), line), lit(_FIELD_PATTERN), 1
        )
        values = when(has_quoted_field, unquoted_values).otherwise(values)
    typed_cols = [
        _PARSERS[field.dataType](get("cells", position)).alias(field.name)
        for position, field in enumerate(RAW_SCHEMA)
    ]
    return (
        _drop_headers(lines_df.filter(~is_blank(line)))
        .select(values.alias("cells"))
        .select(typed_cols)
    )


def read_raw(spark: SparkSession, folder: str, *, quoted: bool = True) -> DataFrame:
    """Read raw files into one `RAW_SCHEMA` row per line, skipping headers and blank lines.

    Fields map to columns by position. Missing, empty or unparseable fields become null, and extra
    fields are dropped. With `quoted`, a double-quoted field may contain tabs, and an unclosed quote
    extends to the end of the line. Otherwise, quotes are literal characters. Large files are split
    across tasks, and no shuffle is needed.
    """
    return _parse_lines(spark.read.text(folder, recursiveFileLookup=True), quoted)


def stream_raw(
    spark: SparkSession, folder: str, *, quoted: bool = True, **options: str
) -> DataFrame:
    """Stream the files that land in `folder`, regardless of age, parsing them like `read_raw`."""
    lines_df = spark.readStream.options(**FILE_STREAM_OPTIONS | options).text(folder)
    return _parse_lines(lines_df, quoted)


def with_lineage(
    raw_df: DataFrame, source: Column, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp (the current time by default) and source file columns."""
    ingestion_ts = lit(loaded_at) if loaded_at else current_timestamp()
    return raw_df.withColumns(
        {"ingestion_timestamp": ingestion_ts, "source_file": source}
    )


def source_file_name() -> Column:
    """Return a raw row's source file name. Chunks of a restored file use the original name."""
    path = col("_metadata.file_path")
    original_name = regexp_extract(
        substring_index(path, "/", -3), "^file_name=([^/]+)/piece=", 1
    )
    encoded_name = when(original_name != "", original_name).otherwise(
        col("_metadata.file_name")
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Fingerprint `folder` from metadata alone to detect added, removed or modified files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws(":", count("*"), digest)).first()[0]


def restore_files(
    lines_df: DataFrame,
    folder: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    *,
    shelves: int = 0,
) -> None:
    """Write archived lines (line_id, file_name, line_no, line_text) as files in a new folder.

    Large files are written in parallel as chunks, each starting with the file's header. If
    `shelves` is set, files are hash-partitioned into that many subfolders to be moved separately.
    """
    lines_df = lines_df.withColumn("piece", floor(col("line_no") / lines_per_piece))
    preceding_chunks = (
        Window.partitionBy("file_name")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    headers_df = (
        lines_df.filter(~is_blank(col("line_text")))
        .groupBy("file_name", "piece")
        .agg(F.min(struct("line_no", "line_id", "line_text")).alias("opening"))
        .withColumn("header", first("opening").over(preceding_chunks))
        .filter(isnotnull("header"))
        .select("file_name", "piece", "header.*")
    )
    chunks_df = lines_df.select(headers_df.columns).union(headers_df)
    partition_cols = ["file_name", "piece"]
    if shelves:
        chunks_df = chunks_df.withColumn(
            "shelf", pmod(xxhash64("file_name"), lit(shelves))
        )
        partition_cols.insert(0, "shelf")
    sorted_df = chunks_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no", "line_id"
    )
    writer = sorted_df.select(*partition_cols, "line_text").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy(partition_cols).text(folder)

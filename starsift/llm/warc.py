"""Read and write web archives (WARC 1.1) as a chunk table, so no record has to fit in memory.

A record is one or more rows of `CHUNK_SCHEMA`, numbered from 0 within its `record_id`. Each row
holds the record's headers, one payload chunk, and the cumulative payload size and SHA-1 through
that chunk. The last row thus describes the whole payload. An empty payload is one empty chunk.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    desc_nulls_last,
    lit,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    translate,
)

from starsift.llm.arrays import SLICE_BYTES, Batches
from starsift.llm.tables import keep, scratch_tables
from starsift.llm.task_files import (
    create,
    open_stream,
    part_name,
    resolve_empty_output_dir,
)
from starsift.operators.keys import all_but_first_per_key, first_per_key, lookup_join
from starsift.sources import files

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, warc_head string, http_head binary,"
    " data binary, bytes_so_far long, digest_so_far string"
)

_CRLF = "\r\n"
_MAX_HEAD_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class _Chunk(NamedTuple):
    record_id: str
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of (page_id, url, html) to `.warc.gz` files in a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id
    becomes the response record and the others become revisits of it. Null ids rank lowest, ties go
    to the larger url, and duplicate rows yield exactly one response. Duplicate payloads are dropped
    before the shuffle.

    Null html becomes an empty payload, and long html is split into chunks. A null url is written as
    `about:blank`, and control characters and spaces in a url as `%20`. Other columns are ignored.
    Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        # Deduplicate on SHA-256: archives declare SHA-1, but it is open to collision attacks.
        sha2(payload, 256).alias("content"),
    )
    sha1 = F.sha1("payload")
    unique_id = sha2(concat_ws(":", "content", monotonically_increasing_id()), 256)
    is_dedup_eligible = col("payload_bytes") >= min_revisit_bytes
    sort_keys = [desc_nulls_last("page_id"), desc_nulls_last("url")]

    responses = first_per_key(
        captures.filter(is_dedup_eligible), ["content"], sort_keys
    )
    responses = responses.withColumn("id", col("content"))
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            captures.filter(~is_dedup_eligible).withColumn("id", unique_id)
        )

    with scratch_tables(spark) as materialize:
        candidates = captures.filter(is_dedup_eligible).withColumns(
            {"sha1": sha1, "id": unique_id}
        )
        revisits = all_but_first_per_key(
            materialize(candidates.drop("payload")), "content", sort_keys
        )
        revisit_fields = {
            "WARC-Profile": lit(_REVISIT_PROFILE_URI),
            "WARC-Refers-To": _digest_to_urn(col("content")),
        }
        records = _build_records(
            responses.withColumn("sha1", sha1), "response", date, {}
        ).union(
            _build_records(
                revisits.withColumn("payload", lit(b"")),
                "revisit",
                date,
                revisit_fields,
            )
        )
        write_archives(chunk_records(records, chunk_bytes), folder, in_order=True)


def _digest_to_urn(digest: Column) -> Column:
    """Format a hex digest as a record id, using UUID version 8 (intended for custom schemes)."""
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _format_headers(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _build_records(
    captures: DataFrame, record_type: str, date: str, extra_fields: dict[str, Column]
) -> DataFrame:
    media_type = lit("text/html; charset=utf-8")
    http_head = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": media_type, "Content-Length": col("payload_bytes")},
    ).cast("binary")
    url = regexp_replace(make_valid_utf8("url"), r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _digest_to_urn(col("id")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        **extra_fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head).cast("long") + F.length("payload"),
    }
    warc_head = _format_headers("WARC/1.1", fields)
    return captures.select(
        warc_head.alias("warc_head"), http_head.alias("http_head"), "payload"
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split (warc_head, http_head, payload) records into a chunk table. Values must be non-null."""

    def iter_chunks(batches: Batches) -> Iterator[_Chunk]:
        for batch in batches:
            headers = zip(batch["warc_head"].tolist(), batch["http_head"].tolist())
            for (warc_head, http_head), payload in zip(headers, batch["payload"]):
                buffer = payload.as_buffer()
                stream = pa.BufferReader(buffer)
                yield from _read_chunks(
                    warc_head, http_head, stream, buffer.size, chunk_bytes
                )

    return records.mapInArrow(
        lambda batches: _batch_chunks(iter_chunks(batches)), CHUNK_SCHEMA
    )


def write_archives(chunks: DataFrame, folder: str, *, in_order: bool = False) -> None:
    """Stream a chunk table into a new `folder`: one file per task, one gzip member per record.

    Set `in_order` to skip the shuffle when each record's chunks are already contiguous and sorted
    within one partition. A record with a missing or duplicate chunk raises an error.
    """
    spark = chunks.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    projected_chunks = chunks.select(
        "chunk_no", "is_last", "warc_head", "http_head", "data"
    )
    output_paths = projected_chunks.mapInArrow(
        partial(_write_archive, folder), "path string"
    )
    output_paths.write.format("noop").mode("append").save()
    files.write_bytes(spark, files.join(folder, "_SUCCESS"), b"")


def _write_archive(folder: str, batches: Batches) -> Batches:
    path = f"{folder}/{part_name('part')}.warc.gz"
    archive, expected_chunk_no = None, 0
    with ExitStack() as stack:
        for batch in batches:
            archive = archive or stack.enter_context(create(path))
            for chunk_no, is_last, warc_head, http_head, data in zip(
                *batch.to_pydict().values()
            ):
                if chunk_no != expected_chunk_no:
                    raise ValueError(
                        f"Expected chunk {expected_chunk_no}, not {chunk_no}, of {warc_head!r}"
                    )
                if chunk_no == 0:
                    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
                    data = warc_head.encode() + http_head + data
                archive.write(compressor.compress(data))
                if is_last:
                    archive.write(
                        compressor.compress(2 * _CRLF.encode()) + compressor.flush()
                    )
                expected_chunk_no = 0 if is_last else chunk_no + 1
        if expected_chunk_no:
            raise ValueError(
                f"The last record of {path} lacks its chunk {expected_chunk_no}"
            )
    if archive:
        yield pa.record_batch({"path": [path]})


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in `folder`, from any WARC writer, into a chunk table.

    The payload of an HTTP record is the raw body following the HTTP headers. For other records it
    is the whole content block. A corrupt or truncated archive raises an error with its path.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for path in batch["path"].tolist():
                try:
                    with io.BufferedReader(open_stream(path), SLICE_BYTES) as stream:
                        yield from _batch_chunks(_read_records(stream, chunk_bytes))
                except (OSError, ValueError) as error:
                    raise ValueError(f"Cannot read {path}: {error}") from error

    return reader.load(folder).select("path").mapInArrow(read_partition, CHUNK_SCHEMA)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[_Chunk]:
    while version := stream.readline(_MAX_HEAD_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        warc_head = (version + _read_headers(stream, _MAX_HEAD_BYTES)).decode(
            errors="replace"
        )
        length = _parse_header_field(warc_head, "Content-Length")
        if not length.isdigit():
            raise ValueError("a record does not state its length")
        is_http = _parse_header_field(warc_head, "Content-Type").startswith(
            "application/http"
        )
        http_head = (
            _read_headers(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
        )
        yield from _read_chunks(
            warc_head, http_head, stream, int(length) - len(http_head), chunk_bytes
        )


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read through the first blank line, consuming at most `max_bytes` bytes."""
    headers = bytearray()
    while line := stream.readline(max_bytes - len(headers)):
        headers += line
        if not line.strip(b"\r\n"):
            break
    return bytes(headers)


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def _parse_header_field(warc_head: str, name: str) -> str:
    match = re.search(_field_pattern(name), warc_head)
    return match[1].rstrip(" ") if match else ""


def header_field(name: str) -> Column:
    """Extract a header field from a chunk table's `warc_head` column, or null if it is missing."""
    return nullif(rtrim(regexp_extract("warc_head", _field_pattern(name), 1)), lit(""))


def _read_chunks(
    warc_head: str, http_head: bytes, payload: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[_Chunk]:
    """Read `size` bytes of `payload`, keeping at most one chunk in memory."""
    record_id = _parse_header_field(warc_head, "WARC-Record-ID")
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, size)
        data = payload.read(stop - start)
        if len(data) < stop - start:
            raise ValueError(f"record {record_id} is cut short")
        hasher.update(data)
        running_digest = base64.b32encode(hasher.digest()).decode()
        yield _Chunk(
            record_id,
            chunk_no,
            stop == size,
            warc_head,
            http_head,
            data,
            stop,
            running_digest,
        )


def _batch_chunks(chunks: Iterable[_Chunk]) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), _Chunk._fields)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), _Chunk._fields)


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, with the size and digest of its full payload.

    Both are computed from the stored bytes. A revisit inherits them from the referenced record,
    whose page id is `refers_to`. All three are null if that record is not in the table.
    """
    records = keep(
        chunks.filter("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Refers-To").alias("original_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    ).dropDuplicates(["original_id"])
    referenced_originals = keep(
        originals.join(revisits.select("original_id").distinct(), "original_id")
    )
    resolved_revisits = lookup_join(
        revisits, referenced_originals, ["original_id"], "left"
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "original_id"
    )

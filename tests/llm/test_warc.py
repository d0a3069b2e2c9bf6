import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starsift.llm import queries, warc
from tests.llm import corpus
from tests.support import create_df, collect_sorted, sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
LONG_TEXT = corpus.generate_text(40_000, 1)
# Synthetic pages; one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", "<p>é</p>"),
    (3, "https://example.org/b c\r\nWARC-Type: revisit", "<p>é</p>"),
    (None, "https://example.org/n", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://example.org/long", LONG_TEXT),
    (6, "https://example.org/long", LONG_TEXT),
    (7, "https://example.org/trap", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_summary(page_id, html: str, refers_to=None) -> tuple:
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(html.encode()), digest(html.encode()), record_type, refers_to


def index(spark, archive_dir) -> Counter:
    return Counter(
        collect_sorted(
            warc.index_records(warc.read_archives(spark, str(archive_dir))),
            *SUMMARY_COLUMNS,
        )
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    pages = corpus.with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)
    )
    warc.archive_pages(pages, str(archive_dir), chunk_bytes=1_000)
    return archive_dir


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, archives):
    assert index(spark, archives) == Counter(
        [
            expected_summary(1, "<p>é</p>", 3),
            expected_summary(3, "<p>é</p>"),
            expected_summary(None, "<p>é</p>", 3),
            expected_summary(4, "", 5),
            expected_summary(5, ""),
            expected_summary(6, LONG_TEXT),
            expected_summary(6, LONG_TEXT, 6),
            expected_summary(7, EDGE_CASE_PAGES[-1][2]),
        ]
    )


def test_archives_conform_to_warc_spec(archives):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archives.glob("*.warc.gz")
    )
    record_ids = set()
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        if fields["WARC-Type"] == "response":
            payload = content[:length].split(b"\r\n\r\n", 1)[1]
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert content[length : length + 4] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        content = content[length + 4 :]
    assert len(record_ids) == len(EDGE_CASE_PAGES)


def test_large_payload_is_split_into_numbered_chunks_with_cumulative_digests(
    spark, archives
):
    chunks = warc.read_archives(spark, str(archives), chunk_bytes=50_000)
    rows = chunks.filter("bytes_so_far >= 50000").orderBy("chunk_no").collect()
    payload = LONG_TEXT.encode()
    assert b"".join(row.data for row in rows) == payload
    for chunk_no, row in enumerate(rows):
        assert (row.chunk_no, row.is_last) == (chunk_no, row is rows[-1])
        assert row.digest_so_far == digest(payload[: 50_000 * (chunk_no + 1)])


def test_shuffled_chunks_round_trip_and_missing_chunk_raises(spark, archives, tmp_path):
    chunks = warc.read_archives(spark, str(archives), chunk_bytes=3_000).repartition(5)
    warc.write_archives(chunks, str(tmp_path / "whole"))
    assert index(spark, tmp_path / "whole") == index(spark, archives)
    with pytest.raises(PythonException, match="Expected chunk 2"):
        warc.write_archives(chunks.filter("chunk_no != 2"), str(tmp_path / "gap"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    warc.archive_pages(pages, str(tmp_path), min_revisit_bytes=3)
    expected = [
        expected_summary(1, "ab"),
        expected_summary(2, "ab"),
        expected_summary(3, "abc", 4),
        expected_summary(4, "abc"),
    ]
    assert index(spark, tmp_path) == Counter(expected)


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    assert list(index(spark, tmp_path)) == [
        (None, 5, digest(b"hello"), "resource", None)
    ]
    (tmp_path / "short.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="short.warc.*cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_accepts_empty_input_and_rejects_non_empty_output_dir(
    spark, archives, tmp_path
):
    warc.archive_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert not index(spark, tmp_path / "new")
    with pytest.raises(FileExistsError):
        warc.archive_pages(create_df(spark, PAGES_SCHEMA, []), str(archives))


def test_archived_pages_query_on_sample_data(spark):
    expected = [
        expected_summary(page_id, html)
        for page_id, _, html in corpus.sample_rows("pages")
    ]
    assert (
        collect_sorted(queries.archived_pages(spark, sample_dir("sf0.001"))) == expected
    )

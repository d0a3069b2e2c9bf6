import os
import random
from datetime import date

import pytest

from starsift.operators.profiling import audit_files
from starsift.schemas import RAW_SCHEMA
from starsift.sources import raw_files
from starsift.sources.layers import read_layer
from starsift.streaming.curation import start_bronze_load
from starsift.streaming.runtime import Target
from tests.support import HEADER, create_df, line, collect_sorted

ARCHIVE_SCHEMA = "line_id long, file_name string, line_no long, line_text string"


def streamed(spark, folder, **options):
    target = Target(f"{folder}-bronze", f"{folder}-progress")
    start_bronze_load(
        raw_files.stream_raw(spark, folder, **options), target
    ).awaitTermination()
    return read_layer(spark, target.path)


def test_fields_map_by_position_and_parse_independently(spark, tmp_path):
    lines = [
        "",
        "any header",
        line("A", star_rating="five"),
        "US\tC1\tB",
        line("C") + "\tmore",
    ]
    (tmp_path / "reviews.tsv").write_text("\n".join(lines))
    raw_df = raw_files.read_raw(spark, str(tmp_path))
    assert raw_df.schema == RAW_SCHEMA
    assert collect_sorted(raw_df, "review_id", "star_rating", "review_date") == [
        ("C", 5, date(2024, 3, 1)),
        ("A", None, date(2024, 3, 1)),
        ("B", None, None),
    ]


def test_unclosed_quote_consumes_date_field_only_when_quoting_is_enabled(
    spark, tmp_path
):
    (tmp_path / "reviews.tsv").write_text(HEADER + "\n" + line(review_body='"open'))

    def read(quoted):
        raw_df = raw_files.read_raw(spark, str(tmp_path), quoted=quoted)
        return collect_sorted(raw_df, "review_body", "review_date")

    assert read(quoted=True) == [("open\t2024-03-01", None)]
    assert read(quoted=False) == [('"open', date(2024, 3, 1))]


def test_lineage_preserves_special_characters_in_file_name(spark, tmp_path):
    (tmp_path / "q1 + q2.tsv").write_text(HEADER + "\n" + line())
    raw_df = raw_files.read_raw(spark, str(tmp_path))
    bronze_df = raw_files.with_lineage(raw_df, raw_files.source_file_name())
    assert collect_sorted(bronze_df, "source_file") == [("q1 + q2.tsv",)]


def test_bucketed_restore_preserves_file_contents_and_names(spark, tmp_path):
    texts = [HEADER, line("A"), line("B")]
    archive = [
        (9 * f + n, f"{f}.tsv", n, text)
        for f in range(9)
        for n, text in enumerate(texts)
    ]
    lines_df = create_df(spark, ARCHIVE_SCHEMA, archive)

    raw_files.restore_files(
        lines_df, str(tmp_path / "raw"), lines_per_piece=2, shelves=2
    )

    assert len(list(tmp_path.glob("raw/shelf=*"))) == 2
    assert len(list(tmp_path.glob("raw/shelf=*/file_name=*"))) == 9
    raw_df = raw_files.read_raw(spark, str(tmp_path / "raw"))
    lineage_df = raw_df.select(raw_files.source_file_name(), "review_id")
    assert collect_sorted(lineage_df) == [
        (f"{f}.tsv", review_id) for f in range(9) for review_id in "AB"
    ]


def test_large_file_is_restored_in_chunks_without_data_loss(spark, tmp_path):
    texts = [""] * 12 + [HEADER] + [line(f"R{n}") if n % 7 else " " for n in range(60)]
    archive = [(n, "big.tsv", n, text) for n, text in enumerate(texts, 1)]
    random.Random(1).shuffle(archive)
    lines_df = create_df(spark, ARCHIVE_SCHEMA, archive)

    raw_files.restore_files(lines_df, str(tmp_path / "raw"), lines_per_piece=10)

    assert len(list(tmp_path.glob("raw/*/*/part-*"))) == 8
    raw_df = raw_files.read_raw(spark, str(tmp_path / "raw"))
    assert collect_sorted(
        raw_df.select("review_id", raw_files.source_file_name())
    ) == sorted((f"R{n}", "big.tsv") for n in range(60) if n % 7)


@pytest.mark.parametrize("quoted", [True, False])
@pytest.mark.parametrize("load", [raw_files.read_raw, streamed])
def test_preserves_malformed_lines_and_control_characters(
    spark, tmp_path, load, quoted
):
    # Synthetic, deliberately corrupted lines.
    texts = [
        HEADER,
        "\x1a",
        "\x00",
        " \t",
        "\x01\t\x02",
        "\x00ab\x00\t\x00x",
        "c\t" * 25_000,
    ]
    lines_df = create_df(
        spark, ARCHIVE_SCHEMA, [(n, "odd.tsv", n, text) for n, text in enumerate(texts)]
    )
    raw_files.restore_files(lines_df, str(tmp_path / "raw"))

    loaded_rows = collect_sorted(
        load(spark, str(tmp_path / "raw"), quoted=quoted), *RAW_SCHEMA.names[:2]
    )
    assert len(loaded_rows) == audit_files(lines_df).first().data_lines
    assert set(loaded_rows) == {
        ("\x1a", None),
        ("\x00", None),
        ("\x01", "\x02"),
        ("\x00ab\x00", "\x00x"),
        ("c", "c"),
    }


def test_quotes_are_recognized_only_at_field_boundaries(spark, tmp_path):
    expected = {
        '"a\tb"\t"c"': ("a\tb", "c", None),
        '"Nice" one\t5" tall\t""': ('"Nice" one', '5" tall', None),
        '\t"\t': (None, "\t", None),
        '""\tx\t"' + "\t" * 25_000: (None, "x", "\t" * 25_000),
    }
    (tmp_path / "reviews.tsv").write_text("\n".join([HEADER, *expected]))
    raw_df = raw_files.read_raw(spark, str(tmp_path))
    assert set(collect_sorted(raw_df, *RAW_SCHEMA.names[:3])) == set(expected.values())


def test_skips_only_first_header_when_file_spans_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    for name, row_count in {"long": 60, "short": 2, "shorter": 1, "bare": 0}.items():
        (tmp_path / name).write_text("\n".join(["", *[HEADER] * (row_count + 1)]))
    raw_df = raw_files.read_raw(spark, str(tmp_path))
    assert raw_df.rdd.getNumPartitions() > 4
    assert raw_df.count() == raw_df.filter("marketplace = 'marketplace'").count() == 63


def test_stream_ingests_files_regardless_of_age(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "fresh.tsv").write_text(HEADER + "\n" + line("fresh"))
    streamed(spark, str(tmp_path / "raw"))
    (tmp_path / "raw" / "old.tsv").write_text(HEADER + "\n" + line("old"))
    os.utime(tmp_path / "raw" / "old.tsv", (0, 0))
    for _ in range(2):
        bronze_df = streamed(spark, str(tmp_path / "raw"))
        assert collect_sorted(bronze_df, "review_id") == [("fresh",), ("old",)]

"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tests.support import create_df, sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()
# Names that the operators use for their intermediate columns.
_CONFLICTING_COLUMNS = (
    "row key copies bucket task data start length match group band draw document tie cut id"
    " text_key document_key source_key measures place part origin payload content _salt _hash"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words, so that texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, duplicate ids and rows."""
    duplicate_row = (7, generate_text(120, 1), "en", "b")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "One", "en", "a"),
        (5, generate_text(60_000, 2), "en", "b"),
        (
            6,
            "Zwei Wörter \x00 😀 漢字 İ\n\nZwei\n\nZwei\n" + generate_text(80, 3),
            "de",
            "É",
        ),
        duplicate_row,
        duplicate_row,
        (8, generate_text(90, 4), "en", "a"),
        (8, generate_text(90, 5), "en", "a"),
        (None, generate_text(70, 6), None, None),
        (None, None, None, None),
        (-9, "x" * 70_000, "en", "Z"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from row tuples or texts, which get their index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "en", "a")
        for n, row in enumerate(rows)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with intermediate or output names, plus a map with a dotted name."""
    extra_cols = {name: lit("mine") for name in (*_CONFLICTING_COLUMNS, *output_cols)}
    return df.withColumns({**extra_cols, "a.b": create_map(lit("k"), lit(1))})


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_cols: str
) -> None:
    preserved_cols = [
        name for name in _CONFLICTING_COLUMNS if name not in overwritten_cols
    ]
    assert len(set(result.columns)) == len(result.columns)
    actual = {
        tuple(row)
        for row in result.select(*preserved_cols, col("`a.b`")["k"]).collect()
    }
    assert actual == {(*["mine"] * len(preserved_cols), 1)}


def sample_rows(table_name: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(Path(sample_dir(scale), f"{table_name}.parquet"))
    return list(zip(*arrow_table.to_pydict().values()))

"""Small synthetic review tables with a high proportion of edge-case values and ties."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.schemas import BRONZE_SCHEMA, FEED_SCHEMA, PREDICTION_LOG_SCHEMA
from tests.support import HEADER, delivery, line, make_review, utc

LABELS = ["negative", "neutral", "positive"]
REVIEW_BODIES = [
    None,
    "",
    "       ",
    "  short ",
    "sixsix",
    "\t\t\t\t\t\t",
    "👍👍👍👍👍",
    "👍👍👍👍👍👍",
    "<br /><br />",
    "Great\t\n \x0b\x0c BUY<br />again",
    "“Good” «très bon» „gut‟ ‘ok’",
    "3 < 5 and 9 > 2 <> &amp; <<<",
    "a\xa0b m² x_y Été éte МИР 梅洛塔",
    "not good, not good at all",
    "long and winding " * 4_000,
]
REVIEW_DATES = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2023, 12, 31),
    *[date(2024, 3, 1)] * 6,
]
FIELD_VALUES = {
    "marketplace": [None, "US", "us"],
    "customer_id": [None, "", "C2", *["C1"] * 9],
    "product_id": [None, "", "p1", "P2", *["P1"] * 8],
    "product_category": [None, "", "Kitchen", "kitchen"],
    "star_rating": [None, -1, 0, 6, 1, 2, 3, 4, *[5] * 6],
    "helpful_votes": [None, -3, 2**31 - 1],
    "total_votes": [None, 0, 2**31 - 1],
    "vine": [None, "Y", "y", "N"],
    "verified_purchase": [None, "Y", "Y ", "Yes"],
    "review_headline": [None, "", "Fine"],
    "review_body": REVIEW_BODIES,
    "review_date": REVIEW_DATES,
}
REVIEW_IDS = [
    None,
    "",
    "r1",
    "R1 ",
    "É",
    "～",
    "😀",
    *[f"R{n}" for n in range(70)],
    *["HOT"] * 40,
]


def _random_row(rng: random.Random, choices: dict) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _raw_reviews(rng: random.Random) -> pa.Table:
    lineage = {
        "ingestion_timestamp": [utc(2024, 4, 2), utc(2024, 6, 30, 23, 59)],
        "source_file": ["landing/a", "landing/B", ""],
    }
    rows = [
        make_review(rng.choice(REVIEW_IDS), **_random_row(rng, FIELD_VALUES | lineage))
        for _ in range(300)
    ]
    # Add versions that differ in a single column to exercise every tie-breaker.
    for name, values in (FIELD_VALUES | lineage).items():
        rows += [make_review(f"tie on {name}", **{name: value}) for value in values]
    rows.append(make_review(None, review_date=None, source_file="landing/nothing new"))
    return pa.Table.from_pylist(
        _shuffle_with_duplicates(rng, rows), to_arrow_schema(BRONZE_SCHEMA)
    )


def _review_lines(rng: random.Random) -> pa.Table:
    choices = {
        "star_rating": ["", "05", "+4", "4.0", "five", " 3", "٣", "1", "3", "5", "5"],
        "helpful_votes": ["", "-1", "2147483647", "2147483648", "1,204"],
        "review_headline": [
            "",
            '"Nice" one',
            '14" wide',
            '"a\tb"',
            '""',
            " padded ",
            '"dir\\"',
        ],
        "review_body": [
            "short",
            "Long <b>enough</b>",
            '"never closed',
            "# x\\y 👍",
            "é" * 60_000,
        ],
        "review_date": [
            "",
            "2024",
            "2024-3-1",
            "2023-02-29",
            "2024-03-01 x",
            *["2024-03-01"] * 5,
        ],
    }

    def generate_lines(count: int) -> list[str]:
        lines = [
            line(f"R{rng.randrange(40)}", **_random_row(rng, choices))
            for _ in range(count)
        ]
        malformed = [line() + "\tsurplus", "US\tC1", "alone", "", " \t\x0b\x0c", HEADER]
        return _shuffle_with_duplicates(rng, lines + malformed)

    files = {
        "plain.tsv": [HEADER, *generate_lines(80)],
        "late_header.tsv": ["", " \t", HEADER.upper(), *generate_lines(40)],
        "no_header.tsv": [line(star_rating="x") + "\tsurplus", *generate_lines(10)],
        "only_header.tsv": [HEADER],
        "only_blanks.tsv": ["", "  "],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return pa.Table.from_pylist([{"line_id": n, **row} for n, row in enumerate(rows)])


def _review_exports(rng: random.Random) -> pa.Table:
    shared_columns = [
        "product_id",
        "customer_id",
        "marketplace",
        "product_category",
        "vine",
    ]
    choices = {
        "review_id": REVIEW_IDS,
        **{
            name: FIELD_VALUES[name]
            for name in (*shared_columns, "verified_purchase", "review_body")
        },
        "star_rating": [
            None,
            "",
            "five",
            "4,5",
            "0.5",
            "5.5",
            "2.99",
            " 5 ",
            "+3.",
            "4.5",
            "1",
        ],
        "helpful_votes": [
            None,
            "n/a",
            "3.0",
            "-2.7",
            ".5",
            "2147483647.9",
            "99999999999",
        ],
        "review_date": [
            None,
            "2024-3-1",
            "2023-02-29",
            "01/03/2024",
            *["2024-03-01"] * 6,
        ],
        "ingestion_timestamp": [
            None,
            "pending",
            "2024-04-02 01:02:03",
            "2024-04-02T01:02:03.250Z",
            "2024-04-02T01:02:03-03:00",
            "2024-04-31 01:02:03",
            "2024-04-02 25:02:03",
        ],
        "export_note": [None, "checked"],
    }
    rows = [_random_row(rng, choices) for _ in range(300)]
    tie = {
        name: str(value)
        for name, value in make_review("tie").items()
        if name in choices
    }
    rows += [
        tie | {"marketplace": "A", "helpful_votes": "9"},
        tie | {"marketplace": "B"},
    ]
    schema = pa.schema(dict.fromkeys(choices, pa.string()))
    return pa.Table.from_pylist(_shuffle_with_duplicates(rng, rows), schema)


def _review_feed(rng: random.Random) -> pa.Table:
    choices = FIELD_VALUES | {
        "review_id": [*REVIEW_IDS[:40], *[f"N{n}" for n in range(30)], *["HOT"] * 30],
        "arrived_at": [
            utc(2025, 1, 5, 23, 59),
            utc(2025, 1, 6),
            utc(2025, 1, 6, 0, 45),
        ],
        "review_date": [*REVIEW_DATES, date(2025, 1, 5)],
    }
    rows = [delivery(n, **_random_row(rng, choices)) for n in range(200)]
    return pa.Table.from_pylist(
        _shuffle_with_duplicates(rng, rows), to_arrow_schema(FEED_SCHEMA)
    )


def _labelled_reviews(rng: random.Random) -> pa.Table:
    label_phrases = dict(zip(LABELS, ["NOT good", "just okay", "very  good"]))
    rows = []
    for n in range(240):
        label = rng.choices(LABELS, [2, 1, 6])[0]
        text = rng.choice(REVIEW_BODIES[1:]) + rng.choice(
            ["", f" {label_phrases[label]} w{n % 50}"]
        )
        rows.append(
            {"review_id": f"L{n}", "review_text": text, "sentiment_label": label}
        )
    return pa.Table.from_pylist(rows)


def _prediction_log(rng: random.Random) -> pa.Table:
    choices = {
        "model_name": ["", "A", "a", "A"],
        "review_id": [
            None,
            "unlabelled",
            "l1",
            *[f"L{n}" for n in range(20)],
            *["L0"] * 10,
        ],
        "served_label": [None, "", "unsure", "Positive", *LABELS, *LABELS],
        "scored_at": [utc(2025, 1, 5, 23, 59), utc(2025, 1, 6), utc(2025, 1, 20, 8)],
    }
    rows = [{"prediction_id": n, **_random_row(rng, choices)} for n in range(300)]
    rows.append(
        rows[0] | {"prediction_id": -1, "model_name": "silent", "served_label": None}
    )
    return pa.Table.from_pylist(
        _shuffle_with_duplicates(rng, rows), to_arrow_schema(PREDICTION_LOG_SCHEMA)
    )


def _tracked_runs(rng: random.Random) -> pa.Table:
    choices = {
        "experiment": ["", "Nightly", "nightly", "nightly"],
        "run_name": [None, "", "LR_C1", "lr_c1", "silver", "gold", "Gold"],
        "run_status": ["FAILED", "RUNNING", *["FINISHED"] * 6],
        "started_at": [utc(2024, 1, 1) + timedelta(days=day) for day in range(8)],
    }
    return pa.Table.from_pylist(
        [{"run_id": n, **_random_row(rng, choices)} for n in range(120)]
    )


def _run_records(rng: random.Random) -> pa.Table:
    edge_case_values = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0]
    choices = {
        "run_id": range(130),
        "kind": ["param", "metric", "metric", "metric"],
        "entry_name": [
            "precision",
            "recall",
            "f1_score",
            "f1_score",
            "F1_score",
            "invalid_rows",
        ],
        "num_value": [*edge_case_values, *[n / 10 for n in range(10)]],
        "str_value": [None, "1", "1.0", "0.5", "balanced"],
        "logged_at": [utc(2024, 2, 1), utc(2024, 2, 2)],
    }
    rows = [{"record_id": n, **_random_row(rng, choices)} for n in range(1_200)]
    return pa.Table.from_pylist(_shuffle_with_duplicates(rng, rows))


def write(output_dir: Path, *, seed: int = 7, empty: bool = False) -> str:
    """Write all tables to `output_dir` as Parquet. If `empty` is set, write only the schemas."""
    builders = {
        "raw_reviews": _raw_reviews,
        "review_lines": _review_lines,
        "review_exports": _review_exports,
        "review_feed": _review_feed,
        "labelled_reviews": _labelled_reviews,
        "prediction_log": _prediction_log,
        "tracked_runs": _tracked_runs,
        "run_records": _run_records,
    }
    for name, build in builders.items():
        table = build(random.Random(seed))
        pq.write_table(
            table.schema.empty_table() if empty else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

import pytest

from starsift.cli import main
from starsift.sources.layers import read_layer
from starsift.tracking.store import RunStore
from tests import dense
from tests.support import HEADER, delivery, create_feed_df, line, collect_sorted

STAR_RATING_BY_LABEL = {"negative": 1, "neutral": 3, "positive": 5}


def test_end_to_end_from_raw_files_to_predictions(spark, tmp_path, capsys):
    reviews = dense.generate_reviews(200)[2:]
    lines = [
        line(review_id, review_body=text, star_rating=STAR_RATING_BY_LABEL[label])
        for review_id, text, label in reviews
    ]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "reviews.tsv").write_text("\n".join([HEADER, *lines]), "utf-8")
    root = str(tmp_path)
    feed_path = str(tmp_path / "feed")
    predictions_path = str(tmp_path / "predictions")
    create_feed_df(
        spark, [delivery(1, "new", review_body="broken, refund")]
    ).write.parquet(feed_path)

    main(["ingest", "--root", root, "--by-month"])
    main(
        ["train", "--root", root, "--sample", "1", "--variants", "NB_alpha02", "LR_C1"]
    )
    main(["apply-feed", "--root", root, "--feed", feed_path])
    main(["score", "--root", root, "--output", predictions_path])

    assert "Gold months rewritten: 2024-03" in capsys.readouterr().out
    predictions = dict(
        collect_sorted(
            read_layer(spark, predictions_path), "review_id", "predicted_label"
        )
    )
    assert len(predictions) == len(reviews) + 1
    assert predictions["new"] == "negative"

    main(["retrain", "--root", root])
    run = (
        RunStore(spark, f"{root}/runs").runs().filter("run_name = 'NB_alpha02'").first()
    )
    main(["repeat", "--root", root, "--runs", str(run.run_id)])
    main(["history", "--root", root])
    stdout = capsys.readouterr().out
    assert "The new version is" in stdout and "changed_predictions" in stdout
    assert all(
        word in stdout for word in ("retention_ratio", "NB_alpha02", "LR_C1", "current")
    )


def test_stream_ingests_each_file_once(spark, tmp_path):
    dirs = {name: tmp_path / name for name in ("inbox", "output", "checkpoint")}
    dirs["inbox"].mkdir()
    for name in ("b", "a"):
        (dirs["inbox"] / f"{name}.tsv").write_text(
            HEADER + "\n" + line(name, vine='"open')
        )
        main(
            [
                "stream",
                "bronze",
                "--no-quotes",
                *[f"--{k}={path}" for k, path in dirs.items()],
            ]
        )
    bronze = read_layer(spark, str(dirs["output"]))
    assert collect_sorted(bronze, "review_id", "source_file") == [
        ("a", "a.tsv"),
        ("b", "b.tsv"),
    ]
    assert collect_sorted(bronze, "vine") == [('"open',)] * 2


def test_refine_reads_streamed_bronze_and_quarantines_rejected_rows(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [HEADER, line("A"), line("A"), line("B", star_rating=7)]
    (tmp_path / "raw" / "reviews.tsv").write_text("\n".join(lines))
    dirs = {"inbox": "raw", "output": "bronze", "checkpoint": "progress"}

    main(
        [
            "stream",
            "bronze",
            *[f"--{key}={tmp_path / name}" for key, name in dirs.items()],
        ]
    )
    main(["refine", f"--root={tmp_path}", f"--quarantine={tmp_path / 'rejects'}"])

    gold, rejects = (
        read_layer(spark, str(tmp_path / name)) for name in ("gold", "rejects")
    )
    assert collect_sorted(gold, "review_id") == [("A",)]
    assert collect_sorted(rejects, "review_id", "reason") == [
        ("A", "duplicate"),
        ("B", "bad_rating"),
    ]


def test_builds_gold_from_streamed_and_compacted_silver(spark, tmp_path):
    dirs = {"inbox": "feed", "output": "silver", "checkpoint": "progress"}
    options = [f"--{key}={tmp_path / name}" for key, name in dirs.items()]
    for delivery_id, review_id in enumerate("AB"):
        create_feed_df(spark, [delivery(delivery_id, review_id)]).write.parquet(
            str(tmp_path / "feed"), "append"
        )
        main(["stream", "silver", *options])
    main(["compact", f"--table={tmp_path / 'silver'}"])
    main(["build-gold", f"--root={tmp_path}"])

    assert (tmp_path / "silver" / "snapshot=0").exists()
    assert collect_sorted(read_layer(spark, str(tmp_path / "gold")), "review_id") == [
        ("A",),
        ("B",),
    ]


def test_queries_are_listed_and_run_by_name(spark, data_dirs, capsys):
    main(["list"])
    assert "sentiment_summary " in capsys.readouterr().out
    main(["query", "sentiment_summary", "--data", data_dirs["sample"]])
    assert "positive" in capsys.readouterr().out


def test_missing_required_option_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "scoring", "--inbox=i", "--output=o", "--checkpoint=c"])
    assert "needs --model" in capsys.readouterr().err

"""The command line: `python -m starsift <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starsift.jobs import feed, ingestion, retraining, training
from starsift.jobs.ingestion import Folders
from starsift.ml.evaluation import SCORES
from starsift.ml.variants import VARIANTS_BY_NAME
from starsift.operators.silver import get_rejected_rows
from starsift.plans.catalogue import discover_queries
from starsift.schemas import FEED_SCHEMA, PREDICTION_LOG_SCHEMA
from starsift.session import build_session
from starsift.sources import files, layers
from starsift.sources.change_log import ChangeLog
from starsift.sources.raw_files import stream_raw
from starsift.streaming import curation, monitors
from starsift.streaming.runtime import MAX_BATCH_BYTES, Target, read_parquet_stream
from starsift.tracking.history import (
    build_leaderboard,
    compute_metric_changes,
    get_scored_runs,
)
from starsift.tracking.registry import ModelRegistry
from starsift.tracking.store import RunStore

_STREAM_STARTERS = {
    "ingestion": curation.start_ingestion,
    "silver": curation.start_silver_upsert,
    "gold": curation.start_gold_append,
    "daily-sentiment": monitors.start_daily_sentiment,
    "quality": monitors.start_quality_monitor,
    "product-sentiment": monitors.start_product_sentiment,
}


def _get_run_store(spark: SparkSession, args: argparse.Namespace) -> RunStore:
    return RunStore(spark, files.join(args.root, "runs"), args.experiment)


def _get_model_registry(spark: SparkSession, args: argparse.Namespace) -> ModelRegistry:
    return ModelRegistry(spark, files.join(args.root, "registry"))


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take raw review files through bronze, validation, silver and gold."""
    folders = Folders.under(args.root)
    folders = replace(folders, raw=args.raw or folders.raw)
    store = _get_run_store(spark, args)
    run_ids = ingestion.run_ingestion(
        spark,
        folders,
        store,
        quoted=not args.no_quotes,
        per_file_lineage=args.per_file_lineage,
        by_month=args.by_month,
    )
    _show(ingestion.stage_metrics(store, run_ids).orderBy("stage", "metric"))


def refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold from the stored bronze layer, such as one that a stream fills."""
    folders = Folders.under(args.root)
    bronze = layers.read_layer(spark, folders.bronze)
    gold = ingestion.refine(
        bronze, folders, _get_run_store(spark, args), by_month=args.by_month
    )
    if args.quarantine:
        layers.write_layer(get_rejected_rows(bronze), args.quarantine)
    _show(gold.limit(5))


def build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild gold from the stored silver layer, such as one that a stream keeps current."""
    folders = Folders.under(args.root)
    silver = layers.read_layer(spark, folders.silver)
    ingestion.build_gold(
        silver, folders.gold, _get_run_store(spark, args), by_month=args.by_month
    )


def apply_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and corrected reviews into layers that were ingested with --by-month."""
    folders = Folders.under(args.root)
    deliveries = spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    print(
        "Silver months rewritten:",
        *feed.upsert_silver(deliveries, folders.silver) or ["none"],
    )
    print(
        "Gold months rewritten:",
        *feed.refresh_gold(deliveries, folders.gold) or ["none"],
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and compare classifiers on the gold layer, and register the best one."""
    setup = training.TrainingSetup(
        sample_fraction=args.sample,
        test_fraction=args.test,
        stratified=args.stratified,
        seed=args.seed,
        max_terms=args.max_terms,
    )
    data = setup.load(spark, Folders.under(args.root).gold)
    variants = [VARIANTS_BY_NAME[name] for name in args.variants]
    models_path = files.join(args.root, "models")
    results = training.run_sweep(
        data, _get_run_store(spark, args), models_path, variants
    )
    ranked = training.register_best(results, _get_model_registry(spark, args), setup)
    _show(ranked.select("model_rank", "model_name", *SCORES, "registered"))


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit one variant on today's gold layer, and promote it if it beats the current model."""
    gold = layers.read_layer(spark, Folders.under(args.root).gold)
    places = (
        _get_model_registry(spark, args),
        _get_run_store(spark, args),
        files.join(args.root, "models"),
    )
    promoted = retraining.retrain(gold, VARIANTS_BY_NAME[args.variant], *places)
    print("The new version is", "current" if promoted else "rejected")


def repeat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repeat training runs from their records alone, and compare the results."""
    models_path = files.join(args.root, "models")
    compared = retraining.reproduce_runs(
        _get_run_store(spark, args), args.runs, models_path
    )
    _show(
        compared.select(
            "run_name", "metrics.f1_score", "repeated_f1", "changed_predictions"
        )
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the sentiment of every gold review with a saved model."""
    model_path = args.model or _get_model_registry(spark, args).current_model_path(
        args.experiment
    )
    gold = layers.read_layer(spark, Folders.under(args.root).gold)
    training.score_reviews(gold, model_path, args.output)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how the ingestion metrics have moved, the best runs and the registered versions."""
    store = _get_run_store(spark, args)
    ours = col("experiment") == args.experiment
    runs = store.runs().filter(ours)
    records = store.records()
    changes = compute_metric_changes(runs, records, ingestion.STAGES)
    _show(changes.drop("experiment").orderBy(desc("started_at"), "metric"))
    _show(
        build_leaderboard(get_scored_runs(runs, records))
        .drop("experiment")
        .orderBy("model_rank")
    )
    versions = _get_model_registry(spark, args).versions().filter(ours)
    _show(
        versions.drop("experiment", "description", "tags").orderBy(
            desc("model_version")
        )
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in an inbox folder."""
    target = Target(args.output, args.checkpoint, args.interval)
    limit = {"maxBytesPerTrigger": str(args.batch_bytes)}
    if args.job == "bronze":
        raw = stream_raw(spark, args.inbox, quoted=not args.no_quotes, **limit)
        running = curation.start_bronze_load(raw, target)
    elif args.job == "model-metrics":
        served = read_parquet_stream(spark, args.inbox, PREDICTION_LOG_SCHEMA, **limit)
        running = monitors.start_model_metrics(
            served, target, spark.read.parquet(args.truth)
        )
    else:
        deliveries = read_parquet_stream(spark, args.inbox, FEED_SCHEMA, **limit)
        if args.job == "scoring":
            running = curation.start_scoring(deliveries, target, args.model)
        else:
            running = _STREAM_STARTERS[args.job](deliveries, target)
    running.awaitTermination()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a snapshot of a table that a stream upserts into, and list its expired folders."""
    print(*ChangeLog.open(spark, args.table).compact(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of review tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        layers.write_layer(result, args.output)
    else:
        _show(result)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(action: Callable, *, on_layers: bool) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        if on_layers:
            command.add_argument(
                "--root", required=True, help="folder of layers, runs and models"
            )
            command.add_argument(
                "--experiment", default="reviews", help="name to record under"
            )
        return command

    command = add(ingest, on_layers=True)
    command.add_argument(
        "--raw", help="folder of tab-separated files (default: ROOT/raw)"
    )
    command.add_argument(
        "--no-quotes", action="store_true", help="read quotes as plain text"
    )
    command.add_argument(
        "--per-file-lineage", action="store_true", help="note each row's file"
    )
    command.add_argument(
        "--by-month", action="store_true", help="store silver and gold by month"
    )

    command = add(refine, on_layers=True)
    command.add_argument(
        "--by-month", action="store_true", help="store silver and gold by month"
    )
    command.add_argument(
        "--quarantine", help="folder to replace with the rows that miss silver"
    )

    command = add(build_gold, on_layers=True)
    command.add_argument("--by-month", action="store_true", help="store gold by month")

    command = add(apply_feed, on_layers=True)
    command.add_argument("--feed", required=True, help="Parquet table of deliveries")

    command, usual = add(train, on_layers=True), training.TrainingSetup()
    command.add_argument(
        "--sample", type=float, default=usual.sample_fraction, help="share used"
    )
    command.add_argument(
        "--test", type=float, default=usual.test_fraction, help="share held out"
    )
    command.add_argument(
        "--stratified", action="store_true", help="hold out that share per label"
    )
    command.add_argument("--seed", type=int, default=usual.seed)
    command.add_argument("--max-terms", type=int, default=usual.max_terms)
    command.add_argument(
        "--variants",
        nargs="+",
        choices=VARIANTS_BY_NAME,
        default=list(VARIANTS_BY_NAME),
    )

    command = add(retrain, on_layers=True)
    command.add_argument("--variant", choices=VARIANTS_BY_NAME, default="LR_C1")

    command = add(repeat, on_layers=True)
    command.add_argument(
        "--runs", type=int, nargs="+", required=True, help="ids of training runs"
    )

    command = add(score, on_layers=True)
    command.add_argument(
        "--model", help="model folder (default: the current registered one)"
    )
    command.add_argument(
        "--output", required=True, help="folder to replace with the predictions"
    )

    add(history, on_layers=True)

    command = add(stream, on_layers=False)
    command.add_argument(
        "job", choices=["bronze", *_STREAM_STARTERS, "scoring", "model-metrics"]
    )
    command.add_argument("--inbox", required=True)
    command.add_argument("--output", required=True)
    command.add_argument("--checkpoint", required=True)
    command.add_argument(
        "--interval", help="such as '1 minute' (default: catch up, then stop)"
    )
    command.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="input of one batch"
    )
    command.add_argument(
        "--no-quotes", action="store_true", help="as in ingest, for bronze"
    )
    command.add_argument("--model", help="model folder, for the scoring job")
    command.add_argument("--truth", help="labelled reviews, for the model-metrics job")

    command = add(compact, on_layers=False)
    command.add_argument("--table", required=True, help="folder of the table")

    command = add(query, on_layers=False)
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    command.add_argument(
        "--output", help="folder to replace with the result (default: show it)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32} {_get_docstring_summary(function)}")
        return
    if args.command == "stream":
        needed = {"scoring": "model", "model-metrics": "truth"}.get(args.job)
        if needed and not getattr(args, needed):
            parser.error(f"the {args.job} job needs --{needed}")
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.action(
        build_session(dict(setting.split("=", 1) for setting in args.conf)), args
    )

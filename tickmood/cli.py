"""The command line, for people and schedulers. Exit status 3 means that a quality check failed."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickmood.catalog import CATALOG
from tickmood.learning.bigrams import TERM_RATIOS
from tickmood.learning.transformer import Classifier
from tickmood.models.layers import Layers
from tickmood.models.staging import read_posts, read_ticks
from tickmood.plans.build import build_marts, read_asset_names, rebuild_marts
from tickmood.plans.refresh import refresh_marts
from tickmood.plans.replay import landed_messages
from tickmood.quality.gate import PUBLISH
from tickmood.quality.mart_checks import check_release, find_violations
from tickmood.schemas import PANIC_MART, RAW_PRICES, TRACKED_ASSETS
from tickmood.scratch import materialize
from tickmood.serving.explore import query, register_inputs, register_release
from tickmood.serving.published import PAGES, published_page
from tickmood.session import get_or_create_session
from tickmood.settings import DEFAULTS, Settings
from tickmood.sources import kafka
from tickmood.sources.tables import read_table
from tickmood.sources.warehouse import MissingTableError, Warehouse
from tickmood.streaming.alerts import AnomalyAlerts, FeedSilences
from tickmood.streaming.gate import GatedRefresh
from tickmood.streaming.ingest import Deduplication, Ingestion, MessageJob
from tickmood.streaming.marts import LiveAnomalies, LivePanic, LiveScorecard
from tickmood.streaming.posts import LiveScoring, MoodWindows, PostReactions

EXIT_CHECK_FAILED = 3

STREAM_JOBS = {
    job.name: job
    for job in (
        Ingestion,
        Deduplication,
        GatedRefresh,
        LiveAnomalies,
        LivePanic,
        LiveScorecard,
        MoodWindows,
        PostReactions,
        AnomalyAlerts,
        FeedSilences,
        LiveScoring,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.command == "list":
        for name, job in sorted(CATALOG.items()):
            print(f"{name:32} {_get_doc_summary(job)}")
        return 0
    try:
        return options.handler(get_or_create_session(), options) or 0
    except MissingTableError as error:
        raise SystemExit(str(error)) from error


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or report of the catalogue."""
    job = CATALOG[options.name]
    arguments = dict(options.param)
    if options.warehouse is not None:
        arguments["target"] = options.warehouse
    if unknown := set(arguments) - set(inspect.signature(job).parameters):
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unknown))}")
    _write_or_show(job(spark, options.data, **arguments), options)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the three marts without the quality gate."""
    build_marts(
        Warehouse(spark, options.warehouse),
        options.data,
        options.source,
        options.settings,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Gate the landing tables, then publish the marts or quarantine the run."""
    warehouse = Warehouse(spark, options.warehouse)
    report = refresh_marts(warehouse, options.data, options.run_id, options.settings)
    report.show(truncate=60)
    return 0 if report.first()["decision"] == PUBLISH else EXIT_CHECK_FAILED


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Test the staging layer and a warehouse's marts, or without one freshly built marts."""
    warehouse = Warehouse.at(spark, options.warehouse)
    release = warehouse.current()
    tracked = read_asset_names(spark, options.data)
    raw_dir = warehouse.root if release.has(RAW_PRICES) else options.data
    layers = Layers(read_ticks(spark, raw_dir), read_posts(spark, raw_dir))
    if options.warehouse is None:
        release = rebuild_marts(warehouse, layers, tracked)
    outcomes = materialize(check_release(layers, release, tracked))
    outcomes.orderBy("passed", "model", "column_name", "rule").show(100, truncate=False)
    violations = find_violations(release.read(PANIC_MART)).count()
    print(f"{violations} violations of the panic mart's invariants")
    return (
        0
        if violations == 0 and outcomes.where("NOT passed").isEmpty()
        else EXIT_CHECK_FAILED
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    kind, extras = STREAM_JOBS[options.job], {}
    if options.brokers and not issubclass(kind, MessageJob):
        raise SystemExit(
            f"{options.job} reads landing tables; give their folder with --data"
        )
    if kind is GatedRefresh:
        extras["tracked"] = read_table(spark, options.data, TRACKED_ASSETS)
    warehouse = Warehouse(spark, options.warehouse)
    if kind is LiveScoring and (
        options.model_dir or not warehouse.current().has(TERM_RATIOS)
    ):
        extras["classifier"] = Classifier.load(spark, options.data, options.model_dir)
    job = kind(
        warehouse, options.checkpoint, options.settings, options.batch_bytes, **extras
    )
    if options.brokers:
        source = kafka.subscribe(
            spark, kafka.subscription_options(options.brokers, job.batch_bytes)
        )
    else:
        source = job.open(options.data)
    every = None if options.every is None else timedelta(seconds=options.every)
    job.start(source, every).awaitTermination()
    if options.close:
        job.close()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send both landing tables to a Kafka broker."""
    kafka.produce(landed_messages(spark, options.data), options.brokers)


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read a dashboard page from the published marts."""
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(published_page(warehouse, options.page, options.asset), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a read-only query over the tables and views of any layer."""
    if options.data:
        register_inputs(spark, options.data)
    if options.warehouse:
        register_release(Warehouse(spark, options.warehouse).current())
    _write_or_show(query(spark, options.statement, dict(options.param)), options)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a warehouse's tables and how far its jobs have got."""
    release = Warehouse(spark, options.warehouse).current()
    print(f"release {release.number}" if release.number else "nothing is published yet")
    for name in release.table_names:
        print(f"{name}: {release.read(name).count()} rows")
    for key, value in release.progress.items():
        print(f"{key} = {value}")


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that only older releases read, for a retention job to expire."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _read_settings(path: str) -> Settings:
    return Settings.from_toml(Path(path).read_text(encoding="utf-8"))


def _get_doc_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickmood", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs and reports of the catalogue.")
    folders = {
        "data": "folder of the input tables",
        "warehouse": "folder of the published tables",
    }

    def command(
        handler, *, needs=(), takes=(), delivers=False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"), help=_get_doc_summary(handler)
        )
        sub.set_defaults(handler=handler)
        for folder in (*needs, *takes):
            sub.add_argument(
                f"--{folder}", required=folder in needs, help=folders[folder]
            )
        if delivers:
            sub.add_argument(
                "--output", help="new folder for the whole result, as Parquet"
            )
            sub.add_argument(
                "--rows", type=int, default=20, help="rows to print without --output"
            )
        return sub

    run = command(_run, needs=["data"], takes=["warehouse"], delivers=True)
    run.add_argument(
        "name", choices=CATALOG, metavar="name", help="see the list command"
    )

    build = command(_build, needs=["data", "warehouse"])
    build.add_argument("--source", choices=["csv", "landing"], default="csv")

    refresh = command(_refresh, needs=["data", "warehouse"])
    refresh.add_argument("--run-id", help="the same for each retry of a run")

    command(_check, needs=["data"], takes=["warehouse"])

    stream = command(_stream, needs=["warehouse"])
    stream.add_argument("job", choices=STREAM_JOBS)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=folders["data"])
    source.add_argument(
        "--brokers", help="Kafka servers, for the jobs that read messages"
    )
    stream.add_argument(
        "--checkpoint", help="progress folder; by default inside the warehouse"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="most input per batch, oldest files first"
    )
    stream.add_argument("--model-dir", help="exported classifier, for scored_posts")
    ending = stream.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", type=float, help="keep running, one batch in so many seconds"
    )
    ending.add_argument(
        "--close", action="store_true", help="also emit held rows, provisionally"
    )

    for sub in (build, refresh, stream):
        sub.add_argument(
            "--settings", type=_read_settings, default=DEFAULTS, metavar="TOML_FILE"
        )

    command(_publish, needs=["data"]).add_argument("--brokers", required=True)

    page = command(_page, needs=["warehouse"], delivers=True)
    page.add_argument("page", choices=PAGES)
    page.add_argument(
        "--asset", help="only this asset's rows; a time series comes oldest first"
    )

    sql = command(_sql, takes=["data", "warehouse"], delivers=True)
    sql.add_argument("statement")
    for sub in (run, sql):
        sub.add_argument(
            "--param", action="append", nargs=2, default=[], metavar=("NAME", "VALUE")
        )

    command(_status, needs=["warehouse"])
    unused = command(_unused, needs=["warehouse"])
    unused.add_argument(
        "--keep", type=int, default=2, help="releases that must stay readable"
    )
    return parser

"""Command-line interface. Run ``python -m tickfolio <command>`` or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickfolio.jobs import ingest, maintenance, reports
from tickfolio.operators.returns import DEFAULT_RULE, OutlierRule
from tickfolio.plans import (
    feeds,
    holdings,
    loads,
    models,
    performance,
    prices,
    streams,
    valuation,
)
from tickfolio.plans import maintenance as maintenance_plans
from tickfolio.schemas import HOLDING_CHANGES, PRICE_PAYLOADS, RAW_PRICES, STAGED_ROWS
from tickfolio.session import build_session
from tickfolio.sources.csv_files import CsvSources
from tickfolio.sources.database import PriceDatabase
from tickfolio.sources.store import Store
from tickfolio.streaming import alerts, monitoring, positions, requests
from tickfolio.streaming import loads as recurring
from tickfolio.streaming import prices as price_streams
from tickfolio.streaming.landing import FILES_PER_BATCH, LandingFolder

# The JDBC URL may contain a password, so read it from the environment instead of the command line.
DATABASE_URL_VARIABLE = "TICKFOLIO_JDBC_URL"

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        loads,
        feeds,
        prices,
        holdings,
        valuation,
        performance,
        maintenance_plans,
        streams,
        models,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

# Batch jobs that apply a store's landing tables to its target tables: command -> (job, *input tables).
TABLE_JOBS = {
    "load-feeds": (ingest.ingest_feed_rows, "raw_prices"),
    "load-deliveries": (ingest.ingest_deliveries_strictly, "raw_prices"),
    "load-payloads": (ingest.ingest_price_payloads, "price_payloads"),
    "reload-rejected": (ingest.reload_rejected_bars, "raw_prices"),
    "evening-run": (reports.load_and_refresh_reports, "raw_prices"),
    "restate": (reports.load_and_restate_valuations, "raw_prices"),
    "insert-staged": (maintenance.insert_staged_rows, "staged_rows"),
    "delete-staged": (maintenance.delete_staged_rows, "staged_rows"),
    "onboard-assets": (maintenance.onboard_assets, "staged_rows", "raw_prices"),
    "merge-holdings": (maintenance.merge_holding_changes, "holding_changes"),
    "compact": (maintenance.compact_tables,),
}

# Streaming jobs: name -> (job, table spec of its input files).
STREAM_JOBS = {
    "prices": (recurring.ingest_prices_incremental, RAW_PRICES),
    "latest-prices": (price_streams.maintain_latest_prices, RAW_PRICES),
    "portfolio-marks": (price_streams.maintain_portfolio_marks, RAW_PRICES),
    "feed-quality": (monitoring.maintain_feed_quality, RAW_PRICES),
    "alerts": (
        lambda landing, _, output: alerts.raise_price_alerts(landing, output),
        RAW_PRICES,
    ),
    "incidents": (
        lambda landing, _, output: monitoring.maintain_fetch_incidents(landing, output),
        PRICE_PAYLOADS,
    ),
    "positions": (
        lambda landing, _, output: positions.maintain_position_history(landing, output),
        HOLDING_CHANGES,
    ),
    "requests": (requests.apply_request_stream, STAGED_ROWS),
}


def _create_tables(store: Store, options: argparse.Namespace) -> list[str]:
    source = Store(store.spark, options.source) if options.source else None
    return maintenance.create_tables(store, source, options.check)


def _import_legacy(store: Store, options: argparse.Namespace) -> DataFrame:
    return maintenance.import_legacy_store(
        store, Store(store.spark, options.source)["legacy_rows"], options.strict
    )


def _get_csv_sources(spark: SparkSession, options: argparse.Namespace) -> CsvSources:
    if options.folder:
        return CsvSources.from_folder(spark, options.folder)
    return CsvSources.from_paths(spark, options.files)


def _load_files(store: Store, options: argparse.Namespace) -> ingest.RunSummary:
    sources = _get_csv_sources(store.spark, options)
    rule = OutlierRule(options.threshold)
    return ingest.ingest_prices(
        store, sources, rule, options.strict, options.date_format
    )


def _load_new_files(
    store: Store, options: argparse.Namespace
) -> list[ingest.RunSummary]:
    output = f"{store.folder}/streams/files"
    return recurring.ingest_price_files_incremental(
        store, options.landing, output, options.files_per_batch, options.date_format
    )


def _load_database(store: Store, options: argparse.Namespace) -> ingest.RunSummary:
    if DATABASE_URL_VARIABLE not in os.environ:
        raise SystemExit(f"Set {DATABASE_URL_VARIABLE} to the database's JDBC URL")
    database = PriceDatabase(store.spark, os.environ[DATABASE_URL_VARIABLE])
    sources = _get_csv_sources(store.spark, options)
    rule = OutlierRule(options.threshold)
    return ingest.ingest_prices_database(
        database,
        sources,
        store.new_run_folder(),
        rule,
        options.strict,
        options.date_format,
    )


def _close_months(store: Store, options: argparse.Namespace) -> DataFrame:
    return reports.publish_statements(
        store, store["holding_changes"], options.start, options.end
    )


def _run_table_job(store: Store, options: argparse.Namespace) -> object:
    job, *input_tables = TABLE_JOBS[options.command]
    return job(store, *(store[name] for name in input_tables))


def _run_stream(store: Store, options: argparse.Namespace) -> object:
    job, spec = STREAM_JOBS[options.job]
    landing = LandingFolder(
        store.spark,
        options.landing,
        spec.schema,
        options.format,
        options.files_per_batch,
    )
    return job(landing, store, f"{store.folder}/streams/{options.job}")


def _run_plan(store: Store, options: argparse.Namespace) -> DataFrame:
    plan = PLANS[options.name]
    date_range = {
        bound: day for bound in ("start", "end") if (day := getattr(options, bound))
    }
    if date_range and not {"start", "period"} & set(inspect.signature(plan).parameters):
        raise SystemExit(f"{options.name} takes no dates")
    return plan(store.spark, store.folder, **date_range)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler that takes the store and options."""
    parser = argparse.ArgumentParser(
        prog="tickfolio", description="Price ingestion and portfolio analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, description: str, **kwargs
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description, description=description, **kwargs
        )
        command.add_argument("store", help="the folder of the tables")
        command.add_argument(
            "--output",
            help="write the resulting rows to this new folder instead of showing some",
        )
        command.set_defaults(run=handler)
        return command

    def add_date_range_args(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--start", type=date.fromisoformat, help="the first day to cover"
        )
        command.add_argument(
            "--end", type=date.fromisoformat, help="the last day to cover"
        )

    def add_landing_args(command: argparse.ArgumentParser) -> None:
        command.add_argument("landing", help="the folder where files land")
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="the largest batch",
        )

    def add_date_format_arg(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="also read dates such as MM/dd/yyyy",
        )

    command = add_command(
        "create-tables", _create_tables, "Create the stored tables that are absent."
    )
    command.add_argument("--source", help="a folder of tables to fill them from")
    command.add_argument(
        "--check", action="store_true", help="fail if those rows break a constraint"
    )

    command = add_command(
        "import-legacy",
        _import_legacy,
        _get_docstring_summary(maintenance.import_legacy_store),
    )
    command.add_argument("source", help="the folder that holds legacy_rows.parquet")
    command.add_argument(
        "--strict", action="store_true", help="fail if any row is refused"
    )

    for name, handler, target in (
        ("load-files", _load_files, "the store"),
        ("load-database", _load_database, f"the database at ${DATABASE_URL_VARIABLE}"),
    ):
        command = add_command(
            name, handler, f"Clean, validate and upsert price CSV files into {target}."
        )
        sources = command.add_mutually_exclusive_group(required=True)
        sources.add_argument(
            "files", nargs="*", default=[], help="the sources; a later one wins"
        )
        sources.add_argument(
            "--folder",
            help="load all files of this folder and its subfolders, in path order",
        )
        command.add_argument(
            "--threshold",
            type=float,
            default=DEFAULT_RULE.threshold,
            help="deviations of an outlier",
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on unreadable text"
        )
        add_date_format_arg(command)

    command = add_command(
        "load-new-files",
        _load_new_files,
        _get_docstring_summary(recurring.ingest_price_files_incremental),
    )
    add_landing_args(command)
    add_date_format_arg(command)

    add_date_range_args(
        add_command(
            "close-months",
            _close_months,
            "Publish each portfolio's monthly statements.",
        )
    )
    for name, (job, *_) in TABLE_JOBS.items():
        add_command(name, _run_table_job, _get_docstring_summary(job))

    command = add_command(
        "stream",
        _run_stream,
        "Process the files that have landed since the job's last run.",
    )
    command.add_argument("job", choices=STREAM_JOBS)
    add_landing_args(command)
    command.add_argument("--format", choices=["csv", "parquet"], default="csv")

    query_help = "\n".join(
        f"{name}\n    {_get_docstring_summary(plan)}" for name, plan in PLANS.items()
    )
    command = add_command(
        "query",
        _run_plan,
        "Run a query. It leaves the store as it is.",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=PLANS, metavar="name", help="one of the queries below"
    )
    add_date_range_args(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or write its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickfolio").setLevel(logging.INFO)

    result = options.run(Store(build_session(), options.store), options)
    if not isinstance(result, DataFrame):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()

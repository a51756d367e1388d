"""Plans that read the three price source types and load them into a sandbox of the data directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.jobs import ingest, reports
from tickfolio.schemas import MARKET_PRICES
from tickfolio.sources import csv_files, payloads
from tickfolio.sources.archive import split_deliveries, unpack_price_files
from tickfolio.sources.database import PriceDatabase
from tickfolio.sources.store import Store
from tickfolio.sources.table import write_and_reload
from tickfolio.streaming import loads as recurring
from tickfolio.streaming.landing import FILES_PER_BATCH, LandingFolder, backfill
from tickfolio.workspace import create_scratch_dir, new_work_path

logger = logging.getLogger(__name__)

_RUN_COUNTS = (
    "extracted",
    "after_cleaning",
    "outliers_flagged",
    "upserted",
    "source_failures",
)


def _unpack_archived_files(store: Store) -> csv_files.CsvSources:
    return unpack_price_files(
        store["price_files"], create_scratch_dir(store.spark, "price-files")
    )


def read_price_sources(
    spark: SparkSession, data_dir: str, failures_folder: str | None = None
) -> DataFrame:
    """Read the raw records of all price files into one DataFrame, and record failed files in ``failures_folder``."""
    extract = csv_files.read_price_sources(
        _unpack_archived_files(Store(spark, data_dir))
    )
    failures = write_and_reload(
        extract.failures, failures_folder or new_work_path(spark, "failed-sources")
    )
    if failure_count := failures.count():
        logger.warning("%d source(s) could not be read", failure_count)
    return extract.bars


def price_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price file's read status and the reason for any failure."""
    return csv_files.read_price_sources(
        _unpack_archived_files(Store(spark, data_dir))
    ).status


def read_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw bars from the provider's JSON responses."""
    return payloads.read_price_payloads(Store(spark, data_dir)["price_payloads"])


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load of all price files and return the updated price table."""
    store = Store(spark, data_dir).sandbox()
    ingest.ingest_prices(store, _unpack_archived_files(store))
    return store["market_prices"]


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily file load and count the extracted, cleaned, flagged and upserted rows and the failed sources."""
    store = Store(spark, data_dir).sandbox()
    summary = ingest.ingest_prices(store, _unpack_archived_files(store))
    return spark.range(1).select(
        *(
            F.lit(getattr(summary, name)).cast("bigint").alias(name)
            for name in _RUN_COUNTS
        )
    )


def ingest_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed delivery atomically and return its outcome."""
    store = Store(spark, data_dir).sandbox()
    return ingest.ingest_deliveries_strictly(store, store.feed_rows("source_file"))


def ingest_prices_incremental(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 2,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load the feeds' CSV files incrementally over several runs and return the updated price table."""
    store = Store(spark, data_dir).sandbox()

    def run_load(landing: LandingFolder) -> DataFrame:
        recurring.ingest_prices_incremental(landing, store, f"{store.folder}/feed_load")
        return store["market_prices"]

    return backfill(
        store.feed_rows(), "line_id", run_load, deliveries, files_per_batch, "csv"
    )


def ingest_price_files_incremental(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 2,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load new price files incrementally over several runs and return the price table with row-level lineage."""
    store = Store(spark, data_dir).sandbox()
    landing_dir = create_scratch_dir(spark, "price-files")
    output_dir = f"{store.folder}/file_load"
    for delivery in split_deliveries(store["price_files"], "file_id", deliveries):
        unpack_price_files(delivery, landing_dir)
        recurring.ingest_price_files_incremental(
            store, landing_dir, output_dir, files_per_batch
        )
    lineage = recurring.file_load(store, output_dir).origins.read().drop("file_path")
    return store["market_prices"].join(lineage, list(MARKET_PRICES.unique), "left")


def ingest_price_files_database(
    spark: SparkSession, data_dir: str, database: PriceDatabase | None = None
) -> DataFrame:
    """Load all price files into a database in one transaction and return the counts and control totals.

    Missing tables are seeded from the data directory, excluding prices of unknown assets. The
    default is a new embedded database, which requires a local session.
    """
    store = Store(spark, data_dir).sandbox()
    database = database or PriceDatabase.embedded(spark)
    known_prices = store["market_prices"].join(store["assets"], "asset_id", "left_semi")
    database.create_tables({"assets": store["assets"], "market_prices": known_prices})
    initial_row_count = database.read_prices().count()
    summary = ingest.ingest_prices_database(
        database, _unpack_archived_files(store), store.new_run_folder()
    )

    totals = database.control_totals()
    counts = {name: getattr(summary, name) for name in _RUN_COUNTS}
    counts |= {
        "stored_rows": totals.stored_rows,
        "new_rows": totals.stored_rows - initial_row_count,
    }
    return spark.range(1).select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.lit(totals.price_total).cast("decimal(38, 6)").alias("price_total"),
        F.lit(totals.volume_total).cast("decimal(38, 0)").alias("volume_total"),
    )


def reload_rejected_bars(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = ingest.RETRIED_FORMATS,
) -> DataFrame:
    """Run the regular load, retry rows with unparseable dates using ``date_formats``, and return their outcomes."""
    store = Store(spark, data_dir).sandbox()
    ingest.upsert_prices(store, store.feed_rows())
    return ingest.reload_rejected_bars(store, store.feed_rows(), date_formats)


def ingest_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider's responses and return the upserted prices with their source ``response_id``."""
    store = Store(spark, data_dir).sandbox()
    join_keys = list(MARKET_PRICES.unique)
    existing_keys = store["market_prices"].select(
        *join_keys, F.lit(False).alias("is_new")
    )
    upserted = ingest.ingest_price_payloads(store, store["price_payloads"]).written
    lineage = (
        upserted.select(*join_keys, "response_id")
        .join(existing_keys, join_keys, "left")
        .fillna({"is_new": True})
    )
    return store["market_prices"].join(lineage, join_keys)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed rows and return the price table with each row's outcome."""
    store = Store(spark, data_dir).sandbox()
    return ingest.upsert_prices(store, store.feed_rows())


def upsert_prices_database(
    spark: SparkSession, data_dir: str, database: PriceDatabase | None = None
) -> DataFrame:
    """Upsert all feed rows into a database in one transaction and return its price table.

    Missing tables are seeded from the data directory, including prices of unknown assets. The
    default is a new embedded database, which requires a local session.
    """
    store = Store(spark, data_dir)
    database = database or PriceDatabase.embedded(spark)
    database.create_tables(store, constrained=False)
    ingest.upsert_prices_database(database, store.feed_rows())
    return database.read_prices()


def load_and_refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evening feed load and report refresh, and return each portfolio's value before and after."""
    store = Store(spark, data_dir).sandbox()
    return reports.load_and_refresh_reports(store, store.feed_rows())


def restate_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and return the published daily portfolio values restated by late-arriving or corrected bars."""
    store = Store(spark, data_dir).sandbox()
    return reports.load_and_restate_valuations(store, store.feed_rows())

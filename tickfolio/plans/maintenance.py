"""Validate staged changes and apply them to a sandbox of the data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.jobs import maintenance
from tickfolio.operators import integrity
from tickfolio.operators.skew import union_all
from tickfolio.schemas import HOLDING_CHANGES, STORED_TABLES, TableSpec
from tickfolio.sources.store import Store
from tickfolio.workspace import new_work_path

YEAR_START = datetime(2026, 1, 1, tzinfo=UTC)


def _staged_inserts(store: Store, spec: TableSpec) -> DataFrame:
    return integrity.staged_requests(store["staged_rows"], "insert", spec)


def create_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create the seven tables in a new store, load them from the data directory and return a summary.

    Setup runs on every startup, so it is run twice to verify idempotency: the second run must create no tables.
    """
    source = Store(spark, data_dir)
    store = Store(spark, folder or new_work_path(spark, "store"))
    maintenance.create_tables(store, source)
    if recreated_tables := maintenance.create_tables(store, source):
        raise RuntimeError(
            f"These tables were not found after they had been created: {recreated_tables}"
        )
    return maintenance.describe_tables(store)


def import_legacy_store(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Import unvalidated legacy rows into a new store and return the outcome of each row."""
    store = Store(spark, folder or new_work_path(spark, "store"))
    return maintenance.import_legacy_store(
        store, Store(spark, data_dir)["legacy_rows"], strict
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged inserts that violate a not-null, length, range or allowed-values constraint."""
    store = Store(spark, data_dir)
    return union_all(
        integrity.check_row_rules(_staged_inserts(store, spec), spec).drop(
            *spec.columns
        )
        for spec in integrity.INSERT_TARGETS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged inserts with a duplicate ticker or holding key."""
    store = Store(spark, data_dir)
    return union_all(
        integrity.check_unique_keys(
            _staged_inserts(store, spec), store[spec.name], spec.unique
        ).drop(*spec.columns)
        for spec in integrity.INSERT_TARGETS
        if spec.unique
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned manager, portfolio and asset foreign keys in stored tables, the change log and staged inserts."""
    store = Store(spark, data_dir)
    child_tables = [
        (spec.name, store[spec.name], spec)
        for spec in (*STORED_TABLES, HOLDING_CHANGES)
        if spec.parents
    ]
    child_tables += [
        ("staged_rows", _staged_inserts(store, spec), spec)
        for spec in integrity.INSERT_TARGETS
        if spec.parents
    ]
    return union_all(
        integrity.check_foreign_keys(
            child_df, store[parent.name], parent.generated_id
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, child_df, spec in child_tables
        for parent in spec.parents
    )


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each constraint. Parquet enforces none, so other writers can add invalid rows."""
    store = Store(spark, data_dir)
    return union_all(
        integrity.audit_table(spec, store).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in STORED_TABLES
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged deletes, cascading to dependent rows, and return row counts per table and owner."""
    store = Store(spark, data_dir).sandbox()
    return maintenance.delete_staged_rows(store, store["staged_rows"])


def insert_and_assign_ids(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_START
) -> DataFrame:
    """Return each staged insert's outcome, with the ID and creation time of new managers, portfolios and assets."""
    store = Store(spark, data_dir).sandbox()
    return maintenance.insert_staged_rows(store, store["staged_rows"], run_time)


def onboard_assets_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly requested assets and return their prices loaded from the feeds."""
    store = Store(spark, data_dir).sandbox()
    return maintenance.onboard_assets(store, store["staged_rows"], store.feed_rows())


def merge_holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the holdings and return each resulting holding with its merge outcome."""
    store = Store(spark, data_dir).sandbox()
    return maintenance.merge_holding_changes(store, store["holding_changes"])

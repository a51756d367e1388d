"""Jobs that initialize and maintain the stored tables and apply change requests."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickfolio.jobs import requests
from tickfolio.jobs.ingest import build_price_batch
from tickfolio.operators import integrity, positions
from tickfolio.operators.integrity import DELETE_TARGETS, IMPORTED, INSERT_TARGETS
from tickfolio.operators.skew import union_all
from tickfolio.schemas import (
    ASSETS,
    ID_TYPE,
    LEGACY_ROWS,
    MARKET_PRICES,
    PORTFOLIO_HOLDINGS,
    STORED_TABLES,
    STRING_TYPE,
    TableSpec,
    columns,
)
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable, create_empty_df, write_and_reload
from tickfolio.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

_IMPORT_TAG = "import"


class ConstraintViolationError(ValueError):
    """Raised when rows violate a constraint during validated table creation or a strict import."""


def create_tables(
    store: Store, seed_data: Mapping[str, DataFrame] | None = None, check: bool = False
) -> list[str]:
    """Create any missing tables, populating them from ``seed_data`` where provided.

    Each table is created and populated in one write, so it is never partially seeded or seeded twice. With ``check``,
    a violation raises ``ConstraintViolationError`` before anything is written. Returns the names of the new tables.
    """
    missing_specs = [
        spec for spec in STORED_TABLES if not store.table(spec.name).exists()
    ]
    seed_dfs = {} if seed_data is None else seed_data
    new_tables = {
        spec.name: seed_dfs.get(spec.name, create_empty_df(store.spark, spec.schema))
        for spec in missing_specs
    }
    for spec in missing_specs if check else []:
        if (
            violations := integrity.audit_table(spec, {**store, **new_tables})
            .filter(F.col("violations") > 0)
            .collect()
        ):
            raise ConstraintViolationError(
                f"The rows for {spec.name} break constraints: {[tuple(row) for row in violations]}"
            )
    run_concurrently(
        store.spark,
        *(partial(store.table(name).replace, df) for name, df in new_tables.items()),
    )
    return list(new_tables)


def describe_tables(store: Store) -> DataFrame:
    """Return the column names, row count and null count of each stored table."""

    def describe(name: str) -> DataFrame:
        df = store[name]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            sum(F.count("*") - F.count(column) for column in df.columns).alias(
                "null_values"
            ),
        )

    return union_all(describe(spec.name) for spec in STORED_TABLES)


def compact_tables(store: Store) -> list[str]:
    """Compact tables fragmented by incremental writes, and return their names."""
    fragmented = [
        spec.name
        for spec in STORED_TABLES
        if store.table(spec.name).partial_writes() > 1
    ]
    run_concurrently(store.spark, *(store.table(name).compact for name in fragmented))
    return fragmented


def quarantine_table(store: Store) -> ParquetTable:
    """Return the table of legacy rows rejected during import, each with its ``outcome``."""
    schema = StructType([*LEGACY_ROWS.schema, *columns(outcome=STRING_TYPE)])
    return ParquetTable(store.spark, f"{store.folder}/quarantine", schema)


def import_legacy_store(
    store: Store, legacy_rows: DataFrame, strict: bool = False
) -> DataFrame:
    """Import legacy data into a new store, rejecting rows that violate a constraint or reference a rejected row.

    Returns every row's ``outcome``; rejected rows are also written to the ``quarantine_table``. With ``strict``, any
    rejection raises ``ConstraintViolationError`` before anything is written. The import is idempotent.
    """
    for table in (store.table(spec.name) for spec in STORED_TABLES):
        if not table.has_write(_IMPORT_TAG) and not table.read().isEmpty():
            raise FileExistsError(f"{table.folder} has rows that no import put there")

    unknown_table_rows = legacy_rows.filter(
        ~F.col("table_name").isin(*(spec.name for spec in STORED_TABLES))
    )
    validated_dfs = [unknown_table_rows.withColumn("outcome", F.lit("bad_value"))]
    imported_dfs = {}
    for spec in STORED_TABLES:
        df = legacy_rows.filter(F.col("table_name") == spec.name).select(
            "table_name", "row_id", *spec.columns
        )
        validated_dfs.append(
            materialize(integrity.screen_imports(df, spec, imported_dfs))
        )
        imported_dfs[spec.name] = validated_dfs[-1].filter(F.col("outcome") == IMPORTED)

    outcomes = union_all(validated_dfs)
    is_rejected = F.col("outcome") != IMPORTED
    table_name = F.when(
        F.col("table_name").isin(*imported_dfs), F.col("table_name")
    ).otherwise("unknown tables")
    counts = sorted(
        outcomes.groupBy(table_name)
        .agg(F.count_if(~is_rejected), F.count_if(is_rejected))
        .collect()
    )
    for name, accepted, rejected in counts:
        logger.log(
            logging.WARNING if rejected else logging.INFO,
            "%s: %d imported, %d refused",
            name,
            accepted,
            rejected,
        )
    if strict and (rejected := sum(rejected for _, _, rejected in counts)):
        raise ConstraintViolationError(f"{rejected} legacy row(s) break a constraint")

    writes = [
        partial(store.table(name).replace, df, _IMPORT_TAG)
        for name, df in imported_dfs.items()
    ]
    run_concurrently(
        store.spark,
        *writes,
        partial(quarantine_table(store).replace, outcomes.filter(is_rejected)),
    )
    return outcomes.select("table_name", "row_id", "outcome")


def _filter_insert_requests(staged_rows: DataFrame, *targets: TableSpec) -> DataFrame:
    names = [spec.name for spec in targets]
    return staged_rows.filter(
        (F.col("request_kind") == "insert") & F.col("target_table").isin(names)
    )


def insert_staged_rows(
    store: Store, staged_rows: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Apply insert requests that satisfy all constraints, and return each request's outcome.

    New managers, portfolios and assets are assigned a ``new_id``, and their ``created_at`` defaults
    to ``run_time``. All requests are validated against the table state before the run.
    Previously processed requests keep their original outcome and are not reapplied.
    """
    ledger_df = requests.apply_requests(
        store, _filter_insert_requests(staged_rows, *INSERT_TARGETS), run_time
    )
    created_at = F.when(F.col("new_id").isNotNull(), F.col("created_at")).alias(
        "created_at"
    )
    return ledger_df.select(
        "request_id", "target_table", "outcome", "new_id", created_at
    )


def onboard_assets(
    store: Store,
    staged_rows: DataFrame,
    raw: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Insert the requested assets, then backfill their previously unmapped feed rows.

    Returns the loaded prices with their ``ticker``. An asset is marked as onboarded only after its
    prices are written, so an interrupted run can be completed by rerunning it.
    """
    onboarded_table = ParquetTable(
        store.spark,
        f"{store.folder}/requests/onboarded_assets",
        columns(asset_id=ID_TYPE),
    )
    ledger_df = requests.apply_requests(
        store, _filter_insert_requests(staged_rows, ASSETS), run_time
    )
    pending_ids = ledger_df.select(F.col("new_id").alias("asset_id")).join(
        onboarded_table.read(), "asset_id", "left_anti"
    )
    new_assets = materialize(
        store[ASSETS.name].join(pending_ids, "asset_id", "left_semi")
    )
    batch = build_price_batch(raw, new_assets)
    store.table(MARKET_PRICES.name).upsert(batch)
    onboarded_table.append(new_assets)
    return batch.join(new_assets, "asset_id").select("ticker", *MARKET_PRICES.columns)


def delete_staged_rows(store: Store, staged_rows: DataFrame) -> DataFrame:
    """Apply delete requests, cascading to dependent rows.

    Returns ``rows_deleted`` and ``rows_left`` per affected table and owner. Child tables are
    written before their parents, so an interrupted run leaves no orphans and is safe to retry.
    """
    delete_requests = {
        spec.name: integrity.staged_requests(staged_rows, "delete", spec)
        for spec in DELETE_TARGETS
    }
    versions = {spec.name: store.table(spec.name).version() for spec in STORED_TABLES}
    flagged_dfs = integrity.cascade_delete(store, delete_requests)
    requests.save_max_ids(store)

    def rewrite(spec: TableSpec) -> None:
        store.table(spec.name).replace(
            flagged_dfs[spec.name].filter(~F.col("is_deleted")),
            since=versions[spec.name],
        )

    def summarize_deletes(spec: TableSpec) -> DataFrame:
        owner = spec if spec in DELETE_TARGETS else spec.parents[0]
        return (
            flagged_dfs[spec.name]
            .groupBy(
                F.lit(spec.name).alias("table_name"),
                F.col(owner.generated_id).alias("owner_id"),
            )
            .agg(
                F.count_if("is_deleted").alias("rows_deleted"),
                F.count_if(~F.col("is_deleted")).alias("rows_left"),
            )
            .filter(F.col("rows_deleted") > 0)
        )

    for level in requests.TABLE_DEPENDENCY_LEVELS:
        run_concurrently(store.spark, *(partial(rewrite, spec) for spec in level))
    return union_all(map(summarize_deletes, STORED_TABLES))


def merge_holding_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Merge the change log into the stored holdings, and return them with each row's ``outcome``.

    Changes that are incomplete or reference an unknown portfolio or asset are quarantined in a run folder.
    """
    table = store.table(PORTFOLIO_HOLDINGS.name)
    portfolios = store["portfolios"]
    assets = store["assets"]
    folder = f"{store.new_run_folder()}/unusable_changes"

    def merge() -> DataFrame:
        base_version = table.version()
        merged_df = materialize(
            positions.apply_changes(table.read(), changes, portfolios, assets)
        )
        table.replace(merged_df, since=base_version)
        return merged_df

    def quarantine_invalid_changes() -> int:
        return write_and_reload(
            positions.unusable_changes(changes, portfolios, assets), folder
        ).count()

    merged_df, invalid_count = run_concurrently(
        store.spark, merge, quarantine_invalid_changes
    )
    logger.info("Set %d unusable change(s) aside in %s", invalid_count, folder)
    return merged_df

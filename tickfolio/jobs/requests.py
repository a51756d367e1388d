"""Exactly-once processing of staged inserts and deletes, without ever reusing an ID.

Requests are evaluated as a batch, and the outcomes are committed to the store's ledger in a single
write. Only then are the tables updated, each with a write tagged with the batch number. The ledger
thus acts as a write-ahead log: recorded requests are never re-evaluated, and after a crash the next
run first replays any missing writes.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickfolio.operators import integrity
from tickfolio.operators.integrity import (
    DELETE_TARGETS,
    DELETED,
    INSERT_TARGETS,
    INSERTED,
)
from tickfolio.operators.skew import union_all
from tickfolio.schemas import (
    ASSETS,
    ID_TYPE,
    MANAGERS,
    PORTFOLIOS,
    STAGED_ROWS,
    STORED_TABLES,
    STRING_TYPE,
    TableSpec,
    columns,
)
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable, create_empty_df
from tickfolio.workspace import materialize, run_concurrently

LEDGER_SCHEMA = StructType(
    [
        *STAGED_ROWS.schema,
        *columns(outcome=STRING_TYPE, new_id=ID_TYPE, batch_no=ID_TYPE),
    ]
)
MAX_IDS_SCHEMA = columns(target_table=STRING_TYPE, highest_id=ID_TYPE)

# Child tables are written before their parents so that an interrupted delete leaves no orphans.
TABLE_DEPENDENCY_LEVELS = (
    [spec for spec in STORED_TABLES if spec not in DELETE_TARGETS],
    [PORTFOLIOS, ASSETS],
    [MANAGERS],
)


def request_ledger(store: Store) -> ParquetTable:
    """Return the table of processed requests, each with its ``outcome`` and assigned ``new_id``."""
    return ParquetTable(store.spark, f"{store.folder}/requests/ledger", LEDGER_SCHEMA)


def get_max_ids(store: Store) -> DataFrame:
    """Return the ``highest_id`` ever used (at least 0) for each ``target_table`` with generated IDs."""
    id_sources = [
        _max_ids_table(store).read(),
        request_ledger(store).read().select("target_table", "new_id").dropna(),
    ]
    id_sources += [
        store[spec.name].agg(F.lit(spec.name), F.max(spec.generated_id))
        for spec in DELETE_TARGETS
    ]
    ids_by_table = union_all(
        ids.toDF(*MAX_IDS_SCHEMA.names) for ids in id_sources
    ).groupBy("target_table")
    return ids_by_table.agg(
        F.greatest(F.max("highest_id"), F.lit(0)).alias("highest_id")
    )


def save_max_ids(store: Store) -> None:
    """Persist the ID high-water marks. Call before deleting rows to prevent ID reuse."""
    _max_ids_table(store).replace(get_max_ids(store))


def apply_requests(
    store: Store,
    staged_rows: DataFrame,
    run_time: datetime | None = None,
    nameable: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply unprocessed requests in ``request_id`` order, and return the ledger rows for all staged requests.

    Each request is validated against the state left by earlier requests, but cannot reference a row inserted in
    the same batch or an ID above its table's limit in ``nameable``. For new rows, ``created_at`` defaults to
    ``run_time``. Requests with an unsupported kind or target table are marked ``ignored``.
    """
    ledger = request_ledger(store)
    base_version = ledger.version()
    _write_last_batch(store)
    new_requests = materialize(
        staged_rows.select(*STAGED_ROWS.columns).join(
            ledger.read(), "request_id", "left_anti"
        )
    )
    if not new_requests.isEmpty():
        ledger_df = _evaluate_requests(
            store, new_requests, run_time or datetime.now(UTC), nameable
        )
        ledger.append(
            ledger_df.withColumn("batch_no", F.lit(base_version)), since=base_version
        )
        _write_last_batch(store)
    return ledger.read().join(
        staged_rows.select("request_id"), "request_id", "left_semi"
    )


def with_still_stored(store: Store, ledger_df: DataFrame) -> DataFrame:
    """Add a ``still_stored`` flag to ledger rows: whether the inserted row still exists, or null for other outcomes."""

    def get_existing_inserts(spec: TableSpec) -> DataFrame:
        return _filter_ledger_rows(ledger_df, spec, INSERTED).join(
            store[spec.name], list(spec.keys[0]), "left_semi"
        )

    existing_df = union_all(
        get_existing_inserts(spec).select("request_id", F.lit(True).alias("found"))
        for spec in INSERT_TARGETS
    )
    still_stored = F.when(F.col("outcome") == INSERTED, F.col("found").isNotNull())
    return (
        ledger_df.join(existing_df, "request_id", "left")
        .withColumn("still_stored", still_stored)
        .drop("found")
    )


def _max_ids_table(store: Store) -> ParquetTable:
    return ParquetTable(
        store.spark, f"{store.folder}/requests/highest_ids", MAX_IDS_SCHEMA
    )


def _filter_ledger_rows(
    ledger_df: DataFrame, spec: TableSpec, outcome: str
) -> DataFrame:
    return ledger_df.filter(
        (F.col("target_table") == spec.name) & (F.col("outcome") == outcome)
    )


def _evaluate_requests(
    store: Store,
    requests: DataFrame,
    run_time: datetime,
    nameable: Mapping[str, int] | None,
) -> DataFrame:
    """Validate new requests, assign IDs and return the resulting ledger rows."""
    max_ids = dict(get_max_ids(store).collect())
    id_limits = nameable or max_ids
    known_id_exprs = {
        spec.generated_id: F.when(
            F.col(spec.generated_id) <= id_limits[spec.name], F.col(spec.generated_id)
        )
        for spec in DELETE_TARGETS
    }
    deletes = requests.withColumns(known_id_exprs)
    tables_with_deletion_times = integrity.with_deletion_times(store, deletes)
    parents = {
        spec.name: tables_with_deletion_times[spec.name].filter(
            known_id_exprs[spec.generated_id].isNotNull()
        )
        for spec in DELETE_TARGETS
    }

    def evaluate_inserts(spec: TableSpec) -> DataFrame:
        tables = parents | {
            spec.name: tables_with_deletion_times.get(spec.name, store[spec.name])
        }
        inserts = integrity.staged_requests(requests, "insert", spec)
        validated_df = materialize(integrity.screen_inserts(inserts, spec, tables))
        outcomes = validated_df.select("request_id", "outcome")
        if spec.generated_id is None:
            return outcomes
        inserts_with_ids = integrity.assign_ids(
            _filter_ledger_rows(validated_df, spec, INSERTED),
            spec,
            max_ids[spec.name],
            run_time,
        )
        assigned_ids = inserts_with_ids.select(
            "request_id", spec.generated_id, "created_at"
        ).toDF("request_id", "new_id", "created")
        return outcomes.join(assigned_ids, "request_id", "left")

    def evaluate_deletes(spec: TableSpec) -> DataFrame:
        validated_df = integrity.screen_deletes(
            integrity.staged_requests(deletes, "delete", spec),
            spec,
            tables_with_deletion_times[spec.name],
        )
        return validated_df.select("request_id", "outcome")

    outcomes = run_concurrently(
        store.spark, *(partial(evaluate_inserts, spec) for spec in INSERT_TARGETS)
    )
    resolved_id_exprs = {
        spec.generated_id: F.coalesce(
            F.when(F.col("target_table") == spec.name, F.col("new_id")),
            spec.generated_id,
        )
        for spec in DELETE_TARGETS
    }
    return (
        requests.join(
            union_all([*outcomes, *map(evaluate_deletes, DELETE_TARGETS)]),
            "request_id",
            "left",
        )
        .withColumns(
            {**resolved_id_exprs, "created_at": F.coalesce("created", "created_at")}
        )
        .fillna({"outcome": "ignored"})
    )


def _write_last_batch(store: Store) -> None:
    """Apply any pending table writes from the latest ledger batch."""
    ledger = request_ledger(store)
    if not ledger.exists():
        return
    batch_no = ledger.read().agg(F.max("batch_no")).first()[0]
    batch = ledger.read().filter(F.col("batch_no") == batch_no)
    tag = f"requests{batch_no}"
    accepted_df = batch.filter(F.col("outcome").isin(INSERTED, DELETED))
    changes = set(accepted_df.select("target_table", "outcome").distinct().collect())

    def has_deletes(spec: TableSpec) -> bool:
        return (spec.name, DELETED) in changes or any(map(has_deletes, spec.parents))

    affected_specs = [
        spec
        for spec in STORED_TABLES
        if has_deletes(spec) or (spec.name, INSERTED) in changes
    ]
    pending_versions = {
        spec.name: store.table(spec.name).version()
        for spec in affected_specs
        if not store.table(spec.name).has_write(tag)
    }
    inserts = {
        spec.name: create_empty_df(store.spark, spec.schema) for spec in STORED_TABLES
    }
    inserts |= {
        spec.name: _filter_ledger_rows(batch, spec, INSERTED).select(*spec.columns)
        for spec in INSERT_TARGETS
    }
    if any(
        has_deletes(spec) and spec.name in pending_versions for spec in affected_specs
    ):
        save_max_ids(store)
        tables_with_inserts = {
            name: store[name].unionByName(df) for name, df in inserts.items()
        }
        flagged_dfs = integrity.cascade_delete(
            tables_with_inserts,
            {
                spec.name: _filter_ledger_rows(batch, spec, DELETED)
                for spec in DELETE_TARGETS
            },
        )

    def write(spec: TableSpec) -> None:
        if has_deletes(spec):
            store.table(spec.name).replace(
                flagged_dfs[spec.name].filter(~F.col("is_deleted")),
                tag,
                pending_versions[spec.name],
            )
        else:
            store.table(spec.name).append(
                inserts[spec.name], tag, pending_versions[spec.name]
            )

    for level in TABLE_DEPENDENCY_LEVELS:
        run_concurrently(
            store.spark,
            *(partial(write, spec) for spec in level if spec.name in pending_versions),
        )

"""Tests that staged requests and legacy imports apply each row exactly once, regardless of batching or crashes."""

import pytest

from tests.support import assert_same_rows, crash_after_write, day, values, write_tables
from tickfolio.jobs import maintenance, requests
from tickfolio.operators import integrity
from tickfolio.plans.maintenance import audit_stored_tables, check_row_rules
from tickfolio.schemas import STAGED_ROWS, STORED_TABLES, TABLES
from tickfolio.sources.store import Store
from tickfolio.streaming.requests import apply_request_stream


@pytest.fixture
def store(spark, tmp_path):
    tables = {
        "managers": [(1,)],
        "portfolios": [(5, 1)],
        "assets": [(1, "A"), (2, "B")],
    }
    return Store(spark, write_tables(tmp_path, market_prices=[(2, day(1))], **tables))


@pytest.fixture
def staged(frame):
    def make_staged_df(*entries, first_id=1):
        metadata_cols = ("request_id", "request_kind", "target_table")
        rows = [
            dict(zip(metadata_cols, (n, kind, table))) | fields
            for n, (kind, table, fields) in enumerate(entries, first_id)
        ]
        return frame(
            STAGED_ROWS.schema,
            *(tuple(map(row.get, STAGED_ROWS.columns)) for row in rows)
        )

    return make_staged_df


def apply_requests_sequentially(store, staged_df, invalid_request_ids):
    """Apply requests in order in memory. Return (request_id, outcome, still_stored) tuples and row counts by table."""
    tables = {
        spec.name: [row.asDict() for row in store[spec.name].collect()]
        for spec in STORED_TABLES
    }

    def find_by_key(spec, row, key_cols):
        key = [row[name] for name in key_cols]
        return [
            other
            for other in tables[spec.name]
            if None not in key and [other[name] for name in key_cols] == key
        ]

    def cascade_delete(spec, row):
        tables[spec.name] = [other for other in tables[spec.name] if other is not row]
        for child in (child for child in STORED_TABLES if spec in child.parents):
            for child_row in find_by_key(child, row, [spec.generated_id]):
                cascade_delete(child, child_row)

    def apply_request(request):
        spec = TABLES.get(request["target_table"])
        if request["request_kind"] == "delete" and spec in integrity.DELETE_TARGETS:
            for row in find_by_key(spec, request, [spec.generated_id]):
                cascade_delete(spec, row)
                return "deleted"
            return "not_found"
        if request["request_kind"] != "insert" or spec not in integrity.INSERT_TARGETS:
            return "ignored"
        if request["request_id"] in invalid_request_ids:
            return "bad_value"
        if not all(
            find_by_key(parent, request, [parent.generated_id])
            for parent in spec.parents
        ):
            return "missing_parent"
        if spec.unique and find_by_key(spec, request, spec.unique):
            return "duplicate_key"
        tables[spec.name].append(request | {spec.generated_id: None})
        return "inserted"

    outcomes = {
        row.request_id: apply_request(row.asDict())
        for row in staged_df.orderBy("request_id").collect()
    }
    stored_ids = {row.get("request_id") for rows in tables.values() for row in rows}
    results = [
        (key, outcome, key in stored_ids if outcome == "inserted" else None)
        for key, outcome in outcomes.items()
    ]
    return results, {name: len(rows) for name, rows in tables.items()}


def test_requests_in_a_batch_are_applied_in_order(store, staged):
    asset = {"ticker": "B", "asset_class": "Cash"}
    portfolio = {"manager_id": 1, "allocation_pct": 5}
    batch_df = staged(
        ("insert", "assets", asset),
        ("insert", "portfolios", portfolio),
        ("delete", "assets", {"asset_id": 2}),
        ("insert", "assets", asset),
        ("delete", "assets", {"asset_id": 3}),
        ("delete", "managers", {"manager_id": 1}),
        ("delete", "portfolios", {"portfolio_id": 5}),
        ("insert", "portfolios", portfolio),
        ("delete", "dividends", {}),
    )
    outcomes_df = requests.with_still_stored(
        store, requests.apply_requests(store, batch_df)
    )
    assert values(outcomes_df, "request_id", "outcome", "new_id", "still_stored") == [
        (1, "duplicate_key", None, None),
        (2, "inserted", 6, False),
        (3, "deleted", None, None),
        (4, "inserted", 3, True),
        (5, "not_found", None, None),
        (6, "deleted", None, None),
        (7, "not_found", None, None),
        (8, "missing_parent", None, None),
        (9, "ignored", None, None),
    ]
    assert values(
        store["assets"].filter("created_at is not null"), "asset_id", "ticker"
    ) == [(3, "B")]
    assert store["portfolios"].count() == store["market_prices"].count() == 0


def test_inserts_are_idempotent_and_do_not_reuse_deleted_ids(store, staged):
    maintenance.delete_staged_rows(store, staged(("delete", "assets", {"asset_id": 2})))
    inserts_df = staged(
        ("insert", "assets", {"ticker": "C", "asset_class": "Cash"}),
        ("insert", "managers", {"firm_name": "Firm", "strategy_type": "Value"}),
        first_id=2,
    )
    outcomes = values(maintenance.insert_staged_rows(store, inserts_df))
    assert values(maintenance.insert_staged_rows(store, inserts_df)) == outcomes
    assert (
        values(store["assets"], "asset_id"),
        values(store["managers"], "manager_id"),
    ) == ([1, 3], [1, 2])


def test_onboarding_completes_on_retry_after_crash(spark, awkward_dir, monkeypatch):
    def onboard(store):
        return maintenance.onboard_assets(
            store, store["staged_rows"], store["raw_prices"]
        )

    baseline_store = Store(spark, awkward_dir).sandbox()
    crashed_store = Store(spark, awkward_dir).sandbox()
    with crash_after_write(monkeypatch, "/assets/"), pytest.raises(OSError):
        onboard(crashed_store)
    assert values(onboard(crashed_store)) == values(onboard(baseline_store)) != []
    assert_same_rows(crashed_store["market_prices"], baseline_store["market_prices"])


def test_legacy_import_satisfies_constraints_on_retry_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    legacy_df = Store(spark, awkward_dir)["legacy_rows"]
    with pytest.raises(maintenance.ConstraintViolationError):
        maintenance.import_legacy_store(store, legacy_df, strict=True)
    assert not list(tmp_path.iterdir())

    with crash_after_write(monkeypatch, "/assets/"), pytest.raises(OSError):
        maintenance.import_legacy_store(store, legacy_df)
    imported_df = maintenance.import_legacy_store(store, legacy_df).filter(
        "outcome = 'imported'"
    )
    for spec in STORED_TABLES:
        table_imports_df = imported_df.filter(imported_df.table_name == spec.name)
        assert_same_rows(
            store[spec.name],
            legacy_df.join(table_imports_df, "row_id", "left_semi").select(
                *spec.columns
            ),
        )
    assert (
        maintenance.quarantine_table(store).read().count()
        == legacy_df.count() - imported_df.count()
        > 0
    )
    assert (
        audit_stored_tables(spark, store.folder).filter("violations > 0").count() == 0
    )


def test_legacy_import_does_not_overwrite_existing_data(store):
    with pytest.raises(FileExistsError):
        maintenance.import_legacy_store(store, store["legacy_rows"])

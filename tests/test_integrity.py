"""Tests for integrity constraints, using hand-calculated expected values."""

from datetime import UTC, datetime

from tests.support import day, collect_ordered_values, values, write_tables
from tickfolio.operators import integrity
from tickfolio.plans.maintenance import audit_stored_tables
from tickfolio.schemas import ASSETS

REQUESTS_SCHEMA = "request_id bigint, ticker string, asset_class string, sector string, created_at timestamp, target_table string"


def test_rejected_insert_does_not_reserve_unique_key(frame):
    existing_assets = frame(ASSETS.schema, (40, "OLD"))
    requests = frame(
        REQUESTS_SCHEMA,
        (1, "NEW", "Gold"),
        (2, "NEW", "Cash"),
        (3, "NEW", "Cash"),
        (4, "OLD", "Cash"),
        (5, "old", "Cash"),
    )

    validated = integrity.screen_inserts(requests, ASSETS, {"assets": existing_assets})
    assert collect_ordered_values(validated, "outcome", "request_id") == [
        "bad_value",
        "inserted",
        *["duplicate_key"] * 2,
        "inserted",
    ]

    new_assets = integrity.assign_ids(
        validated.filter("outcome = 'inserted'"), ASSETS, 40, datetime.now(UTC)
    )
    assert values(
        new_assets.filter("created_at is not null"), "ticker", "asset_id"
    ) == [("NEW", 41), ("old", 42)]

    key_conflicts = integrity.check_unique_keys(
        requests, existing_assets, ASSETS.unique
    )
    assert values(key_conflicts, "request_id", "clash", "first_request_id") == [
        (2, "staged", 1),
        (3, "staged", 1),
        (4, "stored", 4),
    ]


def test_audit_counts_constraint_violations_from_external_writes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        assets=[
            (1, "ACME", "Cash"),
            (1, "ACME", "Gold"),
            (2, "ACME", "Cash"),
            (3, None, "Cash"),
            (4, None, "Cash"),
        ],
        market_prices=[(2, day(1)), (9, day(1)), (9, day(2))],
        dividends=[(1, 2, -5, day(1))],
    )
    assert values(audit_stored_tables(spark, data_dir).filter("violations > 0")) == [
        ("assets", "asset_class", "allowed", 1),
        ("assets", "asset_id", "unique", 1),
        ("assets", "created_at", "not_null", 5),
        ("assets", "ticker", "not_null", 2),
        ("assets", "ticker", "unique", 2),
        ("dividends", "dividend_amount", "range", 1),
        ("market_prices", "asset_id", "foreign_key", 2),
    ]

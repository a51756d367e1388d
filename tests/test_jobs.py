"""Tests for the tables that batch jobs write to the store. The malformed price strings are synthetic."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    crash_after_write,
    day,
    run_sql,
    collect_ordered_values,
    values,
    write_tables,
)
from tickfolio.jobs import export, ingest, maintenance, reports
from tickfolio.operators.cleaning import PriceParseError
from tickfolio.operators.integrity import INSERT_TARGETS
from tickfolio.operators.valuation import portfolio_valuation
from tickfolio.plans import maintenance_sql
from tickfolio.schemas import (
    HOLDING_CHANGES,
    MARKET_PRICES,
    PORTFOLIO_HOLDINGS,
    RAW_PRICES,
    STORED_TABLES,
)
from tickfolio.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    """Return a store containing one asset with a close of 5 on day 1."""
    return Store(
        spark,
        write_tables(
            tmp_path, assets=[(1, "ACME")], market_prices=[(1, day(1), 5, 5, 5, 5, 9)]
        ),
    )


@pytest.fixture
def awkward(spark, awkward_dir):
    return Store(spark, awkward_dir).sandbox()


@pytest.fixture
def feed(frame):
    """Return a factory for raw feed rows with identical OHLC prices and line IDs starting at 0."""

    def make_feed_df(*bars):
        fields = [
            (ticker, str(bar_date), *[str(close)] * 4)
            for ticker, bar_date, close in bars
        ]
        return frame(
            RAW_PRICES.schema,
            *((line, "feed", "file", None, *bar) for line, bar in enumerate(fields)),
        )

    return make_feed_df


def collect_stored_closes(store):
    return values(store["market_prices"], "price_date", "close")


def test_strict_ingest_loads_no_rows_from_failed_delivery(store, frame):
    bars = [
        ("good", 1, "6"),
        ("good", 2, "-1"),
        ("bad", 1, "7"),
        ("bad", 3, "8"),
        ("bad", 4, "1,5"),
    ]
    rows = [
        (line, "feed", file, None, "ACME", str(day(n)), *[close] * 4)
        for line, (file, n, close) in enumerate(bars)
    ]
    report_df = ingest.ingest_deliveries_strictly(
        store, frame(RAW_PRICES.schema, *rows)
    )
    assert values(report_df) == [
        ("bad", "failed", 3, 1, 4, 0),
        ("good", "loaded", 2, 0, None, 1),
    ]
    assert collect_stored_closes(store) == [(day(1), 6)]


def test_create_tables_does_not_overwrite_existing_tables(spark, awkward, tmp_path):
    store = Store(spark, tmp_path)
    assert (
        len(
            maintenance.create_tables(
                store, {name: awkward[name] for name in ("managers", "market_prices")}
            )
        )
        == 7
    )
    assert maintenance.create_tables(store, awkward) == []
    assert_same_rows(store["managers"], awkward["managers"])
    assert_same_rows(store["market_prices"], awkward["market_prices"])
    assert (store["assets"].schema, store["assets"].count()) == (
        awkward["assets"].schema,
        0,
    )


def test_create_tables_with_check_rejects_foreign_key_violation_before_writing(
    spark, frame, tmp_path
):
    invalid_tables = {"market_prices": frame(MARKET_PRICES.schema, (9, day(1)))}
    with pytest.raises(
        maintenance.ConstraintViolationError, match="market_prices .*foreign_key"
    ):
        maintenance.create_tables(Store(spark, tmp_path), invalid_tables, check=True)
    assert not list(tmp_path.iterdir())


def test_only_accepted_inserts_are_written(awkward):
    before = {spec.name: awkward[spec.name] for spec in INSERT_TARGETS}
    outcomes = (
        maintenance.insert_staged_rows(awkward, awkward["staged_rows"])
        .filter("outcome = 'inserted'")
        .collect()
    )
    for spec in INSERT_TARGETS:
        new_ids = [row.new_id for row in outcomes if row.target_table == spec.name]
        added_df = awkward[spec.name].exceptAll(before[spec.name])
        assert new_ids and awkward[spec.name].count() - before[
            spec.name
        ].count() == added_df.count() == len(new_ids)
        if spec.generated_id:
            assert values(added_df, spec.generated_id) == sorted(new_ids)


def test_deletes_cascade_and_are_idempotent(awkward, awkward_dir):
    expected_counts = {spec.name: awkward[spec.name].count() for spec in STORED_TABLES}
    for deletion in run_sql(awkward_dir, maintenance_sql.CASCADE_DELETE).to_pylist():
        expected_counts[deletion["table_name"]] -= deletion["rows_deleted"]
    assert maintenance.delete_staged_rows(awkward, awkward["staged_rows"]).count() > 0
    assert maintenance.delete_staged_rows(awkward, awkward["staged_rows"]).count() == 0
    assert {name: awkward[name].count() for name in expected_counts} == expected_counts


def test_onboard_assets_is_idempotent(awkward):
    initial_prices_df = awkward["market_prices"]
    loaded_df = maintenance.onboard_assets(
        awkward, awkward["staged_rows"], awkward["raw_prices"]
    )
    assets_df = awkward["assets"]
    assert loaded_df.count() > 0
    assert (
        maintenance.onboard_assets(
            awkward, awkward["staged_rows"], awkward["raw_prices"]
        ).count()
        == 0
    )
    assert_same_rows(awkward["assets"], assets_df)
    assert_same_rows(
        awkward["market_prices"],
        initial_prices_df.unionByName(loaded_df.drop("ticker")),
    )


def test_merge_holding_changes_is_idempotent(spark, awkward):
    merged_df = maintenance.merge_holding_changes(awkward, awkward["holding_changes"])
    rejected_df = spark.read.parquet(f"{awkward.folder}/runs/*/unusable_changes")
    assert set(values(rejected_df, "reason")) == {
        "incomplete",
        "unknown_portfolio",
        "unknown_asset",
    }
    assert set(
        values(
            maintenance.merge_holding_changes(awkward, awkward["holding_changes"]),
            "outcome",
        )
    ) == {"kept"}
    assert_same_rows(awkward["portfolio_holdings"], merged_df.drop("outcome"))


def test_refresh_overwrites_published_reports(awkward):
    reports.CurrentReports.at_latest_prices(awkward).publish()
    reports.load_and_refresh_reports(awkward, awkward["raw_prices"])
    expected_reports = reports.CurrentReports.at_latest_prices(awkward).all()
    assert len(expected_reports) == 4
    for name, expected_df in expected_reports.items():
        assert_same_rows(
            reports.report_table(awkward, name, expected_df.schema).read(), expected_df
        )


def test_restated_valuations_match_full_recompute(awkward):
    reports.load_and_restate_valuations(awkward, awkward["raw_prices"])
    expected_df = portfolio_valuation(
        awkward["portfolio_holdings"], awkward["market_prices"], exact=True
    )
    assert_same_rows(reports.valuation_table(awkward).read(), expected_df)


def test_price_correction_restates_forward_filled_dates(spark, tmp_path, feed):
    closes = [(1, 1, 10), (1, 2, 11), (1, 5, 12), (2, 1, 20), (2, 2, None), (2, 5, 22)]
    data_dir = write_tables(
        tmp_path,
        assets=[(1, "A"), (2, "B"), (3, "C")],
        market_prices=[
            (asset, day(n), None, None, None, close) for asset, n, close in closes
        ],
        portfolio_holdings=[(7, 1, 0, 10), (7, 2, 0, 5), (7, 3, 0, 1), (8, 3, 0, 1)],
    )
    batch_df = feed(
        ("B", day(1), 21), ("A", day(5), 12), ("C", day(4), 1), ("A", day(9), 50)
    )
    assert values(
        reports.load_and_restate_valuations(Store(spark, data_dir), batch_df)
    ) == [
        (7, day(1), 200, 205),
        (7, day(2), 210, 215),
        (7, day(5), 230, 231),
        (8, day(5), None, 1),
    ]


def test_restatement_includes_corrections_from_other_loads(store, frame, feed):
    store.table("portfolio_holdings").replace(
        frame(PORTFOLIO_HOLDINGS.schema, (7, 1, 100, 10))
    )
    assert values(reports.load_and_restate_valuations(store, feed())) == []
    ingest.upsert_prices(store, feed(("ACME", day(1), 9)))
    assert values(
        reports.load_and_restate_valuations(store, feed(("ACME", day(2), 8)))
    ) == [(7, day(1), 50, 90)]
    assert values(reports.valuation_table(store).read()) == [
        (7, day(1), 90),
        (7, day(2), 80),
    ]


def test_new_dates_are_published_without_rewriting_history(store, frame, feed):
    store.table("portfolio_holdings").replace(
        frame(PORTFOLIO_HOLDINGS.schema, (7, 1, 100, 10))
    )
    assert (
        values(
            reports.load_and_restate_valuations(
                store, feed(("ACME", day(2), 8), ("ACME", day(40), 9))
            )
        )
        == []
    )
    table = reports.valuation_table(store)
    assert values(table.read()) == [(7, day(1), 50), (7, day(2), 80), (7, day(40), 90)]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(table.folder).rglob("*.parquet")
        )
        == 3
    )


def test_retry_after_crash_publishes_missing_dates_exactly_once(
    store, frame, feed, monkeypatch
):
    store.table("portfolio_holdings").replace(
        frame(PORTFOLIO_HOLDINGS.schema, (7, 1, 100, 10))
    )
    reports.valuation_table(store).replace(
        frame(reports.PORTFOLIO_VALUES_SCHEMA, (7, day(1), 50))
    )
    batch_df = feed(("ACME", day(1), 6), ("ACME", day(2), 8))
    with crash_after_write(monkeypatch, "portfolio_values"), pytest.raises(
        OSError, match="lost the application"
    ):
        reports.load_and_restate_valuations(store, batch_df)
    reports.load_and_restate_valuations(store, batch_df)
    assert values(reports.valuation_table(store).read()) == [
        (7, day(1), 60),
        (7, day(2), 80),
    ]


def test_reload_recovers_rejected_dates_without_overwriting_newer_records(
    spark, store, feed
):
    raw_df = feed(
        ("ACME", "01/02/2026", 6),
        ("ACME", day(2), 7),
        ("acme", " 20260103 ", 8),
        ("ACME", "1/4/2026", 9),
        ("ACME", "02/30/2026", 9),
        ("ACME", "20260103", -1),
        ("WHO", "20260103", 9),
    )
    ingest.upsert_prices(store, raw_df)
    for _ in range(2):
        assert values(ingest.reload_rejected_bars(store, raw_df)) == [
            (0, day(2), "superseded", 7),
            (2, day(3), "loaded", 8),
            (3, None, "unreadable_date", None),
            (4, None, "unreadable_date", None),
            (5, day(3), "invalid", None),
            (6, day(3), "unmapped", None),
        ]
        assert collect_stored_closes(store) == [(day(1), 5), (day(2), 7), (day(3), 8)]
    assert set(
        values(spark.read.parquet(f"{store.folder}/runs/*/rejected_bars"), "line_id")
    ) == {3, 4, 5, 6}


def test_statements_separate_trades_from_market_moves_and_overwrite_only_requested_months(
    spark, tmp_path, frame
):
    closes = [(5, 10), (6, 12), (33, 15), (61, 12)]
    store = Store(
        spark,
        write_tables(
            tmp_path, market_prices=[(1, day(n), 1, 1, 1, close) for n, close in closes]
        ),
    )
    changes = [
        (1, 7, 1, day(2), 10),
        (2, 7, 1, day(31), 30),
        (3, 7, 1, day(33), -10),
        (4, 8, 9, day(1), 5),
    ]
    january = (7, day(1), 0, 340, 20, 360)
    february = (7, day(32), 360, -600, 90, -150)
    march = (7, day(60), -150, 0, 30, -120)

    published_df = reports.publish_statements(
        store, frame(HOLDING_CHANGES.schema, *changes)
    )
    assert values(published_df.drop("time_weighted_return")) == [
        january,
        february,
        march,
    ]
    assert collect_ordered_values(
        published_df, "time_weighted_return", "month_start"
    ) == pytest.approx([0.2, 0.25, 0.2])
    republished_df = reports.publish_statements(
        store, frame(HOLDING_CHANGES.schema, *changes), day(40), day(41)
    )
    assert values(republished_df) == values(published_df)[1:2]

    reports.publish_statements(
        store, frame(HOLDING_CHANGES.schema, changes[-1]), day(32), day(32)
    )
    assert values(
        reports.statement_table(store).read().drop("time_weighted_return")
    ) == [january, march]


@pytest.mark.parametrize("most_files", [3, export.MOST_FILES])
def test_export_is_globally_sorted_in_filename_order(
    frame, tmp_path, separate_partitions, monkeypatch, most_files
):
    monkeypatch.setattr(export, "MOST_FILES", most_files)
    tickers = ["B", None, "a", "Å", "\uffff", "𝔸"]
    df = frame("id int, ticker string", *((n, tickers[n % 6]) for n in range(120)))
    exported_df = export.export_sorted(df, ["ticker", "id"], f"{tmp_path}/export")
    files = sorted(tmp_path.glob("export/*.parquet"))
    expected_ids = [
        n for ticker_index in (0, 2, 3, 4, 5, 1) for n in range(ticker_index, 120, 6)
    ]
    assert 1 < len(files) <= most_files
    assert [
        n for file in files for n in pq.read_table(file)["id"].to_pylist()
    ] == expected_ids
    assert values(exported_df, "position", "id") == list(enumerate(expected_ids, 1))

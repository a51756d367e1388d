"""Report tests on small inputs with hand-calculated expected values. The malformed price text is synthetic."""

import json
import math
from datetime import timedelta
from itertools import accumulate

import pytest

from tests.support import day, values, write_tables
from tickfolio.operators.performance import rank_managers, rank_persistence
from tickfolio.plans import holdings, maintenance, performance, valuation
from tickfolio.schemas import STAGED_ROWS


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a plan on the given tables and returns sorted rows, rounded to nine decimals."""

    def run_plan(plan, **tables):
        rows = values(plan(spark, write_tables(tmp_path, **tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_plan


def make_price_rows(asset_id, closes_by_day):
    return [
        (asset_id, day(day_num), None, None, None, close)
        for day_num, close in dict(closes_by_day).items()
    ]


def make_feed_rows(*bars):
    """Build flat OHLC feed rows from (ticker, day, close[, split ratio]), with volume 10 and 1-based line IDs."""
    return [
        (
            line_id,
            "north",
            "file",
            None,
            ticker,
            str(day(day_num)),
            *[close] * 4,
            "10",
            *split,
        )
        for line_id, (ticker, day_num, close, *split) in enumerate(bars, 1)
    ]


def make_holding_changes(*changes):
    """Build holding change rows from (portfolio, asset, day, quantity), assigning IDs in argument order."""
    return [
        (n, portfolio, asset, day(day_num), qty)
        for n, (portfolio, asset, day_num, qty) in enumerate(changes)
    ]


def test_value_at_risk_uses_second_worst_of_21_days(run):
    closes = accumulate(
        [0.5, 0.8, 2.5, *[1] * 18], lambda close, factor: close * factor, initial=100
    )
    positions = [(7, 1, 0, 1), (8, 1, 0, -1), (9, 1, 0, None)]
    actual = run(
        valuation.value_at_risk,
        market_prices=make_price_rows(1, enumerate(closes)),
        portfolio_holdings=positions,
    )
    assert actual == [(7, 20, 35), (8, 0, 75)]


def test_outlier_impact_includes_only_open_holdings_of_known_portfolios(run):
    prices = make_price_rows(
        1, {day_num: 100 if day_num < 15 else 150 for day_num in range(1, 16)}
    )
    positions = [(7, 1, 0, 10), (8, 1, 0, -4), (9, 1, 0, 0), (99, 1, 0, 1000)]
    portfolios = [(7, 1), (8, 1), (9, 2)]
    actual = run(
        valuation.outlier_impact,
        market_prices=prices,
        portfolio_holdings=positions,
        portfolios=portfolios,
    )
    assert actual == [(1, day(15), 0.5, 2, 1, 300)]


def test_dividend_is_prorated_across_long_positions_as_of_dividend_date(run):
    changes = make_holding_changes(
        (7, 1, 1, 1), (8, 1, 5, 9), (8, 1, 5, 3), (9, 1, 1, -5), (7, 1, 6, 0)
    )
    dividends = [
        (1, 1, 99, day(0)),
        (2, 1, 40, day(5)),
        (3, 1, 0, day(6)),
        (4, 1, 8, day(400)),
    ]
    actual = run(
        valuation.dividend_income_by_portfolio,
        holding_changes=changes,
        dividends=dividends,
    )
    assert actual == [(7, 2026, 1, 10), (8, 2026, 2, 30), (8, 2027, 1, 8)]


def test_benchmark_comparison_uses_only_overlapping_dates(run):
    actual = run(
        performance.benchmark_comparison,
        market_prices=make_price_rows(1, {1: 100, 2: 110, 3: 220, 4: 264})
        + make_price_rows(2, {1: 50, 2: 50, 4: 75}),
        assets=[(1, "A"), (2, "INDEX")],
        portfolios=[(7, 1, " index "), (8, 1, "nothing")],
        portfolio_holdings=[(7, 1, 40), (8, 1, 40)],
    )
    assert actual == [(7, 2026, 1, 2, 0.32, 0.5, -0.18, round(0.4 / math.sqrt(2), 9))]


def test_rank_persistence_keeps_ties_in_same_quartile_and_requires_consecutive_quarters(
    frame,
):
    returns = {
        (2025, 4): [0.4, 0.3, 0.3, 0.1],
        (2026, 1): [0.1, 0.2, 0.2],
        (2026, 3): [0.1, 0.2],
    }
    rows = [
        (manager, *quarter, value)
        for quarter, quarter_returns in returns.items()
        for manager, value in enumerate(quarter_returns)
    ]
    ranked_df = rank_managers(
        frame(
            "manager_id bigint, year int, quarter int, quarterly_return double", *rows
        )
    )
    assert values(rank_persistence(ranked_df)) == [
        (2026, 1, 1, 3, 1),
        (2026, 1, 2, 1, 2),
    ]


def test_look_through_exposure_sums_across_portfolios_and_keeps_ties_at_cutoff(run):
    positions = [
        (7, 1, 10),
        (8, 1, 50),
        (7, 2, 0),
        (99, 1, 100),
        *((7, asset, 2) for asset in range(10, 20)),
        (7, 20, 1),
    ]
    tables = {"portfolios": [(7, 1, None, 50), (8, 1, None, 20)], "assets": [(1, "a")]}
    actual = run(holdings.look_through_exposure, portfolio_holdings=positions, **tables)
    assert actual == [
        (1, 1, "a", 15, 2, 1),
        *((1, asset, None, 1, 1, 2) for asset in range(10, 20)),
    ]


def test_allocation_nets_shorts_at_every_level(run):
    actual = run(
        holdings.asset_allocation,
        assets=[(1, "A", "Equities"), (2, "B", "Cash")],
        market_prices=make_price_rows(1, {1: 99, 2: 10, 3: None})
        + make_price_rows(2, {1: 1}),
        portfolios=[(7, 1), (8, 1)],
        portfolio_holdings=[
            (7, 1, 0, 4),
            (8, 1, 0, -1),
            (8, 2, 0, 10),
            (7, 3, 0, 5),
            (99, 1, 0, 5),
        ],
    )
    assert actual == [
        ("fund", 0, "Cash", 10, 25),
        ("fund", 0, "Equities", 30, 75),
        ("manager", 1, "Cash", 10, 25),
        ("manager", 1, "Equities", 30, 75),
        ("portfolio", 7, "Equities", 40, 100),
        ("portfolio", 8, "Cash", 10, 0),
        ("portfolio", 8, "Equities", -10, 0),
    ]


def test_month_end_holdings_use_latest_change_and_exclude_closed_positions(run):
    changes = make_holding_changes(
        (7, 1, 30, 5), (7, 1, 30, 6), (7, 1, 31, 0), (7, 1, 59, -2), (7, 1, 60, None)
    )
    actual = run(
        holdings.holdings_as_of,
        holding_changes=changes,
        market_prices=make_price_rows(9, {2: 1, 30: 1, 58: 1, 70: None}),
    )
    assert actual == [(7, 1, day(30), 6, day(30)), (7, 1, day(70), -2, day(59))]


def test_drift_history_uses_month_end_positions_and_prices(run):
    actual = run(
        holdings.drift_history,
        holding_changes=make_holding_changes(
            (7, 1, 1, 3), (7, 2, 1, 10), (7, 3, 1, 99)
        ),
        assets=[(1, "A", "Equities"), (2, "B", "Cash")],
        market_prices=make_price_rows(1, {30: 10})
        + make_price_rows(2, {58: 1})
        + make_price_rows(3, {30: 1}),
        portfolio_targets=[(7, "Equities", 60), (7, "cash", 40)],
    )
    assert [row[1:] for row in actual] == [
        (day(30), "Cash", 0, 0),
        (day(30), "Equities", 100, 40),
        (day(30), "cash", 0, -40),
        (day(58), "Cash", 25, 25),
        (day(58), "Equities", 75, 15),
        (day(58), "cash", 0, -40),
    ]


def test_sector_history_includes_only_trailing_year_dividends(run):
    year_before = day(30) - timedelta(days=365)
    dividends = [
        (1, 1, 100, year_before),
        (2, 1, 6, year_before + timedelta(days=1)),
        (3, 1, 9, day(58)),
        (4, 2, 1, day(1)),
    ]
    actual = run(
        holdings.sector_report_history,
        assets=[(1, "A", "Equities", "Energy"), (2, "B", "Equities", None)],
        market_prices=make_price_rows(1, {30: 12, 58: 10}),
        portfolio_holdings=[(7, 1, 0, 6, 10), (8, 1, 0, 5, None)],
        dividends=dividends,
    )
    assert actual == [(day(30), "Energy", 6, 12, 0.5), (day(58), "Energy", 9, 0, None)]


def test_row_rules_check_boundary_values_for_target_table_only(run):
    out_of_range = {"weight_pct": -0.01, "quantity": -(10**12)}
    requests = [
        {
            "target_table": "managers",
            "firm_name": "𝔸" * 255,
            "strategy_type": "",
            "ticker": "x" * 99,
        },
        {"target_table": "assets", "ticker": "x" * 21, "asset_class": "x" * 51},
        {"target_table": "portfolios", "allocation_pct": 100},
        {
            "target_table": "portfolio_holdings",
            "portfolio_id": 1,
            "asset_id": 1,
            **out_of_range,
        },
        {"target_table": "assets", "request_kind": "delete"},
    ]
    rows = [
        {"request_id": request_id, "request_kind": "insert"} | fields
        for request_id, fields in enumerate(requests)
    ]
    assert run(
        maintenance.check_row_rules,
        staged_rows=[tuple(map(row.get, STAGED_ROWS.columns)) for row in rows],
    ) == [
        (1, "assets", "asset_class", "allowed"),
        (1, "assets", "asset_class", "length"),
        (1, "assets", "ticker", "length"),
        (2, "portfolios", "manager_id", "not_null"),
        (3, "portfolio_holdings", "quantity", "range"),
        (3, "portfolio_holdings", "weight_pct", "range"),
    ]


def test_turnover_is_lesser_of_buys_and_sells_over_average_value(run):
    changes = make_holding_changes((7, 1, 1, 10), (7, 1, 2, 4))
    prices = make_price_rows(1, {1: 10, 3: 50})
    actual = run(
        valuation.portfolio_turnover, holding_changes=changes, market_prices=prices
    )
    assert actual == [(7, 2026, 1, 100, 60, 150, 0.4)]

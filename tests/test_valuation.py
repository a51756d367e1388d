"""Tests for valuation, drawdown and cash flows against hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, run_sql, collect_ordered_values, values
from tickfolio.operators import cash_flows, trades, valuation
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.plans.performance import manager_daily_returns
from tickfolio.plans.valuation import (
    money_weighted_return,
    portfolio_valuation,
    realized_gains,
)
from tickfolio.plans.valuation_sql import TRADE_FLOWS
from tickfolio.schemas import HOLDING_CHANGES

PRICES_SCHEMA = "asset_id bigint, price_date date, close decimal(18,6)"


@pytest.fixture
def prices(frame):
    return frame(
        PRICES_SCHEMA,
        (1, day(1), 10),
        (1, day(2), 11),
        (1, day(5), 12),
        (2, day(1), 20),
        (2, day(2), None),
        (2, day(5), 22),
    )


@pytest.fixture
def held(frame):
    return frame(
        "portfolio_id bigint, asset_id bigint, quantity double",
        (7, 1, 10),
        (7, 2, 5),
        (7, 3, 1),
        (8, 3, 1),
    )


@pytest.fixture
def worth(frame):
    schema = "portfolio_id int, date date, portfolio_value double"
    return lambda *amounts: frame(
        schema, *((1, day(n), amount) for n, amount in enumerate(amounts, 1))
    )


def test_valuation_forward_fills_missing_prices(held, prices):
    assert collect_ordered_values(
        valuation.portfolio_valuation(held, prices), "portfolio_value"
    ) == [200, 210, 230]


def test_valuation_with_custom_calendar_uses_as_of_prices(held, prices):
    valuation_df = valuation.portfolio_valuation(
        held, prices, TradingCalendar((day(0), day(4)))
    )
    assert values(valuation_df) == [(7, day(4), 210)]


def test_valuation_separates_same_day_and_forward_filled_values(held, prices):
    valuation_df = valuation.valuation_without_fill(held, prices)
    assert [row[2:] for row in values(valuation_df)] == [
        (200, 0, 0, 1),
        (110, 100, 1, 1),
        (230, 0, 0, 1),
    ]


def test_holding_change_applies_from_first_trading_day_on_or_after_its_date(
    frame, prices
):
    changes = frame(
        HOLDING_CHANGES.schema,
        (1, 7, 1, day(0), 99),
        (2, 7, 1, day(3), 0),
        (3, 7, 1, day(0), 2),
        (4, 7, 2, day(2), -1),
    )
    valuation_df = valuation.valuation_with_changing_holdings(changes, prices)
    assert values(valuation_df) == [
        (7, day(1), 20, 1),
        (7, day(2), 2, 2),
        (7, day(5), -22, 1),
    ]


def test_calendar_count_stays_correct_and_compact_with_far_future_date(frame):
    calendar = TradingCalendar((day(1), day(2), day(600), date(9999, 12, 31)))
    dates = [
        None,
        day(0),
        day(1),
        day(2),
        day(3),
        day(513),
        day(600),
        day(601),
        day(5000),
        date(9999, 12, 31),
    ]
    count = calendar.count_from(F.col("date"))
    assert collect_ordered_values(
        frame("date date", *zip(dates)).withColumn("n", count), "n"
    ) == [0, 4, 4, 3, 2, 2, 2, 1, 1, 1]
    assert len(str(count)) < 100_000


@pytest.mark.parametrize("plan", [portfolio_valuation, manager_daily_returns])
def test_date_range_matches_filtered_full_run(spark, awkward_dir, plan):
    start, end = date(2024, 2, 10), date(2024, 5, 1)
    expected = plan(spark, awkward_dir).where(F.col("date").between(start, end))
    assert_same_rows(plan(spark, awkward_dir, start=start, end=end), expected)


def test_drawdown_is_measured_from_running_peak(worth):
    drawdown = valuation.daily_drawdown(worth(0, 100, 120, 90, 130))
    assert collect_ordered_values(drawdown, "running_peak") == [0, 100, 120, 120, 130]
    assert collect_ordered_values(drawdown, "drawdown_pct") == [None, 0, 0, -0.25, 0]


def test_drawdown_episode_ends_on_recovery_to_peak(worth):
    assert values(
        valuation.drawdown_episodes(worth(100, 100, 80, 90, 80, 100, 50))
    ) == [
        (1, day(2), 100, day(3), -0.2, day(6)),
        (1, day(6), 100, day(7), -0.5, None),
    ]


def test_valuation_aligns_price_histories_with_different_start_dates(frame):
    days = range(1, 20)
    closes = frame(
        PRICES_SCHEMA,
        *(
            (asset, day(n), 100 * asset + n)
            for asset in days
            for n in days
            if n >= asset
        ),
    )
    holding_rows = [
        (portfolio, asset, 1)
        for portfolio in days
        for asset in days
        if asset >= portfolio
    ]
    holdings = frame(
        "portfolio_id bigint, asset_id bigint, quantity decimal(18,6)", *holding_rows
    )
    assert values(valuation.portfolio_valuation(holdings, closes, exact=True)) == [
        (portfolio, day(n), sum(100 * asset + n for asset in range(portfolio, n + 1)))
        for portfolio in days
        for n in days[portfolio - 1 :]
    ]


def test_valuation_plan_is_sorted_by_portfolio_and_date(spark, sample_dir):
    keys = [
        (row.portfolio_id, row.date)
        for row in portfolio_valuation(spark, sample_dir).collect()
    ]
    assert keys == sorted(keys)


def test_money_weighted_return_for_ten_percent_annual_gain(frame):
    prices = frame(PRICES_SCHEMA, (1, day(1), 10), (1, day(366), 11))
    changes = frame(
        HOLDING_CHANGES.schema, (1, 7, 1, day(1), 100), (2, 8, 1, day(366), 5)
    )
    flows = cash_flows.trade_flows(trades.priced_trades(changes, prices))
    assert values(cash_flows.money_weighted_return(flows)) == [
        (7, 100, pytest.approx(0.1)),
        (8, 0, None),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_money_weighted_return_gives_zero_net_future_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = dict(
        iter(run_sql(data_dir, TRADE_FLOWS).to_pandas().groupby("portfolio_id"))
    )
    actual = money_weighted_return(spark, data_dir).collect()
    assert sorted(row.portfolio_id for row in actual) == sorted(flows)
    for portfolio, net_gain, rate in actual:
        amounts, years = flows[portfolio].flow, flows[portfolio].days_to_end / 365
        bracket_values = sorted((amounts * growth**years).sum() for growth in (0.1, 11))
        assert net_gain == pytest.approx(amounts.sum(), abs=1e-3)
        assert (rate is not None) == (
            bracket_values[0] < -1e-3 and bracket_values[1] > 1e-3
        )
        if rate is not None:
            future_values = amounts * (1 + rate) ** years
            assert (
                -0.9 <= rate <= 10
                and abs(future_values.sum()) <= 1e-6 * future_values.abs().sum()
            )


@pytest.mark.parametrize(
    ("quantities", "expected"),
    [
        pytest.param([10, 20], (20, 15, 0, 500), id="bought twice"),
        pytest.param([10, 20, 5], (5, 15, 225, 125), id="partly sold"),
        pytest.param([10, 0], (0, None, 100, 0), id="closed"),
        pytest.param([10, -4], (-4, 20, 100, -80), id="turned short"),
        pytest.param([-10, -10, -5], (-5, 10, -100, -150), id="short partly covered"),
    ],
)
def test_realized_gains_use_average_cost_basis(frame, quantities, expected):
    prices = frame(PRICES_SCHEMA, *((1, day(n), 10 * n) for n in range(1, 5)))
    changes = frame(
        HOLDING_CHANGES.schema,
        *((n, 7, 1, day(n), quantity) for n, quantity in enumerate(quantities, 1)),
    )
    assert values(trades.realized_gains(trades.priced_trades(changes, prices))) == [
        (7, 1, *expected)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_realized_and_unrealized_gains_sum_to_position_cash_flows(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = (
        run_sql(data_dir, TRADE_FLOWS)
        .to_pandas()
        .groupby(["portfolio_id", "asset_id"])
        .flow.sum()
    )
    actual = realized_gains(spark, data_dir).collect()
    gains = {
        row[:2]: row.realized_gain_loss + row.unrealized_gain_loss for row in actual
    }
    assert gains == pytest.approx(expected.to_dict(), abs=1e-3)

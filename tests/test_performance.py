"""Tests for portfolio and manager returns against hand-calculated results."""

import pytest

from tests.support import day, collect_ordered_values, values
from tickfolio.operators import performance

MANAGER_RETURNS_SCHEMA = "manager_id int, date date, daily_return double"
QUARTERLY_RETURNS_SCHEMA = (
    "manager_id int, year int, quarter int, quarterly_return double"
)


@pytest.fixture
def held(frame):
    return frame(
        "portfolio_id int, asset_id int, weight_pct double",
        (1, 1, 30),
        (1, 2, 20),
        (2, 2, 10),
    )


@pytest.fixture
def returns(frame):
    schema = "asset_id int, date date, daily_return double"
    return frame(
        schema,
        (1, day(1), 0.1),
        (2, day(1), -0.05),
        (1, day(2), 0.1),
        (2, day(2), None),
    )


def test_weights_are_normalised_over_holdings_with_non_null_returns(held, returns):
    daily_rows = values(performance.portfolio_daily_returns(held, returns))
    assert [row[2] for row in daily_rows] == pytest.approx([0.04, 0.1, -0.05, None])
    assert [row[3] for row in daily_rows] == [50, 30, 10, 0]


def test_allocation_weighted_and_equal_weighted_manager_returns(frame, held, returns):
    portfolios_df = frame(
        "portfolio_id int, manager_id int, allocation_pct double",
        (1, 9, 75),
        (2, 9, 25),
    )
    daily_df = performance.manager_daily_returns(
        performance.portfolio_daily_returns(held, returns), portfolios_df
    )
    assert collect_ordered_values(daily_df, "daily_return") == pytest.approx(
        [0.0175, 0.1]
    )
    assert collect_ordered_values(daily_df, "equal_weight_return") == pytest.approx(
        [-0.0125, 0.1]
    )


def test_returns_are_compounded_within_calendar_quarters(frame):
    daily_df = frame(
        MANAGER_RETURNS_SCHEMA,
        *[(1, day(1), None), (1, day(2), 0.1), (1, day(90), -0.1), (1, day(91), None)],
        *[(2, day(1), -1.0), (2, day(2), 0.5)],
    )
    assert values(performance.quarterly_returns(daily_df)) == [
        (1, 2026, 1, pytest.approx(-0.01)),
        (1, 2026, 2, 0),
        (2, 2026, 1, -1),
    ]


def test_ties_share_the_lowest_rank(frame):
    q1_returns = [0.3, 0.1 + 0.2, 0.1, None]
    quarterly_df = frame(
        QUARTERLY_RETURNS_SCHEMA,
        *((manager, 2026, 1, value) for manager, value in enumerate(q1_returns)),
        (9, 2026, 2, -0.5),
    )
    assert collect_ordered_values(
        performance.rank_managers(quarterly_df), "rank", "manager_id"
    ) == [1, 1, 3, None, 1]
    managers_df = frame(
        "manager_id int, firm_name string, strategy_type string", (0, "North", "Value")
    )
    top_managers_df = performance.top_managers(quarterly_df, managers_df, k=1)
    assert values(top_managers_df, "manager_id", "firm_name") == [
        (0, "North"),
        (1, None),
        (9, None),
    ]


def test_scorecard_includes_drawdown_from_initial_value(frame):
    daily_df = frame(
        MANAGER_RETURNS_SCHEMA, (1, day(1), -0.2), (1, day(2), None), (1, day(3), 0.5)
    )
    scorecard = performance.manager_scorecard(daily_df).first()
    assert (
        scorecard.return_days,
        scorecard.total_return,
        scorecard.max_drawdown,
    ) == pytest.approx((2, 0.2, -0.2))


def test_sector_contributions_sum_to_compounded_return(frame, held, returns):
    assets_df = frame("asset_id int, sector string", (1, "Energy"))
    attribution_df = performance.sector_return_contribution(
        held, returns, assets_df
    ).filter("portfolio_id = 1")
    contributions = collect_ordered_values(attribution_df, "contribution", "sector")
    assert contributions == pytest.approx([0.06 + 0.1 * 1.04, -0.02])
    assert sum(contributions) == pytest.approx(1.04 * 1.1 - 1)

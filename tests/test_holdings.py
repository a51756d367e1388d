"""Tests for gains, sector reports and allocation, using hand-calculated expected values."""

import pytest

from tests.support import collect_ordered_values, values
from tickfolio.operators import allocation, holdings, sectors

HOLDINGS_SCHEMA = "portfolio_id int, asset_id int, quantity double, cost_basis double"
DIVIDENDS_SCHEMA = "sector string, dividend_amount double, payment_date string"
GAINS_SCHEMA = "sector string, unrealized_gain_loss double"
SECTOR_VALUES_SCHEMA = "portfolio_id int, sector string, market_value double"
ASSET_CLASS_VALUES_SCHEMA = "portfolio_id int, asset_class string, market_value double, asset_id int, quantity double"
TARGETS_SCHEMA = "portfolio_id int, asset_class string, target_pct double"


def test_unrealized_gain_loss(frame):
    positions = frame(
        HOLDINGS_SCHEMA,
        (1, 1, 10, 100),
        (1, 2, 5, 200),
        (1, 3, 10, 0),
        (1, 4, 10, 100),
        (2, 1, None, 100),
        (3, 1, -2, 100),
    )
    prices = frame("asset_id int, close double", (1, 150), (2, 150), (3, 50))
    assert [
        row[-3:] for row in values(holdings.unrealized_gain_loss(positions, prices))
    ] == [
        (150, 500, 0.5),
        (150, -250, -0.25),
        (50, 500, None),
        (None, None, None),
        (150, None, 0.5),
        (150, -100, 0.5),
    ]
    assert values(holdings.unpriced_holding_count(positions, prices)) == [1]


def test_sector_dividends_vs_gains(frame):
    dividends = frame(
        DIVIDENDS_SCHEMA,
        ("Technology", 500, "2026-06-01"),
        ("Energy", 300, "2026-05-01"),
        ("Healthcare", 100, "2026-07-01"),
        ("Consumer Electronics", 200, "2024-01-01"),
        ("Mining", 50, "2024-01-01"),
        (None, 70, "2026-07-01"),
    )
    gains = frame(
        GAINS_SCHEMA,
        ("Technology", 2500),
        ("Energy", -1500),
        ("Financials", 800),
        ("Consumer Electronics", 1000),
        ("Entertainment", None),
        (None, 5),
    )
    assert [
        tuple(row)
        for row in sectors.sector_dividends_vs_gains(
            dividends, gains, "2026-08-01"
        ).collect()
    ] == [
        ("Consumer Electronics", 0, 1000, 0),
        ("Energy", 300, -1500, -0.2),
        ("Entertainment", 0, 0, None),
        ("Financials", 0, 800, 0),
        ("Healthcare", 100, 0, None),
        ("Technology", 500, 2500, 0.2),
    ]


@pytest.mark.parametrize(("as_of", "expected"), [("2026-08-01", 2 + 4), (None, 4 + 8)])
def test_trailing_year_excludes_start_date_and_includes_end_date(
    frame, as_of, expected
):
    payments = {"2025-08-01": 1, "2025-08-02": 2, "2026-08-01": 4, "2026-08-02": 8}
    dividends = frame(
        DIVIDENDS_SCHEMA,
        *(
            ("Energy", amount, payment_date)
            for payment_date, amount in payments.items()
        ),
    )
    assert values(
        sectors.sector_dividends_vs_gains(dividends, frame(GAINS_SCHEMA), as_of),
        "annual_dividends",
    ) == [expected]


def test_gains_are_reported_without_dividends(frame):
    report = sectors.sector_dividends_vs_gains(
        frame(DIVIDENDS_SCHEMA), frame(GAINS_SCHEMA, ("Entertainment", 400))
    )
    assert values(report) == [("Entertainment", 0, 400, 0)]


def test_sector_exposure(frame):
    positions = frame(
        SECTOR_VALUES_SCHEMA,
        *[(1, "Technology", 2000), (1, "Technology", 4000), (1, "Healthcare", 4000)],
        *[(2, None, 500), (2, "Financials", 500), (2, "Energy", None)],
        *[(3, "Energy", 100), (3, "Technology", -100), (None, "Energy", 1)],
    )
    assert values(sectors.sector_exposure(positions)) == [
        *[(1, "Healthcare", 40), (1, "Technology", 60)],
        *[(2, "Energy", 0), (2, "Financials", 50), (2, "Unclassified", 50)],
        *[(3, "Energy", 0), (3, "Technology", 0)],
    ]


def test_drift_includes_asset_classes_from_positions_or_targets(frame):
    positions = frame(
        ASSET_CLASS_VALUES_SCHEMA,
        (1, "Equities", 750),
        (1, "Cash", 250),
        (2, "Cash", 10),
    )
    targets = frame(
        TARGETS_SCHEMA,
        (1, "Equities", 60),
        (1, "Fixed Income", 40),
        (2, "Cash", 100),
        (3, "Cash", 5),
    )
    assert values(allocation.allocation_drift(positions, targets)) == [
        (1, "Cash", 25, 0, 25),
        (1, "Equities", 75, 60, 15),
        (1, "Fixed Income", 0, 40, -40),
        (2, "Cash", 100, 100, 0),
        (3, "Cash", 0, 5, -5),
    ]


def test_rebalancing_scales_positions_pro_rata_and_liquidates_classes_without_targets(
    frame,
):
    positions = frame(
        ASSET_CLASS_VALUES_SCHEMA,
        (1, "Equities", 300, 1, 30),
        (1, "Equities", 100, 2, 5),
        (1, "Cash", 600, 3, 600),
        (2, "Cash", 9, 3, 9),
    )
    trades = allocation.rebalance_trades(
        positions, frame(TARGETS_SCHEMA, (1, "Equities", 80), (1, "Fixed Income", 20))
    )
    assert values(trades, "asset_id", "trade_quantity", "trade_value") == [
        (1, 30, 300),
        (2, 5, 100),
        (3, -600, -600),
    ]


def test_weights_are_derived_from_market_value_when_not_stored(frame):
    positions = frame(
        ASSET_CLASS_VALUES_SCHEMA,
        (1, "Cash", 25, 1),
        (1, "Cash", 75, 2),
        (1, "Cash", None, 3),
        (2, "Cash", 0, 4),
    )
    assert collect_ordered_values(
        holdings.holding_weights(positions), "weight_pct", "asset_id"
    ) == [25, 75, None, 0]

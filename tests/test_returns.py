import statistics

import pytest

from tests.support import day, collect_ordered_values, values
from tickfolio.operators.returns import (
    OutlierRule,
    daily_returns,
    price_outliers,
    rolling_return_stats,
)

BARS_SCHEMA = "ticker string, date date, close double"


@pytest.fixture
def closes(frame):
    return lambda prices, ticker="ACME": frame(
        BARS_SCHEMA, *((ticker, day(n), float(close)) for n, close in enumerate(prices))
    )


def test_daily_returns_are_computed_per_ticker(closes):
    returns_df = daily_returns(
        closes([180, 189, 180]).union(closes([100, 105], "ZETA"))
    )
    actual = [
        value for *_, value in values(returns_df, "ticker", "date", "daily_return")
    ]
    assert actual == pytest.approx([None, 0.05, -9 / 189, None, 0.05])


def test_daily_return_is_null_after_zero_close(closes):
    assert collect_ordered_values(
        daily_returns(closes([5, 0, 10])), "daily_return"
    ) == [None, -1.0, None]


def test_rolling_stats_require_five_returns_and_use_twenty_row_window(closes):
    rows = (
        rolling_return_stats(closes([100 + n * n % 7 for n in range(25)]))
        .orderBy("date")
        .collect()
    )
    assert [row.rolling_mean is None for row in rows[:7]] == [True] * 5 + [False] * 2
    window_returns = [row.daily_return for row in rows[-20:]]
    assert rows[-1].rolling_mean == pytest.approx(statistics.mean(window_returns))
    assert rows[-1].rolling_std == pytest.approx(statistics.stdev(window_returns))


@pytest.mark.parametrize(
    ("prices", "flagged"),
    [
        pytest.param([100] * 24 + [150], [24], id="jump"),
        pytest.param([100] * 24 + [60], [24], id="fall"),
        pytest.param([100, 101, 99, 100.5, 99.5] * 5, [], id="noise"),
        pytest.param([100, 100, 200], [], id="short history"),
        pytest.param([100] * 25, [], id="flat"),
        pytest.param(
            [100] * 10 + [150], [], id="ten returns cannot reach three deviations"
        ),
        pytest.param([100] * 11 + [150], [11], id="eleven can"),
        pytest.param([], [], id="empty"),
    ],
)
def test_outliers_are_flagged_without_dropping_rows(closes, prices, flagged):
    assert collect_ordered_values(price_outliers(closes(prices)), "is_outlier") == [
        index in flagged for index in range(len(prices))
    ]


def test_custom_outlier_rule_is_applied_and_validated(closes):
    flags = collect_ordered_values(
        price_outliers(closes([100] * 4 + [150]), rule=OutlierRule(1.4, 4, 3)),
        "is_outlier",
    )
    assert flags == [False] * 4 + [True]
    with pytest.raises(ValueError):
        OutlierRule(window=3, min_returns=5)

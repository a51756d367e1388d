"""Close-to-close returns and rolling z-score outlier detection.

A series is the rows for one ``key``, ordered by ``date``. If dates can be duplicated, as in raw feed
bars, pass the arrival-order columns as ``tie_break``; an arbitrarily long series is then
distributed across multiple tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickfolio.functions.ratios import safe_divide, simple_return
from tickfolio.operators.ordering import apply_trailing_window
from tickfolio.operators.prices import closes


@dataclass(frozen=True)
class OutlierRule:
    """Settings for flagging returns more than ``threshold`` sample standard deviations from the rolling mean.

    The statistics cover the last ``window`` rows, including the current row, and require at least
    ``min_returns`` non-null returns.
    """

    threshold: float = 3.0
    window: int = 20
    min_returns: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.min_returns <= self.window:
            raise ValueError("min_returns must lie between 2 and the window's length")


DEFAULT_RULE = OutlierRule()
_STATISTICS = ("rolling_mean", "rolling_std", "z_score")


def _add_return(bars: DataFrame, series: WindowSpec) -> DataFrame:
    with_previous = bars.withColumn("previous_close", F.lag("close").over(series))
    return with_previous.withColumn(
        "daily_return", simple_return(F.col("close"), F.col("previous_close"))
    )


def daily_returns(
    bars: DataFrame, key: str = "ticker", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``daily_return`` relative to the previous row in the series, regardless of date gaps.

    It is null on a series' first row and after a zero close.
    """
    return apply_trailing_window(bars, [key], ["date"], tie_break, 1, _add_return).drop(
        "previous_close"
    )


def rolling_return_stats(
    bars: DataFrame,
    key: str = "ticker",
    tie_break: Sequence[str] = (),
    rule: OutlierRule = DEFAULT_RULE,
) -> DataFrame:
    """Add the daily return, its rolling statistics and an outlier flag.

    The new columns are ``previous_close``, ``daily_return``, ``rolling_mean``, ``rolling_std``,
    ``z_score`` and ``is_outlier``. If the window has too few returns or zero variance, the z-score
    is null and the row is not flagged.
    """

    def add_statistics(df: DataFrame, series: WindowSpec) -> DataFrame:
        rolling_window = series.rowsBetween(1 - rule.window, 0)
        has_min_returns = (
            F.count("daily_return").over(rolling_window) >= rule.min_returns
        )
        return _add_return(df, series).withColumns(
            {
                "rolling_mean": F.when(
                    has_min_returns, F.avg("daily_return").over(rolling_window)
                ),
                "rolling_std": F.when(
                    has_min_returns, F.stddev_samp("daily_return").over(rolling_window)
                ),
            }
        )

    return (
        apply_trailing_window(
            bars, [key], ["date"], tie_break, rule.window, add_statistics
        )
        .withColumn(
            "z_score",
            safe_divide(
                F.col("daily_return") - F.col("rolling_mean"), F.col("rolling_std")
            ),
        )
        .withColumn(
            "is_outlier", F.coalesce(F.abs("z_score") > rule.threshold, F.lit(False))
        )
    )


def price_outliers(
    bars: DataFrame,
    key: str = "ticker",
    tie_break: Sequence[str] = (),
    rule: OutlierRule = DEFAULT_RULE,
) -> DataFrame:
    """Add ``daily_return`` and ``is_outlier``. Outliers are not dropped, since a large move may be legitimate."""
    return rolling_return_stats(bars, key, tie_break, rule).drop(
        "previous_close", *_STATISTICS
    )


def asset_returns(
    market_prices: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return ``asset_id``, ``date`` and ``daily_return`` for each non-null close in the optional date range.

    The first return on or after ``start`` still uses the preceding close.
    """
    close_prices = closes(
        market_prices
        if end is None
        else market_prices.filter(F.col("price_date") <= end)
    )
    returns = daily_returns(close_prices, "asset_id").drop("close")
    return returns if start is None else returns.filter(F.col("date") >= start)


def non_null_returns(market_prices: DataFrame) -> DataFrame:
    """Filter ``asset_returns`` to rows with a non-null return."""
    return asset_returns(market_prices).filter(F.col("daily_return").isNotNull())

"""Portfolio and manager performance, from daily returns to rankings.

Where accepted, ``period`` gives the ``start`` and ``end`` dates of the returns to include.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickfolio.operators import performance
from tickfolio.operators.returns import asset_returns, non_null_returns
from tickfolio.sources.store import Store


def _portfolio_returns(store: Store, **period: date) -> DataFrame:
    returns_df = asset_returns(store["market_prices"], **period)
    return performance.portfolio_daily_returns(store["portfolio_holdings"], returns_df)


def portfolio_daily_returns(
    spark: SparkSession, data_dir: str, **period: date
) -> DataFrame:
    """Compute each portfolio's daily return as the weighted average return of its holdings."""
    return _portfolio_returns(Store(spark, data_dir), **period).drop(
        "equal_weight_return"
    )


def manager_daily_returns(
    spark: SparkSession, data_dir: str, **period: date
) -> DataFrame:
    """Compute each manager's allocation-weighted and equal-weighted daily returns."""
    store = Store(spark, data_dir)
    return performance.manager_daily_returns(
        _portfolio_returns(store, **period), store["portfolios"]
    )


def quarterly_returns(spark: SparkSession, data_dir: str, **period: date) -> DataFrame:
    """Compute each manager's compounded return per calendar quarter."""
    return performance.quarterly_returns(
        manager_daily_returns(spark, data_dir, **period)
    )


def rank_managers(spark: SparkSession, data_dir: str, **period: date) -> DataFrame:
    """Rank all managers by compounded return within each quarter."""
    return performance.rank_managers(quarterly_returns(spark, data_dir, **period))


def top_managers(
    spark: SparkSession, data_dir: str, k: int = 10, **period: date
) -> DataFrame:
    """Return the managers ranked in the top ``k`` each quarter, with their firm names."""
    return performance.top_managers(
        quarterly_returns(spark, data_dir, **period),
        Store(spark, data_dir)["managers"],
        k,
    )


def manager_rank_persistence(
    spark: SparkSession, data_dir: str, **period: date
) -> DataFrame:
    """Measure manager rank persistence by counting quartile transitions between consecutive quarters."""
    return performance.rank_persistence(rank_managers(spark, data_dir, **period))


def manager_scorecard(spark: SparkSession, data_dir: str, **period: date) -> DataFrame:
    """Compute each manager's total return, volatility and maximum drawdown over the full period."""
    return performance.manager_scorecard(
        manager_daily_returns(spark, data_dir, **period)
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's quarterly return and tracking error against its benchmark."""
    store = Store(spark, data_dir)
    return performance.benchmark_comparison(
        store["portfolio_holdings"],
        non_null_returns(store["market_prices"]),
        store["portfolios"],
        store["assets"],
    )


def sector_return_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each portfolio's quarterly return into sector contributions."""
    store = Store(spark, data_dir)
    returns_df = non_null_returns(store["market_prices"])
    return performance.sector_return_contribution(
        store["portfolio_holdings"], returns_df, store["assets"]
    )

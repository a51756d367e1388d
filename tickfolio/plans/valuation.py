"""Portfolio valuation over time, with drawdown, risk and income metrics.

Where accepted, ``start`` and ``end`` limit the valuation dates; earlier closes are still forward-filled into that range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickfolio.jobs import reports
from tickfolio.operators import (
    cash_flows,
    holdings,
    prices,
    returns,
    risk,
    trades,
    valuation,
)
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.sources.store import Store


def _compute_daily_values(
    store: Store, start: date | None, end: date | None, **options: bool
) -> DataFrame:
    prices_df = store["market_prices"]
    calendar = TradingCalendar.of(prices_df).within(start, end)
    return valuation.portfolio_valuation(
        store["portfolio_holdings"], prices_df, calendar, **options
    )


def portfolio_valuation(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each portfolio's value per trading day using forward-filled prices, sorted by portfolio and date."""
    return _compute_daily_values(Store(spark, data_dir), start, end, in_order=True)


def daily_drawdown(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute each portfolio's daily drawdown from its running peak."""
    return valuation.daily_drawdown(
        _compute_daily_values(Store(spark, data_dir), start, end)
    )


def drawdown_episodes(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each portfolio's drawdown episodes with their peak, trough, depth and recovery date."""
    return valuation.drawdown_episodes(
        _compute_daily_values(Store(spark, data_dir), start, end, exact=True)
    )


def portfolio_statements(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish and return monthly portfolio statements with net purchases, market gain and time-weighted return."""
    store = Store(spark, data_dir).sandbox()
    return reports.publish_statements(store, store["holding_changes"], start, end)


def valuation_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily values from same-day prices only, reporting the value based on forward-filled prices separately."""
    store = Store(spark, data_dir)
    return valuation.valuation_without_fill(
        store["portfolio_holdings"], store["market_prices"]
    )


def valuation_with_changing_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily value from its point-in-time holdings."""
    store = Store(spark, data_dir)
    return valuation.valuation_with_changing_holdings(
        store["holding_changes"], store["market_prices"]
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk and expected shortfall."""
    store = Store(spark, data_dir)
    prices_df = store["market_prices"]
    position_values_df = holdings.position_values(
        store["portfolio_holdings"], prices.latest_prices(prices_df)
    )
    return risk.value_at_risk(position_values_df, returns.non_null_returns(prices_df))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier price moves of held assets, with affected portfolio and manager counts and the change in value."""
    store = Store(spark, data_dir)
    return_stats_df = returns.rolling_return_stats(
        prices.closes(store["market_prices"]), "asset_id"
    )
    return risk.outlier_impact(
        return_stats_df, store["portfolio_holdings"], store["portfolios"]
    )


def dividend_income_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's annual dividend income, allocated pro rata by holdings on each payment date."""
    store = Store(spark, data_dir)
    return cash_flows.dividend_income(store["dividends"], store["holding_changes"])


def _load_priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return trades.priced_trades(store["holding_changes"], store["market_prices"])


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's net gain and annualized money-weighted return from its trade cash flows."""
    return cash_flows.money_weighted_return(
        cash_flows.trade_flows(_load_priced_trades(spark, data_dir))
    )


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's average cost and realized gain or loss from the change log."""
    return trades.realized_gains(_load_priced_trades(spark, data_dir))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's quarterly turnover as a fraction of its average value."""
    return trades.portfolio_turnover(
        _load_priced_trades(spark, data_dir),
        valuation_with_changing_holdings(spark, data_dir),
    )

"""Current and month-end reports on portfolio holdings: gains, sectors, allocation and drift."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickfolio.jobs.reports import CurrentReports, cast_decimals_to_double
from tickfolio.operators import allocation, holdings, positions, prices, sectors
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.sources.store import Store
from tickfolio.workspace import materialize

logger = logging.getLogger(__name__)


def _reports(spark: SparkSession, data_dir: str) -> CurrentReports:
    return CurrentReports.at_latest_prices(Store(spark, data_dir))


def _month_ends(store: Store) -> TradingCalendar:
    return TradingCalendar.of(store["market_prices"]).month_ends()


def unrealized_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's unrealized gain or loss at the latest price, and log the number of unpriced holdings."""
    store = Store(spark, data_dir)
    latest_prices = materialize(prices.latest_prices(store["market_prices"]))
    unpriced_count = holdings.unpriced_holding_count(
        store["portfolio_holdings"], latest_prices
    ).first()[0]
    logger.log(
        logging.WARNING if unpriced_count else logging.INFO,
        "%d holding(s) have no price",
        unpriced_count,
    )
    return CurrentReports(store, latest_prices).unrealized_gain_loss()


def sector_dividends_vs_gains(
    spark: SparkSession, data_dir: str, as_of: date | str | None = None
) -> DataFrame:
    """Compare each sector's trailing-year dividends with its unrealized gains, sorted by sector.

    The trailing year ends on ``as_of``, which defaults to the latest payment date.
    """
    return _reports(spark, data_dir).sector_dividends_vs_gains(as_of)


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's share of each portfolio's market value."""
    return _reports(spark, data_dir).sector_exposure()


def allocation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's drift from its target allocation, by asset class."""
    return _reports(spark, data_dir).allocation_drift()


def asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market value by asset class at the portfolio, manager and fund levels."""
    reports = _reports(spark, data_dir)
    known_positions = reports.positions(known_assets_only=True)
    return cast_decimals_to_double(
        allocation.allocation_by_level(known_positions, reports.store["portfolios"])
    )


def holding_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's market-value weight and its difference from the stored weight."""
    weights = holdings.holding_weights(
        materialize(_reports(spark, data_dir).positions())
    )
    metric_cols = ("market_value", "weight_pct", "stored_weight_pct", "weight_gap")
    return cast_decimals_to_double(
        weights.select(
            "portfolio_id", "asset_id", "asset_class", "sector", *metric_cols
        )
    )


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade per holding that rebalances each asset class to its target."""
    reports = _reports(spark, data_dir)
    return allocation.rebalance_trades(
        reports.positions(known_assets_only=True), reports.store["portfolio_targets"]
    )


def look_through_exposure(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each manager's top ``k`` single-asset exposures across all its portfolios."""
    store = Store(spark, data_dir)
    return holdings.look_through_exposure(
        store["portfolio_holdings"], store["portfolios"], store["assets"], k
    )


def holdings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each portfolio's month-end positions from the change log."""
    store = Store(spark, data_dir)
    return positions.holdings_as_of(store["holding_changes"], _month_ends(store))


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's allocation drift at every month end, using point-in-time positions and prices."""
    store = Store(spark, data_dir)
    month_ends = _month_ends(store)
    closes = prices.month_end_prices(store["market_prices"], month_ends)
    asset_classes = store["assets"].select("asset_id", "asset_class")
    position_values = positions.dated_position_values(
        store["holding_changes"], closes, asset_classes, month_ends
    )
    return allocation.drift_history(position_values, store["portfolio_targets"]).drop(
        "target_pct"
    )


def sector_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's trailing dividends with its unrealized gains as of every month end."""
    store = Store(spark, data_dir)
    month_ends = _month_ends(store)
    assets = store["assets"]
    closes = prices.month_end_prices(store["market_prices"], month_ends)
    gains = holdings.asset_gains(store["portfolio_holdings"], closes)
    return sectors.sector_report_history(
        holdings.attach_asset_attributes(store["dividends"], assets),
        holdings.attach_asset_attributes(gains, assets),
        month_ends,
    )

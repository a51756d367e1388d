"""Position history, reconstructed from the holdings change log.

Each change records the full position, not a delta, as of its ``effective_date``. Corrections and
duplicates are first resolved by aggregation, so per-position windows have at most one row per date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.skew import HotKeys, latest_per_key

POSITION_KEY = ["portfolio_id", "asset_id"]


def is_complete() -> Column:
    """Return whether a change has a non-null portfolio, asset, effective date and quantity."""
    return (
        F.col("portfolio_id").isNotNull()
        & F.col("asset_id").isNotNull()
        & F.col("effective_date").isNotNull()
        & F.col("quantity").isNotNull()
    )


def _complete(changes: DataFrame) -> DataFrame:
    return changes.filter(is_complete()).select(
        *POSITION_KEY, "effective_date", "quantity", "change_id"
    )


def effective_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate complete changes, keeping the highest ``change_id`` per position and effective date."""
    return latest_per_key(
        _complete(changes), [*POSITION_KEY, "effective_date"], ["change_id"]
    )


def position_window() -> WindowSpec:
    """Return the window for ``effective_changes``, partitioned by position and ordered by effective date."""
    return Window.partitionBy(*POSITION_KEY).orderBy("effective_date")


def position_periods(changes: DataFrame) -> DataFrame:
    """Return each quantity's validity period. ``valid_to`` is exclusive, and null for the latest period."""
    return effective_changes(changes).select(
        *POSITION_KEY,
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(position_window()).alias("valid_to"),
        "quantity",
        "change_id",
    )


def open_periods(changes: DataFrame) -> DataFrame:
    """Return the ``position_periods`` with a non-zero quantity, long or short."""
    return position_periods(changes).filter(F.col("quantity") != 0).drop("change_id")


def holdings_as_of(changes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the open positions on each date in ``calendar``, with the effective date of their quantity."""
    valid_dates = calendar.between(F.col("valid_from"), F.col("valid_to"))
    return open_periods(changes).select(
        *POSITION_KEY,
        F.explode(valid_dates).alias("date"),
        "quantity",
        F.col("valid_from").alias("effective_date"),
    )


def dated_position_values(
    changes: DataFrame,
    dated_prices: DataFrame,
    assets: DataFrame,
    calendar: TradingCalendar,
) -> DataFrame:
    """Return ``holdings_as_of`` for known assets, with asset columns and ``market_value`` at each date's ``close``.

    The value is null if the close is missing. Assets are joined before the periods are exploded into dates.
    """
    hot_assets = HotKeys.find(changes, "asset_id")
    periods = hot_assets.join(open_periods(changes), assets, "portfolio_id")
    positions = periods.withColumn(
        "date", F.explode(calendar.between(F.col("valid_from"), F.col("valid_to")))
    )
    priced_positions = hot_assets.join(
        positions, dated_prices, "portfolio_id", "left", also_on=["date"]
    )
    return priced_positions.withColumn(
        "market_value", F.col("quantity") * F.col("close")
    )


def unusable_changes(
    changes: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return changes that are incomplete or reference an unknown portfolio or asset, with a rejection ``reason``."""
    flagged_changes = changes
    for key, dimension, flag_col in (
        ("portfolio_id", portfolios, "has_portfolio"),
        ("asset_id", assets, "has_asset"),
    ):
        lookup = dimension.select(key, F.lit(True).alias(flag_col))
        flagged_changes = HotKeys.find(changes, key).join(
            flagged_changes, lookup, "change_id", "left"
        )
    reason = (
        F.when(~is_complete(), "incomplete")
        .when(F.col("has_portfolio").isNull(), "unknown_portfolio")
        .when(F.col("has_asset").isNull(), "unknown_asset")
    )
    return flagged_changes.select(*changes.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def apply_changes(
    holdings: DataFrame, changes: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Upsert each position's latest valid change into the holdings, adding an ``outcome`` column.

    A quantity of 0 deletes the holding. New holdings are inserted with weight 0 and a null cost basis.
    """
    latest_changes = (
        latest_per_key(
            _complete(changes), POSITION_KEY, ["effective_date", "change_id"]
        )
        .join(portfolios, "portfolio_id", "left_semi")
        .join(assets, "asset_id", "left_semi")
        .select(*POSITION_KEY, F.col("quantity").alias("new_quantity"))
    )
    new_quantity = F.col("new_quantity")
    outcome = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(
            new_quantity.isNull() | new_quantity.eqNullSafe(F.col("quantity")), "kept"
        )
        .otherwise("updated")
    )
    return (
        holdings.withColumn("is_stored", F.lit(True))
        .join(latest_changes, POSITION_KEY, "full")
        .filter(~new_quantity.eqNullSafe(0))
        .select(
            *POSITION_KEY,
            F.coalesce("weight_pct", F.lit(0))
            .cast(holdings.schema["weight_pct"].dataType)
            .alias("weight_pct"),
            F.coalesce(new_quantity, "quantity").alias("quantity"),
            "cost_basis",
            outcome.alias("outcome"),
        )
    )

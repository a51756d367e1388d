"""Asset allocation, drift from targets and rebalancing trades.

``positions`` are holdings with an ``asset_class`` and a ``market_value``. Null values are treated
as 0, and short positions have negative values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.ratios import null_to_zero, percent_of, safe_divide, total
from tickfolio.operators.skew import HotKeys
from tickfolio.workspace import materialize

FUND_OWNER_ID = 0


def _with_share(sums: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    group_total = F.sum("market_value").over(Window.partitionBy(*keys))
    return sums.withColumn(output_col, percent_of(F.col("market_value"), group_total))


def value_shares(
    positions: DataFrame, keys: Sequence[str], category_col: str, output_col: str
) -> DataFrame:
    """Return each category's ``market_value`` and, in ``output_col``, its percentage of the total per ``keys``.

    The percentage is 0 when that total is exactly 0. The window runs on one row per category, not per holding.
    """
    sums = positions.groupBy(*keys, category_col).agg(
        total("market_value").alias("market_value")
    )
    return _with_share(sums, keys, output_col)


def asset_allocation(
    positions: DataFrame, keys: Sequence[str] = ("portfolio_id",)
) -> DataFrame:
    """Return ``market_value`` and ``actual_pct`` grouped by ``keys`` and asset class."""
    return value_shares(positions, keys, "asset_class", "actual_pct")


def allocation_by_level(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute the allocation at portfolio, manager and fund level in one pass."""
    per_portfolio = positions.groupBy("portfolio_id", "asset_class").agg(
        total("market_value").alias("market_value")
    )
    owners = {
        "portfolio": F.col("portfolio_id"),
        "manager": F.col("manager_id"),
        "fund": F.lit(FUND_OWNER_ID),
    }
    levels = (
        F.struct(F.lit(level).alias("level"), owner.alias("owner_id"))
        for level, owner in owners.items()
    )
    per_level = per_portfolio.join(
        portfolios.select("portfolio_id", "manager_id"), "portfolio_id"
    ).select(F.inline(F.array(*levels)), "asset_class", "market_value")
    return asset_allocation(per_level, ["level", "owner_id"])


def allocation_drift(
    positions: DataFrame, targets: DataFrame, keys: Sequence[str] = ("portfolio_id",)
) -> DataFrame:
    """Return ``actual_pct``, ``target_pct`` and ``drift_pct`` for every asset class with a position or a target.

    A missing side is treated as 0. The inputs are unioned and aggregated to avoid an outer join.
    """
    actual_rows = positions.select(*keys, "asset_class", "market_value")
    target_rows = targets.select(*keys, "asset_class", "target_pct")
    sums = (
        actual_rows.unionByName(target_rows, allowMissingColumns=True)
        .groupBy(*keys, "asset_class")
        .agg(
            total("market_value").alias("market_value"),
            total("target_pct").cast("double").alias("target_pct"),
        )
    )
    drift = F.col("actual_pct") - F.col("target_pct")
    return _with_share(sums, keys, "actual_pct").select(
        *keys, "asset_class", "actual_pct", "target_pct", drift.alias("drift_pct")
    )


def drift_history(dated_positions: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute ``allocation_drift`` for each ``date`` on which a portfolio has positions."""
    keys = ["portfolio_id", "date"]
    sums = materialize(
        dated_positions.groupBy(*keys, "asset_class").agg(
            total("market_value").alias("market_value")
        )
    )
    dates = sums.groupBy("portfolio_id").agg(F.collect_set("date").alias("dates"))
    dated_targets = targets.join(dates, "portfolio_id").withColumn(
        "date", F.explode("dates")
    )
    return allocation_drift(sums, dated_targets, keys)


def rebalance_trades(positions: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the trade per holding that rebalances its asset class to target; positive means buy.

    Holdings within a class are scaled pro rata, and a class without a target is sold. Portfolios
    without targets, and portfolios or classes without a positive value, get no trades.
    """
    keys = ["portfolio_id", "asset_class"]
    valued = materialize(
        positions.filter(F.col("market_value").isNotNull()).select(
            *keys, "asset_id", "quantity", "market_value"
        )
    )
    portfolio_window = Window.partitionBy("portfolio_id")
    target_value = (
        null_to_zero("target_pct").cast("double") / 100 * F.col("portfolio_value")
    )
    adjustments = (
        valued.unionByName(
            targets.select(*keys, "target_pct"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.sum("market_value").alias("class_value"),
            F.sum("target_pct").alias("target_pct"),
        )
        .withColumns(
            {
                "portfolio_value": F.sum("class_value").over(portfolio_window),
                "target_count": F.count("target_pct").over(portfolio_window),
            }
        )
        .filter(
            (F.col("target_count") > 0)
            & (F.col("portfolio_value") > 0)
            & (F.col("class_value") > 0)
        )
        .select(
            *keys, (safe_divide(target_value, F.col("class_value")) - 1).alias("change")
        )
    )
    joined = HotKeys.find(valued, "portfolio_id").join(
        valued, adjustments, "asset_id", also_on=["asset_class"]
    )
    return joined.select(
        "portfolio_id",
        "asset_id",
        "asset_class",
        (F.col("quantity") * F.col("change")).alias("trade_quantity"),
        (F.col("market_value") * F.col("change")).alias("trade_value"),
    )

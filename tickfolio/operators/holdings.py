"""Mark-to-market valuation of current holdings: market value, unrealized gain, weight and exposure.

``prices`` has one ``close`` per ``asset_id``, as returned by ``latest_prices``. Amounts derive their
type from the inputs, so decimal inputs are summed exactly; ratios and percentages are doubles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.money import EXACT_VALUE_TYPE, summed_quantity_value
from tickfolio.functions.ratios import percent_of, safe_divide, total
from tickfolio.operators.skew import salted_join, with_group_aggregates


def attach_asset_attributes(
    rows: DataFrame, assets: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``asset_class`` and ``sector``. With ``how="inner"``, rows with no matching asset are dropped."""
    return rows.join(
        assets.select("asset_id", "asset_class", "sector"), "asset_id", how
    )


def position_values(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``current_price`` and ``market_value``; both are null for unpriced holdings.

    Extra columns in ``prices`` are passed through, so all asset attributes can be added in a single join.
    """
    current_prices = prices.withColumnRenamed("close", "current_price")
    priced = salted_join(
        holdings, current_prices, "asset_id", spread_by="portfolio_id", how="left"
    )
    return priced.withColumn("market_value", F.col("quantity") * F.col("current_price"))


def _with_gains(positions: DataFrame) -> DataFrame:
    gain_per_unit = F.col("current_price") - F.col("cost_basis")
    return positions.withColumns(
        {
            "unrealized_gain_loss": gain_per_unit * F.col("quantity"),
            "unrealized_gain_loss_pct": safe_divide(gain_per_unit, F.col("cost_basis")),
        }
    )


def unrealized_gain_loss(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``current_price``, ``unrealized_gain_loss`` and ``unrealized_gain_loss_pct`` (as a fraction).

    Unpriced holdings are kept with nulls. If ``cost_basis`` is zero, only the fraction is null.
    """
    return _with_gains(
        position_values(holdings, prices.select("asset_id", "close"))
    ).select(
        *holdings.columns,
        "current_price",
        "unrealized_gain_loss",
        "unrealized_gain_loss_pct"
    )


def portfolio_marks(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each portfolio's market value, unrealized gain, oldest price date and unpriced holding count."""
    return (
        _with_gains(position_values(holdings, prices))
        .groupBy("portfolio_id")
        .agg(
            total("market_value").cast("double").alias("market_value"),
            total("unrealized_gain_loss").cast("double").alias("unrealized_gain_loss"),
            F.min("price_date").alias("oldest_price_date"),
            F.count_if(F.col("current_price").isNull()).alias("unpriced_holdings"),
        )
    )


def unpriced_holding_count(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return a single row with ``unpriced_holdings``, the number of holdings without a price."""
    unpriced = (
        holdings.groupBy("asset_id").count().join(prices, "asset_id", "left_anti")
    )
    return unpriced.agg(total("count").alias("unpriced_holdings"))


def asset_gains(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the exact ``unrealized_gain_loss`` across all portfolios for each held asset and price.

    Holdings are aggregated by asset before the join. ``prices`` may have multiple rows per asset.
    """
    quantity = F.when(F.col("cost_basis").isNotNull(), F.col("quantity"))
    asset_totals = holdings.groupBy("asset_id").agg(
        F.sum(quantity).alias("quantity"),
        F.sum(quantity * F.col("cost_basis")).cast(EXACT_VALUE_TYPE).alias("cost"),
    )
    gain = summed_quantity_value(F.col("quantity"), F.col("close")) - F.col("cost")
    priced = asset_totals.join(prices, "asset_id", "left")
    return priced.withColumn("unrealized_gain_loss", gain).drop(
        "quantity", "cost", "close"
    )


def holding_weights(positions: DataFrame) -> DataFrame:
    """Derive ``weight_pct`` from ``market_value``; the weight is null if the market value is null.

    An existing ``weight_pct`` column is renamed to ``stored_weight_pct``, and ``weight_gap`` is added
    as the derived weight minus the stored weight.
    """
    renamed = positions.withColumnRenamed("weight_pct", "stored_weight_pct")
    weighted = (
        with_group_aggregates(
            renamed, "portfolio_id", "asset_id", portfolio_value=F.sum("market_value")
        )
        .withColumn(
            "weight_pct", percent_of(F.col("market_value"), F.col("portfolio_value"))
        )
        .drop("portfolio_value")
    )
    if "weight_pct" not in positions.columns:
        return weighted
    return weighted.withColumn(
        "weight_gap", F.col("weight_pct") - F.col("stored_weight_pct")
    )


def look_through_exposure(
    holdings: DataFrame, portfolios: DataFrame, assets: DataFrame, k: int = 10
) -> DataFrame:
    """Return each manager's top ``k`` single-asset exposures, including ties.

    Exposure is allocation times weight, summed over the manager's portfolios, as a percentage of its capital.
    """
    exposures = (
        holdings.join(
            portfolios.select("portfolio_id", "manager_id", "allocation_pct"),
            "portfolio_id",
        )
        .groupBy("manager_id", "asset_id")
        .agg(
            F.sum(F.col("allocation_pct") * F.col("weight_pct")).alias("exposure"),
            F.count("*").alias("portfolio_count"),
        )
        .filter(F.col("exposure") > 0)
    )
    # Spark also applies the rank limit before the shuffle, so each task prunes a large manager's rows.
    rank = F.rank().over(Window.partitionBy("manager_id").orderBy(F.desc("exposure")))
    return (
        exposures.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .join(assets.select("asset_id", "ticker"), "asset_id", "left")
        .select(
            "manager_id",
            "asset_id",
            "ticker",
            (F.col("exposure").cast("double") / 100).alias("exposure_pct"),
            "portfolio_count",
            "rank",
        )
    )

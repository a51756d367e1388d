"""Trades derived from the holdings change log, and the resulting gains and turnover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.functions.market_time import calendar_quarter
from tickfolio.functions.ratios import null_to_zero, safe_divide, total
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.daily_sums import attach_histories
from tickfolio.operators.positions import (
    POSITION_KEY,
    effective_changes,
    position_window,
)
from tickfolio.operators.prices import forward_fill_prices


def priced_trades(
    changes: DataFrame,
    market_prices: DataFrame,
    calendar: TradingCalendar | None = None,
) -> DataFrame:
    """Return each change up to the last trading day, with its ``traded`` quantity and ``price``.

    The price is the latest close on or before the change, falling back to the asset's first close;
    assets with no close are excluded. Also adds the asset's ``last_price``, ``days_to_end`` (days until
    the price history ends) and ``is_last`` (true for a position's final change). Pass a ``calendar``
    to include additional dates.
    """
    calendar = calendar or TradingCalendar.of(market_prices)
    effective_date = F.col("effective_date")
    quantity = F.col("quantity")
    closes = F.col("close")
    trades = effective_changes(
        changes.filter(effective_date <= calendar.last_day())
    ).withColumns(
        {
            "traded": quantity - null_to_zero(F.lag(quantity).over(position_window())),
            "is_last": F.lead(effective_date).over(position_window()).isNull(),
            "days_to_end": F.datediff(calendar.last_day(), effective_date),
        }
    )
    daily_prices = forward_fill_prices(market_prices, calendar).select(
        "asset_id", "date", "close"
    )
    price_index = F.greatest(
        F.size(closes) - calendar.count_from(effective_date + 1), F.lit(1)
    )
    return attach_histories(trades, daily_prices, source=changes).select(
        *trades.columns,
        F.element_at(closes, price_index).alias("price"),
        F.element_at(closes, -1).alias("last_price"),
    )


def realized_gains(trades: DataFrame) -> DataFrame:
    """Compute each position's final ``quantity`` and ``cost_basis``, and its realized and unrealized gain or loss.

    Uses the average cost method: increasing a position updates its unit cost, and reducing it, long or
    short, realizes the difference between price and cost. Each step depends on the previous one, so a
    position's trades (at most one per day) are collected and applied in date order.
    """

    def build_state(quantity: Column, cost: Column, realized: Column) -> Column:
        return F.struct(
            quantity.alias("quantity"), cost.alias("cost"), realized.alias("realized")
        )

    def apply_trade(acc: Column, trade: Column) -> Column:
        is_same_side = acc.quantity * trade.quantity > 0
        signed_min_qty = F.signum(trade.quantity) * F.least(
            F.abs(acc.quantity), F.abs(trade.quantity)
        )
        retained_qty = F.when(is_same_side, signed_min_qty).otherwise(0.0)
        cost = trade.price + null_to_zero(safe_divide(retained_qty, trade.quantity)) * (
            acc.cost - trade.price
        )
        return build_state(
            trade.quantity,
            cost,
            acc.realized + (acc.quantity - retained_qty) * (trade.price - acc.cost),
        )

    cast_trades = trades.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("quantity", "price", "last_price")
        }
    )
    sorted_trades = F.sort_array(
        F.collect_list(F.struct("effective_date", "quantity", "price"))
    )
    final_state = F.col("final")
    return (
        cast_trades.groupBy(*POSITION_KEY, "last_price")
        .agg(
            F.aggregate(
                sorted_trades, build_state(*[F.lit(0.0)] * 3), apply_trade
            ).alias("final")
        )
        .select(
            *POSITION_KEY,
            final_state.quantity.alias("quantity"),
            F.when(final_state.quantity != 0, final_state.cost).alias("cost_basis"),
            final_state.realized.alias("realized_gain_loss"),
            ((F.col("last_price") - final_state.cost) * final_state.quantity).alias(
                "unrealized_gain_loss"
            ),
        )
    )


def portfolio_turnover(trades: DataFrame, valuation: DataFrame) -> DataFrame:
    """Compute ``bought``, ``sold``, ``average_value`` and ``turnover`` per portfolio and quarter.

    Turnover is the lesser of purchases and sales divided by the average value, which excludes net
    inflows and outflows. It is null unless the average value is positive.
    """
    amount = F.col("amount")
    average_value = F.col("average_value")
    trade_amounts = trades.select(
        "portfolio_id",
        F.col("effective_date").alias("date"),
        (F.col("traded") * F.col("price")).alias("amount"),
    )
    return (
        trade_amounts.unionByName(valuation, allowMissingColumns=True)
        .groupBy("portfolio_id", *calendar_quarter())
        .agg(
            total(F.when(amount > 0, amount)).cast("double").alias("bought"),
            total(F.when(amount < 0, -amount)).cast("double").alias("sold"),
            F.avg("portfolio_value").alias("average_value"),
        )
        .withColumn(
            "turnover",
            F.when(average_value > 0, F.least("bought", "sold") / average_value),
        )
    )

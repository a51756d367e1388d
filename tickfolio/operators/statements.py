"""Monthly statements that split a portfolio's change in value into net purchases and market gain.

Prices are forward-filled, and back-filled before an asset's first close. Each day is valued using the
previous day's closing quantities. On a trading day this gives the daily return; on the first of a
month it gives that month's opening value, which is also the previous month's closing value.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.money import digits_as_double, to_micros, product_digits
from tickfolio.functions.ratios import compound_returns, safe_divide, total
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.daily_sums import attach_histories, sum_histories
from tickfolio.operators.positions import is_complete, open_periods
from tickfolio.operators.prices import forward_fill_prices
from tickfolio.operators.skew import union_all
from tickfolio.operators.trades import priced_trades
from tickfolio.workspace import materialize

STATEMENT_METRICS = (
    "opening_value",
    "net_purchases",
    "market_gain",
    "closing_value",
    "time_weighted_return",
)


def statement_months(
    changes: DataFrame,
    market_prices: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Return month start dates from the earliest change to the latest price.

    If given, ``start`` and ``end`` limit the range to the months they fall in and those between.
    """
    min_date = changes.filter(is_complete()).agg(F.min("effective_date")).first()[0]
    max_date = market_prices.agg(F.max("price_date")).first()[0]
    if min_date is None or max_date is None:
        return []
    months = [max(min_date, start or min_date).replace(day=1)]
    while months[-1] <= min(max_date, end or max_date):
        months.append(_next_month(months[-1]))
    return months[:-1]


def portfolio_statements(
    changes: DataFrame, market_prices: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute ``STATEMENT_METRICS`` per portfolio and ``month_start`` for the consecutive ``months``.

    A portfolio's statements start in the month of its first change. Assets without any close are ignored.
    The daily return is the day's gain divided by the previous day's closing gross exposure, or 0 if there
    is no exposure. ``time_weighted_return`` compounds the daily returns over the month.
    """
    month_starts = TradingCalendar(tuple(months))
    month_boundaries = [*months, *map(_next_month, months[-1:])]
    calendar = TradingCalendar(
        tuple(sorted({*TradingCalendar.of(market_prices).days, *month_boundaries}))
    )
    period = (
        calendar.within(month_boundaries[0], month_boundaries[-1])
        if month_boundaries
        else month_starts
    )
    month = F.trunc("date", "month").alias("month_start")

    opening_value = F.sum(F.when(F.dayofmonth("date") == 1, digits_as_double("value")))
    monthly = (
        _overnight_sums(changes, market_prices, calendar, period)
        .groupBy("portfolio_id", month)
        .agg(
            opening_value.alias("value"),
            compound_returns(safe_divide(F.col("gain"), F.col("gross"))).alias(
                "growth"
            ),
        )
    )
    opening_cols = [F.col("month_start"), F.col("value"), F.lit(None), F.col("growth")]
    closing_cols = [
        F.add_months("month_start", -1),
        F.lit(None),
        F.col("value"),
        F.lit(None),
    ]
    balances = monthly.select(
        "portfolio_id",
        F.stack(F.lit(2), *opening_cols, *closing_cols).alias(
            "month_start", "opening_value", "closing_value", "growth"
        ),
    )

    trades = priced_trades(changes, market_prices, calendar).withColumnRenamed(
        "effective_date", "date"
    )
    net_amount = F.sum(F.col("traded") * F.col("price")).cast("double")
    purchases = materialize(
        trades.groupBy("portfolio_id", month).agg(net_amount.alias("net_purchases"))
    )
    spine = purchases.groupBy("portfolio_id").agg(F.min("month_start").alias("since"))
    spine = spine.select(
        "portfolio_id",
        F.explode(month_starts.between(F.col("since"), F.lit(None))).alias(
            "month_start"
        ),
    )

    sums = (
        total(name).alias(name)
        for name in ("opening_value", "net_purchases", "closing_value")
    )
    return (
        union_all([spine.withColumn("is_due", F.lit(True)), balances, purchases])
        .groupBy("portfolio_id", "month_start")
        .agg(
            *sums,
            total("growth").alias("time_weighted_return"),
            F.bool_or("is_due").alias("is_due")
        )
        .filter("is_due")
        .withColumn(
            "market_gain",
            F.col("closing_value") - F.col("opening_value") - F.col("net_purchases"),
        )
        .select("portfolio_id", "month_start", *STATEMENT_METRICS)
    )


def _next_month(first_day: date) -> date:
    return (first_day + timedelta(days=31)).replace(day=1)


def _overnight_sums(
    changes: DataFrame,
    market_prices: DataFrame,
    calendar: TradingCalendar,
    period: TradingCalendar,
) -> DataFrame:
    """Sum net ``value``, ``gross`` exposure and ``gain`` of overnight positions per portfolio and day in ``period``."""
    asset_window = Window.partitionBy("asset_id").orderBy("price_date")
    is_first_close = F.lag("price_date").over(asset_window).isNull()
    valid_from = F.when(is_first_close, F.get(calendar.as_array(), 0)).otherwise(
        F.col("price_date")
    )
    back_filled = market_prices.filter(F.col("close").isNotNull()).withColumn(
        "price_date", valid_from
    )
    prior_close = F.coalesce(
        F.lag("close").over(Window.partitionBy("asset_id").orderBy("date")), "close"
    )
    daily_prices = (
        forward_fill_prices(back_filled, calendar)
        .select(
            "asset_id",
            "date",
            to_micros(F.col("close")).alias("close"),
            to_micros(prior_close).alias("previous"),
        )
        .filter(F.col("date").between(F.get(period.as_array(), 0), period.last_day()))
    )

    holding_periods = open_periods(changes).withColumn(
        "quantity", to_micros(F.col("quantity"))
    )
    next_day_bounds = (F.col("valid_from") + 1, F.col("valid_to") + 1)
    position_histories = attach_histories(
        holding_periods, daily_prices, source=changes
    ).withColumns(
        {
            name: period.part_of(F.col(name), *next_day_bounds)
            for name in ("date", "close", "previous")
        }
    )
    quantity = F.col("quantity").cast("double")
    terms = {
        **product_digits("value", F.col("quantity"), F.col("previous")),
        "gross": F.abs(quantity * F.col("previous")),
        "gain": quantity * (F.col("close") - F.col("previous")),
    }
    return sum_histories(position_histories, terms, source=changes)

"""Daily portfolio valuations and drawdowns.

Quantities and closes use their stored scale of six decimal places, and their products are summed
exactly. Closes are forward-filled without limit and never backfilled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.money import (
    EXACT_VALUE_TYPE,
    digits_as_decimal,
    digits_as_double,
    to_micros,
    product_digits,
)
from tickfolio.functions.ratios import drawdown_from_peak, null_to_zero
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.daily_sums import attach_histories, sum_by_day, sum_histories
from tickfolio.operators.positions import open_periods
from tickfolio.operators.prices import forward_fill_prices


def _quantities(holdings: DataFrame) -> DataFrame:
    valid_holdings = holdings.filter(F.col("quantity").isNotNull())
    return valid_holdings.select(
        "portfolio_id", "asset_id", to_micros(F.col("quantity")).alias("quantity")
    )


def _daily_closes(
    market_prices: DataFrame, calendar: TradingCalendar, *extra_columns: str
) -> DataFrame:
    filled = forward_fill_prices(market_prices, calendar)
    return filled.select(
        "asset_id", "date", to_micros(F.col("close")).alias("close"), *extra_columns
    )


def _value_terms(name: str, close: Column) -> dict[str, Column]:
    return product_digits(name, F.col("quantity"), close)


def portfolio_valuation(
    holdings: DataFrame,
    market_prices: DataFrame,
    calendar: TradingCalendar | None = None,
    exact: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Compute ``portfolio_value`` per portfolio and ``date``, holding quantities constant.

    A portfolio's rows start on the first day that any of its holdings has a price. The calendar
    defaults to all trading days; pass a subset to value only those days. ``exact`` returns the value
    as a decimal instead of a double, and ``in_order`` sorts by portfolio and date.
    """
    calendar = calendar or TradingCalendar.of(market_prices)
    daily_closes = _daily_closes(
        market_prices.filter(F.col("price_date") <= calendar.last_day()), calendar
    )
    build_terms = partial(_value_terms, "value")
    daily_sums = sum_by_day(
        _quantities(holdings),
        daily_closes,
        build_terms,
        filled=calendar,
        in_order=in_order,
    )
    value = (
        digits_as_decimal("value").cast(EXACT_VALUE_TYPE)
        if exact
        else digits_as_double("value")
    )
    return daily_sums.select("portfolio_id", "date", value.alias("portfolio_value"))


def valuation_without_fill(holdings: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Split each daily value into the amounts from same-day prices and from forward-filled prices.

    Also counts the holdings with a forward-filled price and those with no price yet.
    """
    quantities = _quantities(holdings)

    def build_terms(close: Column, is_filled: Column) -> dict[str, Column]:
        return {
            **_value_terms("fresh", F.when(~is_filled, close)),
            **_value_terms("stale", F.when(is_filled, close)),
            "stale_holdings": is_filled.cast("int"),
            "priced_holdings": is_filled.isNotNull().cast("int"),
        }

    calendar = TradingCalendar.of(market_prices)
    daily_closes = _daily_closes(market_prices, calendar, "is_filled")
    holding_counts = quantities.groupBy("portfolio_id").agg(
        F.count("*").alias("holdings")
    )
    return (
        sum_by_day(quantities, daily_closes, build_terms, filled=calendar)
        .join(holding_counts, "portfolio_id")
        .select(
            "portfolio_id",
            "date",
            null_to_zero(digits_as_double("fresh")).alias("portfolio_value"),
            null_to_zero(digits_as_double("stale")).alias("stale_value"),
            "stale_holdings",
            (F.col("holdings") - F.col("priced_holdings")).alias("unpriced_holdings"),
        )
    )


def valuation_with_changing_holdings(
    changes: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Compute daily values and the number of priced ``positions`` from point-in-time quantities."""
    calendar = TradingCalendar.of(market_prices)
    periods = open_periods(changes).withColumn("quantity", to_micros(F.col("quantity")))
    histories = attach_histories(
        periods, _daily_closes(market_prices, calendar), source=changes
    )
    sliced_histories = histories.withColumns(
        {
            name: calendar.part_of(F.col(name), F.col("valid_from"), F.col("valid_to"))
            for name in ("date", "close")
        }
    )
    terms = {**_value_terms("value", F.col("close")), "positions": F.lit(1)}
    return sum_histories(sliced_histories, terms, source=changes).select(
        "portfolio_id",
        "date",
        digits_as_double("value").alias("portfolio_value"),
        "positions",
    )


def changed_values(published: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two exact valuations and return the new or changed rows with ``old_value`` and ``new_value``."""
    previous = published.withColumnRenamed("portfolio_value", "old_value")
    joined = current.withColumnRenamed("portfolio_value", "new_value").join(
        previous, ["portfolio_id", "date"], "left"
    )
    return joined.filter(~F.col("new_value").eqNullSafe(F.col("old_value"))).select(
        *previous.columns, "new_value"
    )


def daily_drawdown(valuation: DataFrame) -> DataFrame:
    """Add ``running_peak`` and ``drawdown_pct``, a fraction that is null unless the peak is positive."""
    running_window = (
        Window.partitionBy("portfolio_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_peak = valuation.withColumn(
        "running_peak", F.max("portfolio_value").over(running_window)
    )
    return with_peak.withColumn(
        "drawdown_pct",
        drawdown_from_peak(F.col("portfolio_value"), F.col("running_peak")),
    )


def drawdown_episodes(valuation: DataFrame) -> DataFrame:
    """Return each period of consecutive days below a prior peak, with its trough, depth and recovery date.

    Pass exact values, because an episode ends as soon as the value equals the peak.
    """
    value = F.col("portfolio_value")
    portfolio_window = Window.partitionBy("portfolio_id").orderBy("date")
    running_window = portfolio_window.rowsBetween(Window.unboundedPreceding, 0)
    with_peak = valuation.withColumns(
        {
            "peak_value": F.max(value).over(running_window),
            "next_date": F.lead("date").over(portfolio_window),
        }
    ).withColumn(
        "peak_date",
        F.max(F.when(value == F.col("peak_value"), F.col("date"))).over(running_window),
    )
    episodes = (
        with_peak.filter(value < F.col("peak_value"))
        .groupBy("portfolio_id", "peak_date")
        .agg(
            F.first("peak_value").alias("peak_value"),
            F.min(F.struct(value, "date")).alias("trough"),
            F.max_by("next_date", "date").alias("recovery_date"),
        )
    )
    return episodes.select(
        "portfolio_id",
        "peak_date",
        F.col("peak_value").cast("double").alias("peak_value"),
        F.col("trough.date").alias("trough_date"),
        drawdown_from_peak(F.col("trough.portfolio_value"), F.col("peak_value")).alias(
            "depth_pct"
        ),
        "recovery_date",
    )

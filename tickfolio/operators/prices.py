"""Lookups and aggregations over the market prices table.

The table has one row per asset and date, so per-asset windows are bounded by the number of dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.ratios import safe_divide, simple_return, total
from tickfolio.functions.text import parse_number
from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.skew import latest_per_key


def _drop_null_closes(market_prices: DataFrame) -> DataFrame:
    return market_prices.filter(F.col("close").isNotNull())


def closes(market_prices: DataFrame) -> DataFrame:
    """Select ``asset_id``, ``date`` and ``close`` from rows with a non-null close."""
    return _drop_null_closes(market_prices).select(
        "asset_id", F.col("price_date").alias("date"), "close"
    )


def latest_prices(market_prices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each asset's latest ``price_date`` and ``close``, regardless of age.

    With ``as_of``, later rows are ignored and ``days_stale`` gives the age of the price.
    """
    valid_prices = _drop_null_closes(market_prices).select(
        "asset_id", "price_date", "close"
    )
    if as_of is None:
        return latest_per_key(valid_prices, ["asset_id"], ["price_date"])
    latest = latest_prices(valid_prices.filter(F.col("price_date") <= as_of))
    return latest.withColumn("days_stale", F.datediff(F.lit(as_of), "price_date"))


def _with_next_close(market_prices: DataFrame) -> DataFrame:
    asset_window = Window.partitionBy("asset_id").orderBy("price_date")
    return _drop_null_closes(market_prices).select(
        "asset_id",
        "price_date",
        "close",
        F.lead("price_date").over(asset_window).alias("next_date"),
        F.lead("close").over(asset_window).alias("next_close"),
    )


def forward_fill_prices(
    market_prices: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Forward-fill each asset's close over the dates in ``calendar``, starting from its first close.

    ``price_date`` is the original date of the close, and ``is_filled`` marks forward-filled rows.
    """
    fill_dates = calendar.between(F.col("price_date"), F.col("next_date"))
    return (
        _with_next_close(market_prices)
        .select("asset_id", F.explode(fill_dates).alias("date"), "close", "price_date")
        .withColumn("is_filled", F.col("price_date") < F.col("date"))
    )


def month_end_prices(
    market_prices: DataFrame, month_ends: TradingCalendar
) -> DataFrame:
    """Return ``asset_id``, ``date`` and the last known ``close`` for each date in ``month_ends``.

    Only a month's last close can be forward-filled to a month end, so the others are never shuffled.
    """
    prices_with_month = _drop_null_closes(market_prices).select(
        "asset_id", F.trunc("price_date", "month").alias("month"), "price_date", "close"
    )
    latest_per_month = latest_per_key(
        prices_with_month, ["asset_id", "month"], ["price_date"]
    )
    return forward_fill_prices(latest_per_month, month_ends).select(
        "asset_id", "date", "close"
    )


def price_gaps(market_prices: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find runs of consecutive trading days with no close, after each asset's first close."""
    missing_dates = calendar.between(F.date_add("price_date", 1), F.col("next_date"))
    return (
        _with_next_close(market_prices)
        .withColumn("missed", missing_dates)
        .filter(F.size("missed") > 0)
        .select(
            "asset_id",
            F.array_min("missed").alias("gap_start"),
            F.array_max("missed").alias("gap_end"),
            F.size("missed").cast("bigint").alias("missing_days"),
            F.col("close").alias("close_before"),
            F.col("next_close").alias("close_after"),
        )
    )


def monthly_bars(market_prices: DataFrame) -> DataFrame:
    """Aggregate prices into one OHLCV bar per asset and calendar month, with the return since the previous bar."""
    bars = (
        _drop_null_closes(market_prices)
        .groupBy("asset_id", F.trunc("price_date", "month").alias("month_start"))
        .agg(
            F.min_by(
                "open", F.when(F.col("open").isNotNull(), F.col("price_date"))
            ).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "price_date").alias("close"),
            total("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )
    previous_close = F.lag("close").over(
        Window.partitionBy("asset_id").orderBy("month_start")
    )
    return bars.withColumn(
        "monthly_return", simple_return(F.col("close"), previous_close)
    )


def fill_missing_splits(bars: DataFrame) -> DataFrame:
    """Parse ``split_ratio``, defaulting missing, malformed or non-positive values to 1.0 (no split)."""
    parsed = bars.withColumn(
        "split_ratio", parse_number(F.col("split_ratio").cast("string"))
    )
    return parsed.withColumn(
        "split_ratio",
        F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(1.0),
    )


def split_adjusted_prices(bars: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Adjust each ticker's closes and volumes for splits, relative to its latest bar.

    Bars are deduplicated per ticker and date, keeping the latest by ``arrival_cols``. A bar's prices
    already reflect its own ``split_ratio``, so only splits on later dates adjust it.
    """
    parsed_bars = fill_missing_splits(bars).select(
        "ticker", "date", "close", "volume", "split_ratio", *arrival_cols
    )
    later_days_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_per_key(parsed_bars, ["ticker", "date"], arrival_cols)
        .withColumn(
            "factor",
            F.coalesce(F.product("split_ratio").over(later_days_window), F.lit(1.0)),
        )
        .select(
            "ticker",
            "date",
            "close",
            "split_ratio",
            safe_divide(F.col("close"), F.col("factor")).alias("adjusted_close"),
            (F.col("volume") * F.col("factor")).alias("adjusted_volume"),
        )
    )

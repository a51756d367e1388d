"""Price feed audits: data quality, corrections, coverage and timeliness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickfolio.functions.market_time import (
    MARKET_OFFSET,
    UTC_OFFSET,
    local_date,
    format_local_time,
    next_load_time,
)
from tickfolio.functions.ratios import total
from tickfolio.operators.cleaning import (
    MISSING_CLOSE,
    is_cleaned,
    is_unreadable,
    is_valid,
    screen_bars,
)
from tickfolio.operators.ordering import apply_trailing_window
from tickfolio.operators.returns import price_outliers
from tickfolio.operators.skew import HotKeys, latest_per_key, union_all
from tickfolio.operators.tickers import has_ticker, resolve_asset_ids, with_is_mapped
from tickfolio.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def _weighted_count_if(condition: Column) -> Column:
    """Sum the ``count`` column over pre-aggregated rows that match the condition."""
    return total(F.when(condition, F.col("count")))


def quality_counts(
    raw_bars: DataFrame, assets: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Count the bars extracted and those each quality check drops or flags, as ``metric``/``value`` rows."""
    screened = materialize(
        screen_bars(raw_bars).select("ticker", "date", "close", "reason", *arrival_cols)
    )
    check_counts = with_is_mapped(
        screened.groupBy("ticker", "reason").count(), assets
    ).agg(
        total("count").alias("extracted"),
        _weighted_count_if(F.col("reason") == MISSING_CLOSE).alias("missing_close"),
        _weighted_count_if(is_unreadable()).alias("unreadable"),
        _weighted_count_if(is_cleaned() & ~is_valid()).alias("invalid_bars"),
        _weighted_count_if(is_valid() & ~F.col("is_mapped")).alias("unmapped_bars"),
    )
    scored = price_outliers(screened.filter(is_valid()), tie_break=arrival_cols)
    outlier_counts = scored.agg(F.count_if("is_outlier").alias("outliers"))
    return union_all(
        counts.unpivot([], None, "metric", "value")
        for counts in (check_counts, outlier_counts)
    )


def feed_quality(raw_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Count delivered, rejected, unmapped and late rows per ``feed`` and market date of ``received_at``."""
    arrival_date = local_date(F.col("received_at"))
    ticker_counts = (
        screen_bars(raw_bars)
        .groupBy(
            "feed",
            arrival_date.alias("arrival_date"),
            "ticker",
            is_valid().alias("is_valid"),
            (F.col("date") < arrival_date).alias("is_late"),
        )
        .count()
    )
    valid = F.col("is_valid")
    return (
        with_is_mapped(ticker_counts, assets)
        .groupBy("feed", "arrival_date")
        .agg(
            total("count").alias("delivered"),
            _weighted_count_if(~valid).alias("rejected"),
            _weighted_count_if(valid & ~F.col("is_mapped")).alias("unmapped"),
            _weighted_count_if(valid & F.col("is_late")).alias("late"),
        )
    )


def price_corrections(
    bars: DataFrame, assets: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Return the loadable bars whose close differs from the previous version for the same asset and date.

    Versions are ordered with the stored row first, if there is one, followed by the bars in ``line_id`` order.
    """

    def add_previous_close(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("earlier_close", F.lag("new_close").over(window))

    versions = bars.select(
        "line_id",
        "feed",
        "ticker",
        F.col("date").alias("price_date"),
        F.col("close").alias("new_close"),
    )
    changed = apply_trailing_window(
        versions, ["ticker", "price_date"], [], ["line_id"], 1, add_previous_close
    ).filter(~F.col("new_close").eqNullSafe(F.col("earlier_close")))
    resolved = resolve_asset_ids(materialize(changed), assets, spread_by="line_id")
    stored = market_prices.select(
        "asset_id", "price_date", "close", F.lit(True).alias("is_stored")
    )
    return (
        HotKeys.find(resolved, "asset_id")
        .join(resolved, stored, "line_id", "left", also_on=["price_date"])
        .filter(F.col("earlier_close").isNotNull() | F.col("is_stored"))
        .withColumn("old_close", F.coalesce("earlier_close", "close"))
        .filter(~F.col("new_close").eqNullSafe(F.col("old_close")))
        .select("line_id", "asset_id", "price_date", "feed", "old_close", "new_close")
    )


def final_closes(bars: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Return the most recently received close per ticker and date, ignoring bars without a ticker."""
    bars_with_ticker = bars.filter(has_ticker()).select(
        "ticker", "date", "close", *arrival_cols
    )
    return latest_per_key(bars_with_ticker, ["ticker", "date"], arrival_cols).drop(
        *arrival_cols
    )


def reconcile_closes(feed_closes: DataFrame, provider_closes: DataFrame) -> DataFrame:
    """Count, per ticker, the dates where two ``final_closes`` results match, differ or exist on only one side."""
    feed_close = F.col("feed_close")
    provider_close = F.col("provider_close")
    return (
        feed_closes.withColumnRenamed("close", "feed_close")
        .join(
            provider_closes.withColumnRenamed("close", "provider_close"),
            ["ticker", "date"],
            "full",
        )
        .groupBy("ticker")
        .agg(
            F.count_if(provider_close.isNull()).alias("feed_only"),
            F.count_if(feed_close.isNull()).alias("provider_only"),
            F.count_if(feed_close == provider_close).alias("agreeing"),
            F.count_if(feed_close != provider_close).alias("differing"),
            F.max(F.abs(feed_close - provider_close))
            .cast(feed_closes.schema["close"].dataType)
            .alias("max_difference"),
        )
    )


def feed_coverage(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers, distinct bars and cumulative distinct tickers per feed and month.

    The cumulative count merges the monthly HyperLogLog sketches, so the bars are scanned only once.
    """
    monthly_sketches = (
        bars.filter(has_ticker())
        .groupBy("feed", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bar_rows"),
            F.hll_sketch_agg("ticker", SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), SKETCH_BITS).alias("bars"),
        )
    )
    cumulative_window = Window.partitionBy("feed").orderBy("month_start")
    return monthly_sketches.select(
        "feed",
        "month_start",
        "bar_rows",
        F.hll_sketch_estimate("tickers").alias("distinct_tickers"),
        F.hll_sketch_estimate("bars").alias("distinct_bars"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers").over(cumulative_window)).alias(
            "tickers_to_date"
        ),
    )


def convert_market_time(
    df: DataFrame, column: str = "received_at", offset: timedelta = MARKET_OFFSET
) -> DataFrame:
    """Add ``local_time``, ``local_date`` and ``next_run_utc`` (the next scheduled load) for a timestamp column."""
    timestamp = F.col(column)
    time_cols = {
        "local_time": format_local_time(timestamp, offset),
        "local_date": local_date(timestamp, offset),
        "next_run_utc": next_load_time(timestamp, offset),
    }
    return df.withColumns(time_cols).withColumn(
        "next_run_utc", format_local_time(F.col("next_run_utc"), UTC_OFFSET)
    )

"""Map the tickers of cleaned bars to assets. Tickers in the assets table are matched as is."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.operators.skew import latest_per_key, salted_join
from tickfolio.schemas import NUMBER_FIELDS


def has_ticker() -> Column:
    """Return whether the cleaned ticker is neither null nor empty."""
    return F.col("ticker") != ""


def resolve_asset_ids(
    bars: DataFrame, assets: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add ``asset_id`` by joining on ticker, dropping bars with no matching asset.

    If a ticker may have far more rows than there are dates, pass a ``spread_by`` column to salt the join.
    """
    lookup = assets.select("ticker", "asset_id")
    return (
        bars.join(lookup, "ticker")
        if spread_by is None
        else salted_join(bars, lookup, "ticker", spread_by)
    )


def with_is_mapped(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``is_mapped``, true if the ticker matches an asset. Intended for input already aggregated by ticker."""
    asset_tickers = assets.select("ticker", F.lit(True).alias("is_mapped")).distinct()
    return df.join(asset_tickers, "ticker", "left").fillna({"is_mapped": False})


def unmapped_tickers(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the tickers that ``resolve_asset_ids`` drops, with their bar count and date range."""
    ticker_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("skipped_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return ticker_stats.join(assets.select("ticker"), "ticker", "left_anti")


def to_price_rows(
    bars: DataFrame, assets: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Convert valid bars to price table rows, keeping the latest arrival per asset and date.

    The output retains that bar's ``arrival_cols``. Bars are deduplicated before the asset lookup, so
    even a frequently updated ticker contributes only one row per date to the join.
    """
    latest = latest_per_key(
        bars.select("ticker", "date", *NUMBER_FIELDS, *arrival_cols),
        ["ticker", "date"],
        arrival_cols,
    )
    return resolve_asset_ids(latest, assets).select(
        "asset_id", F.col("date").alias("price_date"), *NUMBER_FIELDS, *arrival_cols
    )

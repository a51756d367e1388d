"""Sector reports: exposure, and dividend income versus unrealized gains.

Inputs must have a ``sector`` column, which ``attach_asset_attributes`` adds.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.functions.ratios import null_to_zero, safe_divide, total
from tickfolio.operators.allocation import value_shares
from tickfolio.operators.calendar import TradingCalendar

UNCLASSIFIED = "Unclassified"
TRAILING_DAYS = 365


def fill_unclassified_sector(df: DataFrame) -> DataFrame:
    """Fill null sectors with ``UNCLASSIFIED`` so that they are included in reports and totals."""
    return df.withColumn("sector", F.coalesce("sector", F.lit(UNCLASSIFIED)))


def sector_exposure(positions: DataFrame) -> DataFrame:
    """Compute ``sector_pct``, each sector's percentage of its portfolio's ``market_value``."""
    valid_positions = fill_unclassified_sector(positions).filter(
        F.col("portfolio_id").isNotNull()
    )
    return value_shares(valid_positions, ["portfolio_id"], "sector", "sector_pct").drop(
        "market_value"
    )


def dividend_as_of(dividends: DataFrame, as_of: date | str | None = None) -> date:
    """Resolve ``as_of`` to a date, falling back to the latest payment date and then to today."""
    if as_of is not None:
        return date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return dividends.agg(
        F.coalesce(F.max(F.to_date("payment_date")), F.current_date())
    ).first()[0]


def trailing_dividends(dividends: DataFrame, as_of: date) -> DataFrame:
    """Return the dividends paid in the 365 days ending on ``as_of``."""
    payment_date = F.to_date("payment_date")
    return dividends.filter(
        (payment_date > F.date_sub(F.lit(as_of), TRAILING_DAYS))
        & (payment_date <= as_of)
    )


def _sum_by_sector(
    df: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return (
        df.filter(F.col("sector").isNotNull())
        .groupBy(*group_cols, "sector")
        .agg(total(value_col).alias(output_col))
    )


def sector_dividends(dividends: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the given payments per sector as ``annual_dividends``, excluding null sectors."""
    return _sum_by_sector(dividends, "dividend_amount", "annual_dividends", group_cols)


def sector_gains(gains: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_unrealized_gain_loss`` per sector across all portfolios, excluding null sectors."""
    return _sum_by_sector(
        gains, "unrealized_gain_loss", "total_unrealized_gain_loss", group_cols
    )


def _join_dividends_and_gains(
    income: DataFrame, gains: DataFrame, join_keys: list[str]
) -> DataFrame:
    annual_dividends = null_to_zero("annual_dividends")
    total_gain = null_to_zero("total_unrealized_gain_loss")
    return (
        income.join(gains, join_keys, "full")
        .select(
            *join_keys,
            annual_dividends.cast("double").alias("annual_dividends"),
            total_gain.cast("double").alias("total_unrealized_gain_loss"),
            safe_divide(annual_dividends, total_gain).alias("dividend_to_gain_ratio"),
        )
        .orderBy(*join_keys)
    )


def sector_dividends_vs_gains(
    dividends: DataFrame, gains: DataFrame, as_of: date | str | None = None
) -> DataFrame:
    """Compare each sector's trailing-year dividends with its unrealized gains, sorted by sector.

    Missing dividends or gains default to 0. The ratio is null for zero gains and negative for a loss.
    """
    recent_dividends = trailing_dividends(dividends, dividend_as_of(dividends, as_of))
    return _join_dividends_and_gains(
        sector_dividends(recent_dividends), sector_gains(gains), ["sector"]
    )


def sector_report_history(
    dividends: DataFrame, dated_gains: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Compute ``sector_dividends_vs_gains`` as of each date in ``calendar``.

    In ``dated_gains``, ``date`` is non-null where the asset has a price. Sectors with holdings are
    reported on every date, including dates before their first price.
    """
    daily_income = dividends.groupBy("sector", "payment_date").agg(
        total("dividend_amount").alias("dividend_amount")
    )
    as_of_dates = calendar.between(
        F.col("payment_date"), F.date_add("payment_date", TRAILING_DAYS)
    )
    income = sector_dividends(
        daily_income.withColumn("as_of", F.explode(as_of_dates)), ["as_of"]
    )

    gain_entry = F.when(
        F.col("date").isNotNull(), F.struct("date", "total_unrealized_gain_loss")
    )
    gains = (
        sector_gains(dated_gains, ["date"])
        .groupBy("sector")
        .agg(F.map_from_entries(F.collect_list(gain_entry)).alias("gain_on"))
        .withColumn("as_of", F.explode(calendar.as_array()))
        .withColumn("total_unrealized_gain_loss", F.try_element_at("gain_on", "as_of"))
    )
    return _join_dividends_and_gains(income, gains, ["as_of", "sector"])

"""Alerts for anomalous price moves, each raised once when its bar first arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickfolio.operators.cleaning import valid_bars
from tickfolio.operators.returns import DEFAULT_RULE, OutlierRule, rolling_return_stats
from tickfolio.operators.tickers import has_ticker
from tickfolio.schemas import DATE_TYPE, ID_TYPE, STRING_TYPE, columns
from tickfolio.sources.table import ParquetTable
from tickfolio.streaming.landing import LandingFolder
from tickfolio.workspace import materialize

RECENT_BARS_SCHEMA = columns(
    line_id=ID_TYPE, ticker=STRING_TYPE, date=DATE_TYPE, close=DoubleType()
)
ALERTS_SCHEMA = columns(
    line_id=ID_TYPE,
    ticker=STRING_TYPE,
    date=DATE_TYPE,
    daily_return=DoubleType(),
    z_score=DoubleType(),
)


def append_new_bars(recent_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Union the recent bars with incoming bars that advance their ticker's latest date, flagged ``is_new``.

    Late, duplicate and corrected bars are ignored. Only the first bar for a ticker and date can qualify,
    so an aggregation deduplicates them first, which bounds each window partition by the number of dates.
    """
    deduplicated_df = (
        valid_bars(raw_df)
        .filter(has_ticker())
        .groupBy("ticker", "date")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("close", "line_id").alias("close"),
        )
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("is_new", "line_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated_df.withColumn("is_new", F.lit(True))
        .unionByName(recent_df.withColumn("is_new", F.lit(False)))
        .withColumn("reached", F.max("date").over(preceding_window))
        .filter(
            F.col("reached").isNull()
            | (F.col("date") > F.col("reached"))
            | ~F.col("is_new")
        )
        .drop("reached")
    )


def raise_price_alerts(
    landing: LandingFolder, output: str, rule: OutlierRule = DEFAULT_RULE
) -> DataFrame:
    """Append an alert for each new bar that the rule flags, and return all alerts so far.

    Feed rows must arrive in ``line_id`` order. Each ticker's latest bars are kept in a state table between batches.
    """
    spark = landing.spark
    recent_bars_table = ParquetTable(spark, f"{output}/recent_bars", RECENT_BARS_SCHEMA)
    alerts_table = ParquetTable(spark, f"{output}/alerts", ALERTS_SCHEMA)
    is_recent = (
        F.lead("date", rule.window)
        .over(Window.partitionBy("ticker").orderBy("date"))
        .isNull()
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # The state is committed last, so a replayed batch is scored against the same history as the first attempt.
        if recent_bars_table.has_write(tag):
            return
        stats_df = rolling_return_stats(
            append_new_bars(recent_bars_table.read(), batch_df), rule=rule
        )
        scored_df = materialize(
            stats_df.withColumn("is_recent", is_recent).filter(
                F.col("is_recent") | F.col("is_outlier")
            )
        )
        if not alerts_table.has_write(tag):
            alerts_table.append(
                scored_df.filter(F.col("is_new") & F.col("is_outlier")), tag
            )
        recent_bars_table.replace(scored_df.filter("is_recent"), tag)

    landing.process_available(output, process_batch)
    return alerts_table.read()

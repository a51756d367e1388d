"""Price source monitoring: feed quality metrics and provider fetch incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.market_time import duration_to_micros
from tickfolio.functions.text import normalize_ticker
from tickfolio.operators.feeds import feed_quality
from tickfolio.operators.tickers import has_ticker
from tickfolio.schemas import (
    COUNT_TYPE,
    DATE_TYPE,
    ID_TYPE,
    TIMESTAMP_TYPE,
    PRICE_PAYLOADS,
    STRING_TYPE,
    columns,
)
from tickfolio.sources.group_log import BATCHES_PER_COMPACTION, VersionedGroupTable
from tickfolio.sources.payloads import HTTP_TOO_MANY_REQUESTS, is_failed
from tickfolio.sources.store import Store
from tickfolio.sources.table import ParquetTable
from tickfolio.streaming.landing import LandingFolder
from tickfolio.workspace import materialize

_FEED_COUNT_COLUMNS = ("delivered", "rejected", "unmapped", "late")
FEED_QUALITY_SCHEMA = columns(
    feed=STRING_TYPE,
    arrival_date=DATE_TYPE,
    **dict.fromkeys(_FEED_COUNT_COLUMNS, COUNT_TYPE),
)

FAILURES_SCHEMA = columns(
    response_id=ID_TYPE,
    ticker=STRING_TYPE,
    http_status=PRICE_PAYLOADS.schema["http_status"].dataType,
    fetched_at=TIMESTAMP_TYPE,
)
INCIDENTS_SCHEMA = columns(
    ticker=STRING_TYPE,
    first_failed_at=TIMESTAMP_TYPE,
    last_failed_at=TIMESTAMP_TYPE,
    failures=COUNT_TYPE,
    rate_limited=COUNT_TYPE,
)

# A longer gap between consecutive failures starts a new incident.
MAX_INCIDENT_GAP = timedelta(minutes=10)


def maintain_feed_quality(
    landing: LandingFolder, store: Store, output: str
) -> DataFrame:
    """Incrementally update and return the table of quality counts per feed and arrival date.

    Each batch is applied exactly once. There is no watermark, so late-arriving rows are always counted.
    """
    quality_table = ParquetTable(
        landing.spark, f"{output}/feed_quality", FEED_QUALITY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not quality_table.has_write(tag):
            grouped_counts = (
                feed_quality(batch_df, store["assets"])
                .unionByName(quality_table.read())
                .groupBy("feed", "arrival_date")
            )
            quality_table.replace(
                grouped_counts.agg(
                    *(F.sum(name).alias(name) for name in _FEED_COUNT_COLUMNS)
                ),
                tag,
            )

    landing.process_available(output, process_batch)
    return quality_table.read()


def merge_incidents(
    incidents: DataFrame, max_gap: timedelta = MAX_INCIDENT_GAP
) -> DataFrame:
    """Merge each ticker's incidents, including single failures, that are at most ``max_gap`` apart.

    Incidents that start in the same time slot of length ``max_gap`` always merge. Pre-aggregating
    by slot limits skew: a retry storm on one ticker is reduced to a few rows before the window step.
    """
    max_gap_micros = duration_to_micros(max_gap)
    start_micros = F.unix_micros("first_failed_at")
    agg_exprs = [
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").alias("failures"),
        F.sum("rate_limited").alias("rate_limited"),
    ]
    ticker_window = Window.partitionBy("ticker").orderBy("slot")
    previous_failed_at = F.max("last_failed_at").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.groupBy(
            "ticker",
            (start_micros - F.pmod(start_micros, F.lit(max_gap_micros))).alias("slot"),
        )
        .agg(*agg_exprs)
        .withColumn(
            "starts_incident",
            start_micros - F.unix_micros(previous_failed_at) > max_gap_micros,
        )
        .withColumn("incident", F.count_if("starts_incident").over(ticker_window))
        .groupBy("ticker", "incident")
        .agg(*agg_exprs)
        .drop("incident")
    )


def maintain_fetch_incidents(landing: LandingFolder, output: str) -> DataFrame:
    """Incrementally update and return the incidents table from a stream of provider responses.

    Responses may be duplicated or out of order, and a late response can merge two incidents. Failed
    response IDs are stored for deduplication, and each batch rewrites incidents only for its own tickers.
    """
    processed_ids_table = ParquetTable(
        landing.spark, f"{output}/counted_responses", columns(response_id=ID_TYPE)
    )
    incidents_table = VersionedGroupTable(
        landing.spark, f"{output}/incidents", INCIDENTS_SCHEMA, ["ticker"]
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Response IDs are written last, so a retried batch finds the same new failures as the first attempt.
        if processed_ids_table.has_write(tag):
            return
        failures_df = (
            batch_df.filter(is_failed())
            .withColumn("ticker", normalize_ticker(F.col("ticker")))
            .filter(has_ticker())
        )
        new_failures_df = materialize(
            failures_df.select(*FAILURES_SCHEMA.names)
            .distinct()
            .join(processed_ids_table.read(), "response_id", "left_anti")
        )
        if not incidents_table.has_write(tag):
            is_rate_limited = (
                F.col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).cast("int")
            )
            new_incidents_df = new_failures_df.select(
                "ticker", "fetched_at", "fetched_at", F.lit(1), is_rate_limited
            ).toDF(*INCIDENTS_SCHEMA.names)
            incidents_table.replace_groups(
                merge_incidents(
                    new_incidents_df.unionByName(incidents_table.read(new_failures_df))
                ),
                tag,
            )
        processed_ids_table.append(new_failures_df, tag)
        if processed_ids_table.partial_writes() >= BATCHES_PER_COMPACTION:
            processed_ids_table.compact()

    landing.process_available(output, process_batch)
    return incidents_table.read()

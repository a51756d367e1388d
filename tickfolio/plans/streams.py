"""Backfill the streaming jobs by replaying archived rows in several deliveries, resuming the job for each.

Each plan accepts the batching options ``deliveries`` and ``files_per_batch`` through ``pace``; neither affects results.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickfolio.sources.store import Store
from tickfolio.streaming import alerts, monitoring, positions, prices, requests
from tickfolio.streaming.landing import FILES_PER_BATCH, backfill
from tickfolio.workspace import new_work_path


def _run_backfill(
    archived_df: DataFrame,
    arrival_order_col: str,
    job: Callable[..., DataFrame],
    deliveries: int = 2,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    output_path = new_work_path(archived_df.sparkSession, "stream")
    return backfill(
        archived_df,
        arrival_order_col,
        partial(job, output=output_path),
        deliveries,
        files_per_batch,
    )


def stream_latest_prices(spark: SparkSession, data_dir: str, **pace: int) -> DataFrame:
    """Maintain each asset's latest price as feed rows arrive."""
    store = Store(spark, data_dir)
    return _run_backfill(
        store.feed_rows(),
        "line_id",
        partial(prices.maintain_latest_prices, store=store),
        **pace
    )


def stream_portfolio_marks(
    spark: SparkSession, data_dir: str, **pace: int
) -> DataFrame:
    """Maintain each portfolio's market value and unrealized gain as feed rows arrive."""
    store = Store(spark, data_dir)
    return _run_backfill(
        store.feed_rows(),
        "line_id",
        partial(prices.maintain_portfolio_marks, store=store),
        **pace
    )


def stream_price_outliers(spark: SparkSession, data_dir: str, **pace: int) -> DataFrame:
    """Emit alerts for anomalous price moves when their bars first arrive."""
    return _run_backfill(
        Store(spark, data_dir).feed_rows(), "line_id", alerts.raise_price_alerts, **pace
    )


def stream_feed_quality(spark: SparkSession, data_dir: str, **pace: int) -> DataFrame:
    """Count delivered, rejected, unmapped and late rows per feed and arrival date."""
    store = Store(spark, data_dir)
    job = partial(monitoring.maintain_feed_quality, store=store)
    return _run_backfill(store.feed_rows("feed", "received_at"), "line_id", job, **pace)


def stream_position_history(
    spark: SparkSession, data_dir: str, **pace: int
) -> DataFrame:
    """Maintain effective-dated position history from a stream with late, duplicate and corrected changes."""
    changes_df = Store(spark, data_dir)["holding_changes"]
    return _run_backfill(
        changes_df, "change_id", positions.maintain_position_history, **pace
    )


def stream_fetch_incidents(
    spark: SparkSession, data_dir: str, **pace: int
) -> DataFrame:
    """Group failed provider responses into incidents per ticker."""
    responses_df = Store(spark, data_dir)["price_payloads"].select(
        *monitoring.FAILURES_SCHEMA.names
    )
    return _run_backfill(
        responses_df, "response_id", monitoring.maintain_fetch_incidents, **pace
    )


def apply_staged_requests(spark: SparkSession, data_dir: str, **pace: int) -> DataFrame:
    """Apply staged inserts and deletes in order and return their outcomes. Only ``new_id`` depends on batching."""
    store = Store(spark, data_dir).sandbox()
    return _run_backfill(
        store["staged_rows"],
        "request_id",
        partial(requests.apply_request_stream, store=store),
        **pace
    )

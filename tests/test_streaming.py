"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries, restarts or replays."""

import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, values
from tickfolio.plans import loads as load_plans
from tickfolio.plans import loads_sql, streams, streams_sql
from tickfolio.schemas import BAR_FIELDS
from tickfolio.sources import group_log
from tickfolio.sources.store import Store
from tickfolio.streaming import alerts, monitoring, positions, prices
from tickfolio.workspace import session_settings

HEADER = ",".join(BAR_FIELDS)


@pytest.fixture
def store(spark, awkward_dir):
    return Store(spark, awkward_dir).sandbox()


def split_out_of_order(df, key):
    """Split rows into two batches by key hash, ignoring arrival order."""
    return [df.filter(F.hash(key) > 0), df.filter(F.hash(key) <= 0)]


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (load_plans.ingest_prices_incremental, loads_sql.PRICES_AFTER_FEED_LOAD),
        (streams.stream_price_outliers, streams_sql.PRICE_ALERTS),
        (streams.stream_position_history, streams_sql.POSITION_HISTORY),
        (streams.stream_fetch_incidents, streams_sql.FETCH_INCIDENTS),
    ],
    ids=["prices", "alerts", "positions", "incidents"],
)
def test_one_file_per_batch_matches_reference_sql(
    spark, awkward_dir, separate_partitions, monkeypatch, plan, statement
):
    for module in (group_log, monitoring):
        monkeypatch.setattr(module, "BATCHES_PER_COMPACTION", 3)
    multi_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, multi_partition_conf):
        assert_same_rows(
            plan(spark, awkward_dir, deliveries=1, files_per_batch=1),
            run_sql(awkward_dir, statement),
        )


def collect_2030_closes(store):
    return values(
        store["market_prices"]
        .filter("year(price_date) = 2030")
        .selectExpr("day(price_date)", "close")
    )

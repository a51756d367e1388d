"""Utilities for storing intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Nothing is persisted to executor-local disk, so an executor failure affects only its running tasks.
"""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickfolio.sources.filesystem import get_directory_size, create_temp_dir

logger = logging.getLogger(__name__)

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
COUNT_LOGGER_THREAD_NAME = "tickfolio-counts"

# Spark's default estimate for an input of unknown size (Long.MaxValue).
UNKNOWN_SIZE = 2**63 - 1

# Logical plan leaf nodes that have size statistics before query optimisation.
_SIZED_SOURCES = ("LogicalRelation", "LogicalRDD", "LocalRelation", "Range")


def get_work_root(spark: SparkSession) -> str:
    """Return the shared work directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {WORK_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_work_root()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_local_work_root() -> str:
    return tempfile.mkdtemp(prefix="tickfolio-")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the work directory, for use when no output path is specified."""
    path = f"{get_work_root(spark)}/tickfolio-{label}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", label, path)
    return path


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the work directory. It is deleted when the application exits."""
    path = new_work_path(spark, label)
    create_temp_dir(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_work_root(spark))
    return df.checkpoint()


def with_logged_counts(
    df: DataFrame, log: logging.Logger, message: str, **counts: Column
) -> DataFrame:
    """Log ``message % counts`` once ``df`` is computed, using an Observation to avoid an extra job."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(count.alias(name) for name, count in counts.items())
    )

    def log_counts() -> None:
        try:
            log.info(message, observation.get or dict.fromkeys(counts, 0))
        except Py4JError:
            logger.debug(
                "The session ended, or the query failed, before its rows were counted"
            )

    threading.Thread(
        target=log_counts, name=COUNT_LOGGER_THREAD_NAME, daemon=True
    ).start()
    return observed_df


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the files and checkpoints that ``df`` reads, or UNKNOWN_SIZE, without running a job."""

    def estimate_leaf_bytes(leaf) -> int:
        node_name = leaf.nodeName()
        if node_name == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
            return get_directory_size(
                df.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        return (
            int(leaf.stats().sizeInBytes())
            if node_name in _SIZED_SOURCES
            else UNKNOWN_SIZE
        )

    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return min(
        sum(estimate_leaf_bytes(leaves.apply(index)) for index in range(leaves.size())),
        UNKNOWN_SIZE,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

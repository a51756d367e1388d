"""Helpers for sending data to Python workers: small Arrow batches, and broadcasts that include an object's code."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tickfolio.llm.batches import CHUNK_BYTES

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` for the rest of the session, unless a limit is already configured.

    Both the JVM and idle workers retain memory several times the size of the largest batch they have exchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


class _SelfContainedPickle:
    """Unpickles to the wrapped value. Standard pickle only references the class, which executors may not have."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))

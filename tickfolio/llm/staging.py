"""Intermediate tables and join helpers for large multi-stage jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.sources.filesystem import literal_path, temporary_folder
from tickfolio.workspace import session_settings, get_work_root

BROADCAST_ROWS_SETTING = "spark.tickfolio.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_BLOOM_FILTER_WORDS = 2**20

# Upstream shuffle files are not read again once a table is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchTables:
    """Temporary Parquet tables in the shared work folder. They truncate lineage and survive executor loss."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._numbers = count()

    def new_path(self) -> str:
        """Return an unused path inside the scratch folder."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table and return a DataFrame that reads from it."""
        spark, path = df.sparkSession, self.new_path()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[ScratchTables]:
    """Yield a new ``ScratchTables`` whose folder is deleted on exit. Materialize any result needed afterwards."""
    with temporary_folder(spark, get_work_root(spark), f"tickfolio-{label}") as folder:
        yield ScratchTables(folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is within the configured row limit. Assumes narrow rows."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if df.count() <= max_rows else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``column`` value may be in ``keys_df``.

    The keys are hashed into a Bloom filter of at most ``_BLOOM_FILTER_WORDS`` 64-bit words, regardless of their
    cardinality, so the result can include false positives.
    """
    key_hash = F.xxhash64(column)
    word_index = F.pmod(key_hash, _BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    is_set = (word_index == F.col("filter_word")) & (
        bit_mask.bitwiseAND(F.col("filter_bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), is_set, "left_semi")

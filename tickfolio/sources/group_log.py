"""Keyed state for streaming jobs, where each batch writes only the keys that it changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickfolio.sources.table import ParquetTable

# A log is compacted after this many batches, which bounds the number of files that a reader opens.
BATCHES_PER_COMPACTION = 50

_VERSION_COLUMN = "version"


class VersionedGroupTable:
    """A table of small groups of rows, one group per ``key``.

    A batch appends a new version of each group that it changes, and reads return each group's latest version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._log = ParquetTable(
            spark,
            folder,
            StructType([*schema, StructField(_VERSION_COLUMN, LongType())]),
        )
        self._key = list(key)

    def has_write(self, tag: str) -> bool:
        """Return whether the batch with this tag has been committed."""
        return self._log.has_write(tag)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each group, optionally limited to the keys in ``keys_df``."""
        log_df = self._log.read()
        if keys_df is not None:
            log_df = log_df.join(
                keys_df.select(*self._key).distinct(), self._key, "left_semi"
            )
        version_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc(_VERSION_COLUMN))
        )
        return (
            log_df.withColumn(_VERSION_COLUMN, version_rank)
            .filter(F.col(_VERSION_COLUMN) == 1)
            .drop(_VERSION_COLUMN)
        )

    def replace_groups(self, df: DataFrame, tag: str) -> None:
        """Overwrite the groups whose keys appear in ``df``, compacting the log periodically."""
        read_version = self._log.version()
        self._log.append(
            df.withColumn(_VERSION_COLUMN, F.lit(read_version + 1)), tag, read_version
        )
        if self._log.partial_writes() >= BATCHES_PER_COMPACTION:
            read_version = self._log.version()
            self._log.replace(
                self.read().withColumn(_VERSION_COLUMN, F.lit(0)), since=read_version
            )

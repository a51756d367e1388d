"""Sorted exports for downstream tools that read time series sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.sources.table import write_and_reload

# Spark zero-pads part file numbers to five digits, so file names would sort incorrectly beyond this limit.
MOST_FILES = 100_000

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def sort_series(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls last, into at most MOST_FILES range partitions. A long series may span partitions."""
    sort_exprs = [F.asc_nulls_last(name) for name in sort_columns]
    if all(
        int(df.sparkSession.conf.get(key, None) or 0) <= MOST_FILES
        for key in _PARTITION_SETTINGS
    ):
        return df.orderBy(*sort_exprs)
    return df.repartitionByRange(MOST_FILES, *sort_exprs).sortWithinPartitions(
        *sort_exprs
    )


def export_sorted(df: DataFrame, sort_columns: Sequence[str], folder: str) -> DataFrame:
    """Write Parquet files to a new folder so that rows are globally sorted when read in file name order.

    Returns the exported rows with a 1-based ``position``, computed from the row's index within its
    file plus the row count of all preceding files.
    """
    exported_df = write_and_reload(sort_series(df, sort_columns), folder).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    # There is one row per file, so both the unpartitioned window and the broadcast are bounded in size.
    file_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets_df = (
        exported_df.groupBy("file_name")
        .count()
        .select("file_name", file_offset.alias("rows_before"))
    )
    position = F.col("rows_before") + F.col("row_index") + 1
    return exported_df.join(F.broadcast(offsets_df), "file_name").select(
        position.alias("position"), *df.columns
    )

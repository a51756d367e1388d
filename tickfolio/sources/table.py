"""Parquet tables with atomic writes.

Overwriting Parquet in place deletes the old files before the new ones are committed. Instead, each
write goes to a new numbered directory and becomes visible only once its commit marker exists::

    market_prices/00000001-all/part=202410/*.parquet
    market_prices/00000002-parts/part=202410/*.parquet
    market_prices/00000002-parts/_COMMITTED

Readers take each partition from the latest write that contains it. Interrupted writes are never
visible, and a DataFrame that was read earlier keeps its snapshot. A table supports one writer at a
time: a write fails if another started after it, or has committed since it read the table.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickfolio.operators.skew import union_all
from tickfolio.sources import filesystem
from tickfolio.sources.partitioning import MonthPartitioner
from tickfolio.workspace import UNKNOWN_SIZE, estimate_input_bytes

# Write kinds: full overwrite, partition overwrite and append.
_ALL, _PARTS, _ADDED = "all", "parts", "added"
_COMMIT_MARKER = "_COMMITTED"
_PARTITION_COLUMN = "part"

# Bounds on the on-disk bytes that one upsert task merges. Sorting them takes about ten times as much memory.
_LEAST_TASK_BYTES = 2**20
_MOST_TASK_BYTES = 16 * 2**20


class ConcurrentWriteError(RuntimeError):
    """Raised when two writes to a table conflict. The failed write is not visible and can be retried."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new directory as plain Parquet and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(
        filesystem.literal_path(folder)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A table in ``folder`` with one row per ``key``.

    ``initial`` provides the table's rows before any write. That data stays in place, and only
    the partitions affected by a write are copied.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    partitioning: MonthPartitioner | None = None
    initial: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table has initial data or a committed write."""
        return self.initial is not None or bool(self._writes())

    def version(self) -> int:
        """Return the latest committed version, or 0. Pass it as ``since`` to a write that depends on a read."""
        return max(map(_parse_write_number, self._writes()), default=0)

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed, so that a replayed batch can be skipped."""
        return bool(self._writes(f"*-{tag}"))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(partitions, ())

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values of ``df``: one per month, regardless of the row count."""
        return [
            partition
            for (partition,) in df.select(self.partitioning.number())
            .distinct()
            .collect()
        ]

    def replace(
        self,
        df: DataFrame,
        tag: str = "",
        since: int | None = None,
        is_spread: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Set ``is_spread`` if the rows are already evenly distributed across tasks, to write in one pass without a shuffle.
        """
        self._write(self._arrange(df, is_spread=is_spread), _ALL, tag, since)

    def replace_partitions(self, df: DataFrame, emptied: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``emptied`` even if ``df`` has no rows for them."""
        self._write(self._arrange(df), _PARTS, "", None, emptied)

    def append(
        self,
        df: DataFrame,
        tag: str = "",
        since: int | None = None,
        is_spread: bool = False,
    ) -> None:
        """Append rows, whose keys must be new to the table. See ``replace`` for ``is_spread``."""
        self._write(self._arrange(df, is_spread=is_spread), _ADDED, tag, since)

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into a partitioned table, replacing existing rows with matching keys.

        The batch must have one row per key, and should be materialized because it is read three times.
        Only the affected partitions are read and rewritten, in a single shuffle. An empty batch
        writes nothing, and a null key raises ``ValueError``.

        Returns the resulting table, with each row's ``outcome``: inserted, updated or kept.
        """
        batch_df = batch_df.select(*self.schema.names)
        has_null_key = F.array_contains(
            F.array(*(F.col(name).isNull() for name in self.key)), True
        )
        affected_partitions = dict(
            batch_df.groupBy(self.partitioning.number())
            .agg(F.bool_or(has_null_key))
            .collect()
        )
        if any(affected_partitions.values()):
            raise ValueError(
                f"The batch for {self.folder} has a null in its key ({', '.join(self.key)})"
            )
        read_version = self.version()
        unaffected_df = self._read(None, affected_partitions).withColumn(
            "outcome", F.lit("kept")
        )
        if not affected_partitions:
            return unaffected_df

        combined_df = batch_df.withColumn("age", F.lit(0)).unionByName(
            self.read(affected_partitions).withColumn("age", F.lit(1))
        )
        key_window = Window.partitionBy(_PARTITION_COLUMN, *self.key).orderBy("age")
        has_older_version = F.lead("age").over(key_window).isNotNull()
        outcome = (
            F.when(F.col("age") == 1, "kept")
            .when(has_older_version, "updated")
            .otherwise("inserted")
        )
        is_newest = F.lag("age").over(key_window).isNull()
        sorted_df = self._arrange(
            combined_df, "age", tasks=_estimate_write_tasks(combined_df)
        )
        merged_df = sorted_df.withColumns({"outcome": outcome, "is_newest": is_newest})
        folder = self._write(
            merged_df.filter("is_newest").drop("age", "is_newest"),
            _PARTS,
            "",
            read_version,
        )
        return self._scan([folder], StructField("outcome", StringType())).unionByName(
            unaffected_df
        )

    def compact(self) -> None:
        """Rewrite the table as a single write, so that readers can skip all earlier writes."""
        read_version = self.version()
        self.replace(self.read(), since=read_version)

    def partial_writes(self) -> int:
        """Count the writes committed since the last full overwrite."""
        return sum(_parse_write_kind(write) != _ALL for write in self._current_writes())

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job. Nothing is deleted here."""
        current_folders = set(self._current_folders()[0])
        return [
            folder
            for write in self._writes()
            for folder in self._folders_of(write)
            if folder not in current_folders
        ]

    def _read(
        self,
        included_partitions: Collection[int] | None,
        excluded_partitions: Collection[int],
    ) -> DataFrame:
        folders, replaced_partitions, has_full_overwrite = self._current_folders()
        folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in excluded_partitions
        ]
        if included_partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in included_partitions
            ]
        dfs = [self._scan(folders)] if folders else []
        if self.initial is not None and not has_full_overwrite:
            skipped_partitions = replaced_partitions | set(excluded_partitions)
            initial_df = (
                self.initial.filter(~self.partitioning.is_in(skipped_partitions))
                if skipped_partitions
                else self.initial
            )
            dfs.append(
                initial_df
                if included_partitions is None
                else initial_df.filter(self.partitioning.is_in(included_partitions))
            )
        return union_all(dfs) if dfs else create_empty_df(self.spark, self.schema)

    def _scan(self, folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, *extra_fields])
        ).option("recursiveFileLookup", True)
        return reader.parquet(*map(filesystem.literal_path, folders))

    def _writes(self, pattern: str = "*") -> list[str]:
        return [
            dirname(marker)
            for marker in filesystem.find(
                self.spark, self.folder, f"{pattern}/{_COMMIT_MARKER}"
            )
        ]

    def _current_writes(self) -> Iterator[str]:
        """Yield committed writes, newest first, back to and including the last full overwrite."""
        for write in reversed(self._writes()):
            yield write
            if _parse_write_kind(write) == _ALL:
                return

    def _folders_of(self, write: str) -> list[str]:
        return (
            filesystem.find(self.spark, write, f"{_PARTITION_COLUMN}=*")
            if self.partitioning
            else [write]
        )

    def _current_folders(self) -> tuple[list[str], set[int], bool]:
        """Return the directories to read, the partitions they replace, and whether they include a full overwrite."""
        folders: list[str] = []
        replaced_partitions: set[int] = set()
        for write in self._current_writes():
            active_folders = [
                folder
                for folder in self._folders_of(write)
                if _parse_partition_value(folder) not in replaced_partitions
            ]
            folders += active_folders
            if _parse_write_kind(write) == _ALL:
                return folders, replaced_partitions, True
            if _parse_write_kind(write) == _PARTS:
                replaced_partitions.update(map(_parse_partition_value, active_folders))
        return folders, replaced_partitions, False

    def _arrange(
        self,
        df: DataFrame,
        *extra_columns: str,
        tasks: int | None = None,
        is_spread: bool = False,
    ) -> DataFrame:
        """Cast to the schema. Partitioned data is repartitioned by key range, so a skewed month is split across tasks."""
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            *extra_columns,
        )
        if self.partitioning is None:
            return typed_df
        with_partition_df = typed_df.withColumn(
            _PARTITION_COLUMN, self.partitioning.number()
        )
        sort_columns = [_PARTITION_COLUMN, *self.key]
        if is_spread:
            return with_partition_df.sortWithinPartitions(_PARTITION_COLUMN)
        repartitioned_df = (
            with_partition_df.repartitionByRange(*sort_columns)
            if tasks is None
            else with_partition_df.repartitionByRange(tasks, *sort_columns)
        )
        return repartitioned_df.sortWithinPartitions(*sort_columns, *extra_columns)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str,
        since: int | None,
        emptied: Collection[int] = (),
    ) -> str:
        version = self.version() + 1
        while not filesystem.claim(self.spark, self._claim_of(version)):
            version += 1
        folder = f"{self.folder}/{version:08d}-{kind}-{tag}".removesuffix("-")
        df.write.parquet(
            folder, partitionBy=_PARTITION_COLUMN if self.partitioning else None
        )
        for partition in emptied:
            filesystem.claim(
                self.spark, f"{folder}/{_PARTITION_COLUMN}={partition}/_REPLACED"
            )
        if filesystem.exists(self.spark, self._claim_of(version + 1)) or since not in (
            None,
            self.version(),
        ):
            raise ConcurrentWriteError(
                f"Another job is writing to {self.folder}; run this one again after it"
            )
        filesystem.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return folder

    def _claim_of(self, version: int) -> str:
        return f"{self.folder}/_claims/{version:08d}"


def _estimate_write_tasks(df: DataFrame) -> int | None:
    """Estimate the number of tasks to sort and write ``df``, or return None if its size is small or unknown."""
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if input_bytes < _LEAST_TASK_BYTES or input_bytes == UNKNOWN_SIZE:
        return None
    return min(
        math.ceil(input_bytes / _LEAST_TASK_BYTES),
        cores * math.ceil(input_bytes / _MOST_TASK_BYTES / cores),
    )


def _parse_write_number(write: str) -> int:
    return int(basename(write).split("-")[0])


def _parse_write_kind(write: str) -> str:
    return basename(write).split("-")[1]


def _parse_partition_value(folder: str) -> int | None:
    name, _, value = basename(folder).partition("=")
    return int(value) if name == _PARTITION_COLUMN else None

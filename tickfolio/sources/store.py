"""A directory-backed catalog in which load jobs and reports look up tables by name."""

import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickfolio.schemas import BAR_FIELDS, MARKET_PRICES, TABLES
from tickfolio.sources import filesystem
from tickfolio.sources.partitioning import MonthPartitioner
from tickfolio.sources.table import ParquetTable
from tickfolio.workspace import new_work_path

# Partition by month so that a daily load rewrites one month of prices, not the whole history.
_PARTITIONING = {MARKET_PRICES.name: MonthPartitioner("price_date")}


class Store(Mapping[str, DataFrame]):
    """A catalog of the tables in a directory. Read with ``store[name]`` and write through ``store.table(name)``.

    A table consists of plain Parquet at ``<name>.parquet``, the committed writes under ``<name>/``, or those
    writes applied on top of the plain Parquet. Tables are always read with their declared schema.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: "Store | None" = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._base = base

    def sandbox(self, folder: str | None = None) -> "Store":
        """Return a copy-on-write store that starts from this store's tables and writes to its own directory."""
        return Store(
            self.spark, folder or new_work_path(self.spark, "sandbox"), base=self
        )

    def table(self, name: str) -> ParquetTable:
        """Return a handle to the named table, whether or not it exists yet."""
        spec = TABLES[name]
        return ParquetTable(
            self.spark,
            f"{self.folder}/{name}",
            spec.schema,
            spec.unique,
            _PARTITIONING.get(name),
            self._initial(name),
        )

    def feed_rows(self, *extra_columns: str) -> DataFrame:
        """Select ``line_id``, ``extra_columns`` and the seven bar fields from ``raw_prices``."""
        return self["raw_prices"].select("line_id", *extra_columns, *BAR_FIELDS)

    def new_run_folder(self) -> str:
        """Generate a unique directory path for a run's quarantined or flagged records."""
        return f"{self.folder}/runs/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name, for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.table(name)
        if not table.exists():
            raise KeyError(f"{self.folder} has no table {name}")
        return table.read()

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if self.table(name).exists())

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _initial(self, name: str) -> DataFrame | None:
        if self._base is not None:
            return self._base.get(name)
        path = f"{self.folder}/{name}.parquet"
        if not filesystem.exists(self.spark, path):
            return None
        return self.spark.read.schema(TABLES[name].schema).parquet(
            filesystem.literal_path(path)
        )

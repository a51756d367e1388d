"""Exact deduplication of an append-only Parquet table using stateful streaming.

Two streaming queries run sequentially over new files. The first hashes each text once and appends its digest, id and
location (file and row) to a ledger. The second aggregates the ledger into on-disk RocksDB state that never expires and
holds the canonical row and row count per digest. Neither query stores any text. When a digest occurs more than once,
the texts are fetched by location and compared in full, so a hash collision never merges different texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickfolio.llm.corpus import ascii_lower, null_to_empty
from tickfolio.llm.staging import ScratchTables, broadcast_if_small, scratch_space
from tickfolio.operators.skew import HotKeys
from tickfolio.sources.filesystem import find, literal_path
from tickfolio.workspace import materialize, session_settings

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "digest binary, doc_id bigint, file string, row bigint"
_LOCATION_COLUMNS = ["file", "row"]

# Full texts are compared, so use a low threshold for splitting a duplicate group across tasks.
_COPIES_PER_TASK = 64

# Each run commits a state store at most a few times, so unload on commit and skip disk preallocation.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 hash, used as the default digest."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Finds duplicate texts in ``source``, a Parquet file or an append-only directory of immutable files.

    ``state_folder`` must be shared by all executors and always be used with the same ``normalize`` and ``digest``.
    """

    spark: SparkSession
    source: str
    state_folder: str
    normalize: Callable[[Column], Column] = ascii_lower
    digest: Callable[[Column], Column] = sha256

    def update(self, files_per_batch: int = 10_000) -> None:
        """Ingest the files added since the last call. Safe to retry after a failure."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        ).option("maxFileAge", "36500d")
        # File streams require a directory or a glob; a brace glob with one alternative also matches a single file.
        parent, separator, name = literal_path(self.source.rstrip("/")).rpartition("/")
        documents = _select_with_location(
            reader.schema(_SOURCE_SCHEMA).parquet(f"{parent}{separator}{{{name}}}")
        )
        entries = documents.select(
            self.digest(self.normalize(F.col("content"))).alias("digest"),
            "doc_id",
            *_LOCATION_COLUMNS,
        )
        self._drain(
            entries.writeStream.format("parquet").option("path", self._path("ledger")),
            "hashing",
        )

        ledger = reader.schema(_LEDGER_SCHEMA).parquet(self._path("ledger"))
        groups = ledger.groupBy("digest").agg(*_canonical_row_and_count_aggs())
        with session_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            self._drain(
                groups.writeStream.format("noop").outputMode("update"), "groups"
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row ingested so far.

        Exactly one row is kept per normalized text: the one with the largest id (nulls sort lowest), with ties going
        to the last file and row. Null text is treated as empty. Empty input produces an empty result.
        """
        with scratch_space(self.spark, "exact-dedup") as scratch:
            ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
                self._path("ledger")
            )
            groups = scratch.store(self._state(ledger))
            hot_keys = HotKeys.from_counts(groups, "digest", _COPIES_PER_TASK)
            rows = self._verified(
                scratch.store(hot_keys.join(ledger, groups, spread_by="row")),
                hot_keys,
                scratch,
            )
            return materialize(
                rows.select(
                    "doc_id",
                    F.col("keeper.doc_id").alias("keep_id"),
                    F.col("count").alias("group_size"),
                    _is_canonical_row().alias("kept"),
                    "digest",
                )
            )

    def _state(self, ledger: DataFrame) -> DataFrame:
        """Read the canonical row (``keeper``) and ``count`` for each ``digest`` from the state store."""
        if not find(self.spark, self._path("groups"), "commits/*"):
            return (
                ledger.limit(0).groupBy("digest").agg(*_canonical_row_and_count_aggs())
            )
        state = self.spark.read.format("statestore").load(self._path("groups"))
        return state.select("key.*", "value.*").toDF("digest", "keeper", "count")

    def _verified(
        self, rows: DataFrame, hot_keys: HotKeys, scratch: ScratchTables
    ) -> DataFrame:
        """Compare candidate duplicates to their canonical row byte for byte, and regroup hash collisions by content."""
        documents = _select_with_location(
            self.spark.read.schema(_SOURCE_SCHEMA).parquet(literal_path(self.source))
        )
        candidates = rows.filter(F.col("count") > 1)
        location_hashes = broadcast_if_small(
            candidates.select(F.xxhash64(*_LOCATION_COLUMNS).alias("wanted"))
        )
        texts = documents.join(
            location_hashes,
            F.xxhash64(*_LOCATION_COLUMNS) == F.col("wanted"),
            "left_semi",
        )
        texts = texts.select(
            *_LOCATION_COLUMNS, self.normalize(F.col("content")).alias("content")
        )
        candidate_texts = scratch.store(texts.join(candidates, _LOCATION_COLUMNS))

        canonical = candidate_texts.filter(_is_canonical_row()).select(
            "digest", F.col("content").alias("kept_content")
        )
        pairs = hot_keys.join(
            candidate_texts.filter(~_is_canonical_row()), canonical, spread_by="row"
        )
        collisions = scratch.store(
            pairs.filter(F.col("content") != F.col("kept_content"))
            .select("digest")
            .distinct()
        )
        if collisions.isEmpty():
            return rows
        colliding_rows = candidate_texts.join(collisions, "digest", "left_semi").drop(
            "keeper", "count"
        )
        content_groups = colliding_rows.groupBy("digest", "content").agg(
            *_canonical_row_and_count_aggs()
        )
        regrouped = hot_keys.join(
            colliding_rows, content_groups, spread_by="row", also_on=["content"]
        )
        return rows.join(collisions, "digest", "left_anti").unionByName(
            regrouped.drop("content")
        )

    def _drain(self, writer: DataStreamWriter, checkpoint: str) -> None:
        writer.trigger(availableNow=True).start(
            checkpointLocation=self._path(checkpoint)
        ).awaitTermination()

    def _path(self, name: str) -> str:
        return f"{self.state_folder}/{name}"


def _select_with_location(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        null_to_empty("text").alias("content"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _canonical_row_and_count_aggs() -> list[Column]:
    return [
        F.max(F.struct("doc_id", *_LOCATION_COLUMNS)).alias("keeper"),
        F.count("*").alias("count"),
    ]


def _is_canonical_row() -> Column:
    return (F.col("file") == F.col("keeper.file")) & (
        F.col("row") == F.col("keeper.row")
    )

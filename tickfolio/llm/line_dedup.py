"""Remove lines shared by many documents, using a sharded minimal perfect hash index.

Distinct line hashes are counted and partitioned into shards, each stored as a ``CountTable``. Individual lines are
never joined or shuffled as text. If the index is small enough, it is broadcast and probed without shuffling the
documents. Otherwise, line hashes are shuffled to their shards, and the line numbers of common lines are joined back
to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.llm import perfect_hash
from tickfolio.llm.batches import (
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from tickfolio.llm.corpus import select_document_texts
from tickfolio.llm.perfect_hash import CountTable
from tickfolio.llm.sharing import broadcast_value, use_small_batches
from tickfolio.operators.skew import HotKeys
from tickfolio.workspace import materialize

_HASH_SCHEMA = (
    "doc_id bigint, line_no bigint, high bigint, low bigint, is_first boolean"
)
_RESULT_SCHEMA = "doc_id bigint, n_lines bigint, n_dropped bigint, text string"

# Shards with more probes than this (e.g. from a very common line) are replicated to mitigate skew.
_PROBES_PER_COPY = 2**20


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the ``n_keys`` distinct lines that appear in at least ``floor`` documents."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    floor: int

    @classmethod
    def build(
        cls, documents: DataFrame, floor: int = 2, keys_per_shard: int = 2**16
    ) -> "LineIndex":
        """Build the index from all documents, splitting lines on ``\\n`` and counting each key once per document.

        Keys are lines with ASCII whitespace trimmed and A-Z lowercased, compared by 128-bit hash. Empty keys are not
        indexed. Most lines appear in only one document, and the default ``floor`` excludes them.
        """
        use_small_batches(documents.sparkSession)
        hashes = select_document_texts(documents).mapInArrow(_hash_lines, _HASH_SCHEMA)
        counts = materialize(
            hashes.filter("is_first")
            .groupBy("high", "low")
            .count()
            .filter(F.col("count") >= floor)
        )
        n_keys = counts.count()
        n_shards = n_keys // keys_per_shard + 1
        by_shard = counts.withColumn("shard", F.pmod("high", n_shards)).groupBy("shard")
        shards = by_shard.applyInArrow(
            _build_shard, f"shard bigint, {perfect_hash.HASH_TABLE_SCHEMA}"
        )
        return cls(materialize(shards), n_shards, n_keys, floor)


def drop_common_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = 10,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the filtered ``text``. Blank lines are always kept, and a null or
    empty text counts as one blank line. Null and duplicate ids are handled by ``deduplicate_by_id``, and empty input
    returns no rows. The index is broadcast if it fits in ``broadcast_bytes``; the result is the same either way.
    """
    if not index.floor <= min_documents <= perfect_hash.MAX_COUNT:
        raise ValueError(
            f"this index answers for {index.floor} to {perfect_hash.MAX_COUNT} documents"
        )
    texts = select_document_texts(documents)
    if index.n_keys * perfect_hash.BYTES_PER_KEY > broadcast_bytes:
        common_lines = _find_common_line_numbers(texts, index, min_documents)
        return texts.join(common_lines, "doc_id", "left").mapInArrow(
            _drop_listed_lines, _RESULT_SCHEMA
        )

    tables = {row["shard"]: CountTable.from_row(row) for row in index.shards.collect()}
    broadcast_tables = broadcast_value(documents.sparkSession, tables)
    return texts.mapInArrow(
        partial(_probe_and_drop, broadcast_tables, index.n_shards, min_documents),
        _RESULT_SCHEMA,
    )


def _find_common_line_numbers(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to their shards and collect each document's common line numbers into ``line_nos``."""

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(lines) and len(shard)):
            return lines.select(["doc_id", "line_no"])[:0]
        counts = CountTable.from_row(shard.to_pylist()[0]).lookup(
            *_get_hash_halves(lines)
        )
        return lines.select(["doc_id", "line_no"]).filter(counts >= min_documents)

    hashes = texts.mapInArrow(_hash_lines, _HASH_SCHEMA).withColumn(
        "shard", F.pmod("high", index.n_shards)
    )
    hot_keys = HotKeys.from_counts(
        hashes.groupBy("shard").count(), "shard", _PROBES_PER_COPY
    )
    salted_lines = hashes.withColumn("copy", hot_keys.shard("doc_id", "line_no"))
    shard_replicas = index.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), hot_keys.shard_count() - 1))
    )
    cogrouped = salted_lines.groupBy("shard", "copy").cogroup(
        shard_replicas.groupBy("shard", "copy")
    )
    common_lines = cogrouped.applyInArrow(probe_shard, "doc_id bigint, line_no bigint")
    return common_lines.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("line_nos")
    )


class _LineBatch:
    """The lines of a chunk of documents, flattened into one array with per-document offsets."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        lines_by_doc = pc.split_pattern(chunk["text"], "\n")
        self.doc_ids = chunk["doc_id"].to_numpy()
        self.lines = lines_by_doc.flatten()
        self.offsets = lines_by_doc.offsets.to_numpy().astype(np.int64)

    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of non-blank lines and the high and low 64 bits of their key hashes."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines)).cast(pa.binary())
        line_indices = np.flatnonzero(pc.binary_length(keys).to_numpy())
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.take(line_indices).to_numpy(zero_copy_only=False),
            )
        )
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()
        return line_indices, high, low

    def without(self, places: np.ndarray) -> pa.RecordBatch:
        """Drop the lines at the indices in ``places`` and return one result row per document."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[places] = False
        output_offsets = lengths_to_offsets(keep_mask)[self.offsets]
        return pa.record_batch(
            {
                "doc_id": self.doc_ids,
                "n_lines": np.diff(self.offsets),
                "n_dropped": np.diff(self.offsets - output_offsets),
                "text": pc.binary_join(
                    to_list_array(output_offsets, self.lines.filter(keep_mask)), "\n"
                ),
            }
        )


def _get_hash_halves(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["high"].to_numpy().view(np.uint64), table["low"].to_numpy().view(
        np.uint64
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in map(_LineBatch, iter_chunks(batches)):
        line_indices, high, low = lines.hashes()
        doc_indices = np.searchsorted(lines.offsets, line_indices, "right") - 1
        order = np.lexsort((low, high, doc_indices))
        is_first = np.zeros(len(line_indices), bool)
        is_first[
            order[find_run_starts(doc_indices[order], high[order], low[order])]
        ] = True
        yield pa.record_batch(
            {
                "doc_id": lines.doc_ids[doc_indices],
                "line_no": line_indices - lines.offsets[doc_indices],
                "high": high.view(np.int64),
                "low": low.view(np.int64),
                "is_first": is_first,
            }
        )


def _build_shard(counts: pa.Table) -> pa.Table:
    table = CountTable.build(*_get_hash_halves(counts), counts["count"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": counts["shard"][0].as_py(), **table.to_row()}]
    )


def _probe_and_drop(
    tables: Broadcast,
    n_shards: int,
    min_documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lines in map(_LineBatch, iter_chunks(batches)):
        line_indices, high, low = lines.hashes()
        shard_ids = high.view(np.int64) % n_shards
        order = np.argsort(shard_ids)
        counts = np.zeros(len(line_indices), np.int64)
        for probe_indices in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            if table := tables.value.get(shard_ids[probe_indices[0]]):
                counts[probe_indices] = table.lookup(
                    high[probe_indices], low[probe_indices]
                )
        yield lines.without(line_indices[counts >= min_documents])


def _drop_listed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = _LineBatch(chunk)
        line_nos = chunk["line_nos"]
        yield lines.without(
            lines.offsets[pc.list_parent_indices(line_nos).to_numpy()]
            + line_nos.flatten().to_numpy()
        )

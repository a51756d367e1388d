"""Remove long substrings that already occur in an earlier document, using sharded run-length indexes.

A corpus is too large to index in one task, so ``anchors`` selects candidate passages and keys them so that identical
windows land in the same shard. Each shard builds a ``RunLengthIndex`` and streams its passages through it. Long matches
chain identical windows together, and the windows in a chain's earliest document are *first occurrences*. Every other
window of a passage is a duplicate. Identical passages are deduplicated before sharding, so copies add no indexing cost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.llm.anchors import (
    MIN_ANCHOR_LENGTH,
    split_into_segments,
    find_shared_segments,
)
from tickfolio.llm.batches import (
    iter_chunks,
    expand_ranges,
    lengths_to_offsets,
    find_run_starts,
)
from tickfolio.llm.corpus import select_document_texts
from tickfolio.llm.run_length_index import RunLengthIndex
from tickfolio.llm.sharing import use_small_batches
from tickfolio.llm.staging import ScratchTables, broadcast_if_small, scratch_space
from tickfolio.operators.skew import union_all
from tickfolio.workspace import materialize

_PASSAGE_SCHEMA = (
    "key bigint, doc_id bigint, start bigint, windows bigint, content binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# A shard's passages are processed in lockstep, so the longest one determines the number of iterations.
_MAX_PASSAGE_WINDOWS = 512


def remove_repeated_passages(
    documents: DataFrame, length: int = 50, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller
    id. Matching uses the original input, and repeats within one document are ignored. Spans are maximal, from ``start``
    (inclusive) to ``end`` (exclusive). A span may end inside a character, which is why ``kept`` is binary. Null text is
    treated as empty, null and duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    ``shard_bytes`` controls index size and never affects the result.
    """
    if length < MIN_ANCHOR_LENGTH:
        raise ValueError(f"length must be at least {MIN_ANCHOR_LENGTH}")
    initial_anchor_length, *longer_anchor_lengths = sorted(
        {max(length * quarters // 4, MIN_ANCHOR_LENGTH) for quarters in (2, 3, 4)}
    )
    use_small_batches(documents.sparkSession)
    contents = select_document_texts(documents).select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )

    with scratch_space(documents.sparkSession, "passages") as scratch:
        segments = (
            scratch.store(find_shared_segments(contents, length, initial_anchor_length))
            .repartition("doc_id")
            .groupBy("doc_id")
        )
        segments = segments.agg(
            F.collect_list(F.struct("start", "windows", "key")).alias("pieces")
        )
        passages = scratch.store(
            contents.join(segments, "doc_id").mapInArrow(
                partial(_merge_adjacent_segments, length), _PASSAGE_SCHEMA
            )
        )
        shards = _assign_shards(
            passages, length, longer_anchor_lengths, shard_bytes, scratch
        ).groupBy("shard")
        first_occurrences = shards.applyInArrow(
            lambda shard: _find_first_occurrences(shard, length),
            "doc_id bigint, start bigint, windows bigint",
        )
        # First occurrences lie inside passages, so their sorted boundaries pair up to delimit the duplicate ranges.
        boundaries = materialize(
            passages.select(*first_occurrences.columns)
            .unionByName(first_occurrences)
            .repartition("doc_id")
            .select(
                "doc_id",
                F.explode(F.array("start", F.col("start") + F.col("windows"))).alias(
                    "edge"
                ),
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        )
    return contents.join(boundaries, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, length), _RESULT_SCHEMA
    )


def _assign_shards(
    passages: DataFrame,
    length: int,
    longer_anchor_lengths: list[int],
    shard_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Assign a ``shard`` to each passage that may contain a first occurrence.

    Hot keys with more than half a shard of text are re-split using longer anchors. The last anchor is the whole window,
    at which point all passages with the same key are identical and only those of one document remain.
    """
    total_bytes = F.sum(F.col("windows") + length - 1)
    finalized_dfs = []
    pending = scratch.store(_keep_earliest_copies(passages))
    for anchor_length in longer_anchor_lengths:
        key_sizes = pending.groupBy("key").agg(total_bytes.alias("bytes"))
        hot_keys = scratch.store(key_sizes.filter(2 * F.col("bytes") > shard_bytes))
        if hot_keys.isEmpty():
            break
        hot_keys = broadcast_if_small(hot_keys)
        finalized_dfs.append(pending.join(hot_keys, "key", "left_anti"))
        resplit = pending.join(hot_keys, "key", "left_semi").mapInArrow(
            partial(_resplit_passages, length, anchor_length), _PASSAGE_SCHEMA
        )
        pending = scratch.store(_keep_earliest_copies(resplit))

    keyed_passages = union_all([*finalized_dfs, pending])
    n_shards = (keyed_passages.agg(total_bytes).first()[0] or 0) // shard_bytes + 1
    return keyed_passages.withColumn("shard", F.pmod(F.xxhash64("key"), n_shards))


def _keep_earliest_copies(passages: DataFrame) -> DataFrame:
    """Keep only the earliest document's copies of each passage. Spark drops most others before the shuffle."""
    rank = F.rank().over(Window.partitionBy("content").orderBy("doc_id"))
    return passages.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _merge_adjacent_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each run of adjacent segments with the same key into one passage."""
    for chunk in iter_chunks(batches, "content"):
        row_indices = pc.list_parent_indices(chunk["pieces"]).to_numpy()
        starts, window_counts, keys = (
            field.to_numpy().astype(np.int64)
            for field in chunk["pieces"].flatten().flatten()
        )
        order = np.lexsort((starts, row_indices))
        starts = starts[order]
        window_counts = window_counts[order]
        keys = keys[order]
        run_starts = find_run_starts(
            row_indices, keys, starts - lengths_to_offsets(window_counts)[:-1]
        )
        source_batch = chunk.append_column("start", np.zeros(len(chunk), np.int64))
        yield _extract_passages(
            source_batch,
            length,
            row_indices[run_starts],
            starts[run_starts],
            np.add.reduceat(window_counts, run_starts),
            keys[run_starts],
        )


def _resplit_passages(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Process small slices, since each window may become a separate passage.
        for offset in range(0, len(batch), _MAX_PASSAGE_WINDOWS):
            source_batch = batch[offset : offset + _MAX_PASSAGE_WINDOWS]
            yield _extract_passages(
                source_batch,
                length,
                *split_into_segments(
                    source_batch["content"].to_pylist(), length, anchor_length
                ),
            )


def _extract_passages(
    source_batch: pa.RecordBatch,
    length: int,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    """Extract window ranges from the ``content`` of the given rows as passages of bounded length."""
    split_counts = -(-window_counts // _MAX_PASSAGE_WINDOWS)
    split_offsets = (
        expand_ranges(np.zeros_like(split_counts), split_counts) * _MAX_PASSAGE_WINDOWS
    )
    row_indices = np.repeat(row_indices, split_counts)
    starts = np.repeat(starts, split_counts) + split_offsets
    window_counts = np.minimum(
        np.repeat(window_counts, split_counts) - split_offsets, _MAX_PASSAGE_WINDOWS
    )
    contents = source_batch["content"].to_pylist()
    slices = zip(
        row_indices.tolist(),
        starts.tolist(),
        (starts + window_counts + length - 1).tolist(),
    )
    return pa.record_batch(
        {
            "key": np.repeat(keys, split_counts),
            "doc_id": source_batch["doc_id"].to_numpy()[row_indices],
            "start": source_batch["start"].to_numpy()[row_indices] + starts,
            "windows": window_counts,
            "content": pa.array(
                [contents[row_index][start:end] for row_index, start, end in slices],
                pa.binary(),
            ),
        }
    )


def _find_first_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the window ranges in a shard's passages that do not occur in any earlier document."""
    encoded = shard["content"].combine_chunks().dictionary_encode()
    passage_codes = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    index = RunLengthIndex.build(encoded.dictionary.to_pylist(), length)

    passage_doc_ids = np.empty(len(encoded.dictionary), np.int64)
    passage_doc_ids[passage_codes] = doc_ids
    position_doc_ids = np.repeat(passage_doc_ids, index.passage_lengths + 1)
    parents = np.arange(len(position_doc_ids))
    for positions, neighbours, match_lengths in index.matching_statistics():
        parents[positions] = np.where(match_lengths == length, neighbours, positions)
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    min_doc_ids = position_doc_ids.copy()
    np.minimum.at(min_doc_ids, parents, position_doc_ids)

    window_counts = shard["windows"].to_numpy()
    row_indices = np.repeat(np.arange(len(shard)), window_counts)
    offsets = expand_ranges(np.zeros_like(window_counts), window_counts)
    is_first = (min_doc_ids[parents] == position_doc_ids)[
        index.passage_starts[passage_codes[row_indices]] + offsets
    ]
    run_starts = find_run_starts(row_indices, is_first)
    run_lengths = np.diff(run_starts, append=len(row_indices))
    starts = shard["start"].to_numpy()[row_indices[run_starts]] + offsets[run_starts]
    return pa.table(
        {
            "doc_id": doc_ids[row_indices[run_starts]],
            "start": starts,
            "windows": run_lengths,
        }
    ).filter(is_first[run_starts])


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_chunks(batches, "content"):
        contents = chunk["content"].to_pylist()
        spans = [
            _compute_covered_spans(boundaries or [], length)
            for boundaries in chunk["edges"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": [len(content) for content in contents],
                "spans": pa.array(spans, span_type),
                "kept": pa.array(map(_remove_spans, contents, spans), pa.binary()),
            }
        )


def _compute_covered_spans(boundaries: list[int], length: int) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by the windows between each pair of boundaries."""
    spans = []
    for first_window, end_window in zip(boundaries[::2], boundaries[1::2]):
        if first_window < end_window:
            start = (
                spans.pop()[0]
                if spans and first_window <= spans[-1][1]
                else first_window
            )
            spans.append((start, end_window + length - 1))
    return spans


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )

"""Candidate detection for duplicate substrings, so that only candidate segments are shuffled and indexed.

A *window* is a fixed-length substring starting at any byte offset. Its *anchor* is the minimum hash of its byte
n-grams (a minimizer), so identical windows have identical anchors, and about a dozen consecutive windows share one.
Such a run of windows is a *segment*. A segment whose anchor is unique to one document cannot occur in any other.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.llm.batches import (
    iter_chunks,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from tickfolio.workspace import materialize

MIN_ANCHOR_LENGTH = 8

# Number of windows hashed at a time, sized to fit in the CPU cache.
_WINDOWS_PER_BLOCK = 2**15
# Target number of segments per bucket.
_BUCKET_PIECES = 2**19
# An anchor that would fill an eighth of a bucket is *common* (a hot key), and its segments are salted across all
# buckets. Frequencies are estimated by sampling at this stride; estimation errors only cause bucket skew.
_COUNTING_STEP = 2**10
# Broadcast at most this many of the most frequent anchors. Any other anchor has under a millionth of the segments.
_MAX_COMMON_ANCHORS = 2**20


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, window count and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def split_into_segments(
    texts: list[bytes], length: int, anchor_length: int
) -> Segments:
    """Group each text's consecutive ``length``-byte windows into segments that share an anchor."""
    sizes = np.array([len(text) for text in texts], np.int64)
    offsets = lengths_to_offsets(sizes)
    window_counts = (sizes - length + 1).clip(min=0)
    anchors = _compute_window_anchors(
        b"".join(texts) + bytes(length), length, anchor_length
    )

    # Also split segments at the start and end of each text's window range.
    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[offsets] = is_boundary[offsets[:-1] + window_counts] = True
    run_starts = np.flatnonzero(is_boundary)
    run_starts, run_lengths = run_starts[:-1], np.diff(run_starts)
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts = run_starts - offsets[text_indices]
    in_bounds = starts < window_counts[text_indices]
    return Segments(
        text_indices[in_bounds],
        starts[in_bounds],
        run_lengths[in_bounds],
        combine_hashes(0, anchors[run_starts[in_bounds]]).view(np.int64),
    )


def find_shared_segments(
    contents: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``windows`` and ``key`` for ``content`` segments that may occur in another document.

    Identical windows get the same key. The key is the lowest ``doc_id`` containing the segment's anchor, which
    co-locates the segments of a duplicated passage. For common anchors, the key is the anchor itself.
    """
    sampled_anchors = contents.mapInArrow(
        partial(_sample_anchors, length, anchor_length), "anchor bigint"
    )
    counts = materialize(
        sampled_anchors.groupBy("anchor").agg(
            (F.count("*") * _COUNTING_STEP).alias("pieces")
        )
    )
    n_buckets = (counts.agg(F.sum("pieces")).first()[0] or 0) // _BUCKET_PIECES + 1
    top_anchors = (
        counts.filter(8 * F.col("pieces") > _BUCKET_PIECES)
        .orderBy(F.desc("pieces"))
        .limit(_MAX_COMMON_ANCHORS)
    )
    common_anchors = contents.sparkSession.sparkContext.broadcast(
        np.sort(top_anchors.toArrow()["anchor"].to_numpy())
    )

    postings = contents.mapInArrow(
        partial(_bucket_segments, length, anchor_length, common_anchors, n_buckets),
        "bucket bigint, anchor array<bigint>, common array<boolean>, doc_id array<bigint>, start array<int>, "
        "windows array<int>",
    )
    return postings.groupBy("bucket").applyInArrow(
        _match_anchors, "doc_id bigint, start int, windows int, key bigint"
    )


def _compute_window_anchors(data: bytes, length: int, anchor_length: int) -> np.ndarray:
    anchors = np.empty(len(data) - length + 1, np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    ngrams_per_window = length - anchor_length + 1
    for block_start in range(0, len(anchors), _WINDOWS_PER_BLOCK):
        block = uint64_view[
            block_start : block_start + _WINDOWS_PER_BLOCK + length - 8
        ].copy()
        min_hashes = 0
        for step in (*range(0, anchor_length - 8, 8), anchor_length - 8):
            min_hashes = combine_hashes(
                min_hashes, block[step : len(block) - (anchor_length - 8) + step]
            )
        span = 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        anchors[block_start : block_start + _WINDOWS_PER_BLOCK] = min_hashes
    return anchors


def _sample_anchors(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "content"):
        anchors = split_into_segments(
            chunk["content"].to_pylist(), length, anchor_length
        ).anchors
        yield pa.record_batch({"anchor": anchors[::_COUNTING_STEP]})


def _bucket_segments(
    length: int,
    anchor_length: int,
    common_anchors: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's segments into one row per anchor bucket."""
    search_common = partial(np.searchsorted, common_anchors.value)
    for chunk in iter_chunks(batches, "content"):
        segments = split_into_segments(
            chunk["content"].to_pylist(), length, anchor_length
        )
        doc_ids = chunk["doc_id"].to_numpy()[segments.texts]
        is_common = search_common(segments.anchors, "left") < search_common(
            segments.anchors, "right"
        )
        salts = combine_hashes(
            doc_ids.view(np.uint64), segments.starts.view(np.uint64)
        ).view(np.int64)
        buckets = np.where(is_common, salts, segments.anchors) % n_buckets

        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        bucket_starts = find_run_starts(buckets[order])
        columns = {
            "anchor": segments.anchors,
            "common": is_common,
            "doc_id": doc_ids,
            "start": segments.starts.astype(np.int32),
            "windows": segments.windows.astype(np.int32),
        }
        list_columns = {
            name: to_list_array(np.append(bucket_starts, len(order)), values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": buckets[order[bucket_starts]], **list_columns})


def _match_anchors(bucket: pa.Table) -> pa.Table:
    segments = {
        name: pc.list_flatten(bucket[name]).to_numpy()
        for name in bucket.column_names
        if name != "bucket"
    }
    order = np.argsort(segments["anchor"])
    anchors = segments["anchor"][order]
    doc_ids = segments["doc_id"][order]
    run_starts = find_run_starts(anchors)
    counts = np.diff(run_starts, append=len(order))

    min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    is_common = segments["common"][order[run_starts]]
    is_shared = is_common | (min_doc_ids != np.maximum.reduceat(doc_ids, run_starts))
    shared_indices = order[np.repeat(is_shared, counts)]
    keys = np.repeat(
        np.where(is_common, anchors[run_starts], min_doc_ids)[is_shared],
        counts[is_shared],
    )
    return pa.table(
        {
            **{
                name: segments[name][shared_indices]
                for name in ("doc_id", "start", "windows")
            },
            "key": keys,
        }
    )

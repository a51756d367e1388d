"""Cluster near-duplicate documents using an exact metric-space Jaccard join on word shingles.

Unrelated texts are all at distance 1 from each other and from every pivot, so pivots sampled from the whole corpus
would not partition it. The initial regions are therefore derived from the shingles, in three lossless steps:

1. Deduplicate identical sets, representing each by its earliest document.
2. Prune sets that have too many shingles found in no other set to reach the similarity threshold.
3. Apply prefix filtering: two matching sets must share one of the rarest few shingles of each. For each such shingle,
   a set is assigned to the region of the earliest set that contains it.

``metric_join`` then finds the edges within those regions. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.llm.batches import (
    Words,
    iter_chunks,
    expand_ranges,
    combine_hashes,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from tickfolio.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    integer_divide,
    exclude_doc_ids,
)
from tickfolio.llm.metric_join import DEFAULT_REGION_ITEMS, find_spanning_links
from tickfolio.llm.sharing import use_small_batches
from tickfolio.llm.staging import ScratchTables, broadcast_if_small, scratch_space
from tickfolio.operators.components import connected_components
from tickfolio.operators.skew import HotKeys
from tickfolio.workspace import materialize

# Step 2 probes a fraction of the hash range: this factor times the fraction of shingles that a match may lack.
_PROBE_MARGIN = Fraction(3, 2)


def near_duplicate_classes(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_items: int = DEFAULT_REGION_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    A document's set holds its distinct n-grams of ``width`` words, split on ASCII whitespace with A to Z lowercased;
    a shorter text is a single shingle. Two documents match if their exact Jaccard similarity is at least ``threshold``.
    A null or blank text has no shingles and matches nothing. Null and duplicate ids are handled by
    ``deduplicate_by_id``, and empty input returns no rows. ``region_items`` controls task size and never affects the
    result.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    use_small_batches(documents.sparkSession)
    texts = select_document_texts(documents)
    with scratch_space(documents.sparkSession, "near-duplicates") as scratch:
        profiles = scratch.store(
            texts.mapInArrow(
                partial(
                    _iter_shingle_profiles,
                    width,
                    min(_PROBE_MARGIN * (1 - min_similarity), 1),
                ),
                "doc_id bigint, n_shingles bigint, digest binary, probes array<bigint>",
            )
        )
        distinct_sets = profiles.groupBy("digest", "n_shingles")
        set_counts = scratch.store(
            distinct_sets.agg(F.min("doc_id").alias("id"), F.count("*").alias("count"))
        )
        probes = distinct_sets.agg(
            F.min("doc_id").alias("id"), F.first("probes").alias("probes")
        )
        # The empty set matches nothing, but it may well be the hottest key.
        non_empty_sets = set_counts.filter(F.col("n_shingles") > 0)

        candidate_ids = scratch.store(
            _filter_candidate_documents(non_empty_sets, probes, min_similarity)
        )
        candidates = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        shingle_sets = scratch.store(
            candidates.mapInArrow(
                partial(_iter_shingle_set_batches, width),
                "id bigint, items array<bigint>",
            )
        )
        members = _assign_initial_regions(
            shingle_sets, non_empty_sets, min_similarity, scratch
        ).join(shingle_sets, "id")
        edges = scratch.store(
            find_spanning_links(
                members, min_similarity, scratch, region_items
            ).distinct()
        )

        components = connected_components(edges, "id", "other").withColumnRenamed(
            "node", "id"
        )
        clusters = non_empty_sets.join(components, "id", "left").select(
            "digest", "id", "component"
        )
        return materialize(
            HotKeys.from_counts(set_counts, "digest")
            .join(profiles, clusters, spread_by="doc_id", how="left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("component", "id", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the earliest document in each cluster from ``near_duplicate_classes``, preserving all columns."""
    clusters = near_duplicate_classes(documents, width, threshold)
    return exclude_doc_ids(
        deduplicate_by_id(documents),
        clusters.filter(F.col("doc_id") != F.col("component_id")),
    )


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's ``n_shingles`` that a matching set can lack."""
    return integer_divide(
        F.col("n_shingles") * (threshold.denominator - threshold.numerator),
        threshold.denominator,
    )


def _filter_candidate_documents(
    set_sizes: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` of each set whose probed shingles do not rule out a match.

    Whether a shingle is probed depends only on its hash, so a shingle probed just once appears in no other set.
    """
    by_shingle = probes.select("id", F.explode("probes").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    ).filter(F.col("holders") == 1)
    singleton_counts = set_sizes.select("id", "n_shingles").join(
        singletons.groupBy("id").count(), "id", "left"
    )
    return singleton_counts.filter(
        F.coalesce("count", F.lit(0)) <= _max_missing_shingles(threshold)
    ).select(F.col("id").alias("doc_id"))


def _assign_initial_regions(
    shingle_sets: DataFrame,
    set_sizes: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``region``, ``id`` and ``centrality`` such that any two matching sets share a region.

    Centrality increases with the average document frequency of a set's shingles.
    """
    postings = shingle_sets.select("id", F.explode("items").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("id").alias("region")
    )
    shared_shingles = scratch.store(shared_shingles.filter(F.col("count") > 1))

    # All sets use the same shingle order: singletons first, then by document frequency and earliest containing set.
    # The overlap of two sets is bounded by the number of shingles remaining from their first shared one onward.
    set_window = Window.partitionBy("id")
    size = F.col("n_shingles")
    remaining = F.col("remaining")
    members = scratch.store(
        HotKeys.from_counts(shared_shingles, "shingle")
        .join(postings, shared_shingles, spread_by="id")
        .groupBy("id", "count", "region")
        .agg(F.count("*").alias("shingles"))
        .join(set_sizes.select("id", "n_shingles"), "id")
        .withColumn(
            "remaining",
            F.sum("shingles").over(
                set_window.orderBy(F.desc("count"), F.desc("region"))
            ),
        )
        .withColumn(
            "centrality",
            F.sum(F.col("shingles") * F.col("count")).over(set_window) / size,
        )
        .filter(size - remaining <= _max_missing_shingles(threshold))
        .groupBy("id", "region", "n_shingles", "centrality")
        .agg(F.max(remaining).alias("remaining"))
    )
    regions = members.groupBy("region").agg(
        F.count("*").alias("count"), F.min(size).alias("smallest")
    )
    regions = scratch.store(regions.filter(F.col("count") > 1))
    can_match = (
        size + F.col("smallest") - remaining
    ) * threshold.numerator <= remaining * threshold.denominator
    candidates = HotKeys.from_counts(regions, "region").join(
        members, broadcast_if_small(regions), spread_by="id"
    )
    return candidates.filter(can_match).select("region", "id", "centrality")


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle width still produces a shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    hashes = 0
    for offset in range(width):
        hashes = combine_hashes(hashes, padded[offset : len(padded) - width + offset])

    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]


def _sets_to_list_array(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(np.array([len(shingles) for shingles in shingle_sets])),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _iter_shingle_profiles(
    width: int, probed_share: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_probe_hash = np.uint64(int(probed_share * (2**64 - 1)))
    for chunk in iter_chunks(batches):
        shingle_sets = _compute_shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "probes": _sets_to_list_array(
                    [shingles[shingles <= max_probe_hash] for shingles in shingle_sets]
                ),
            }
        )


def _iter_shingle_set_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            {
                "id": chunk["doc_id"],
                "items": _sets_to_list_array(
                    _compute_shingle_sets(chunk["text"], width)
                ),
            }
        )

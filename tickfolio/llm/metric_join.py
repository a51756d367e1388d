"""Exact set similarity join using recursive Voronoi partitioning under the Jaccard distance.

A few members of each region are chosen as pivots, and every other member is assigned to its nearest pivot's cell. By
the triangle inequality, a member can have a match in another cell only if that cell's pivot is at most twice the join
radius further away, so it is replicated to just those cells. The cells become the next iteration's regions. See Jacox
and Samet, "Metric Space Similarity Joins" (2008), and Silva and Reed, "Exploiting MapReduce-Based Similarity Joins"
(2012).

Regions too large for one task are partitioned by Spark, and the rest within a task. Only connectivity is needed, so
members already known to be connected are not compared; a large cluster of near-duplicates therefore takes linear time.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.llm.batches import expand_ranges, lengths_to_offsets
from tickfolio.llm.staging import ScratchTables, broadcast_if_small
from tickfolio.operators.skew import union_all

DEFAULT_REGION_ITEMS = 2**19

_MEMBER_COLUMNS = ("region", "id", "items", "centrality")
_NUM_PIVOTS = 8
# Cells overlap, so a region is split only if its cells contain at most this fraction of its candidate pairs.
_MAX_CELL_FRACTION = 0.75
# Small sets count as this many items, which bounds a task's row count as well as its memory.
_MIN_WEIGHT = 512
# Widens the replication windows so that rounding errors never drop a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def find_spanning_links(
    members: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
    region_items: int = DEFAULT_REGION_ITEMS,
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connectivity as all within-region pairs that meet ``threshold``.

    ``members`` has a bigint ``region``, a bigint ``id``, a non-empty array of distinct ``items`` and a ``centrality``
    score used to rank pivot candidates. Each task processes about ``region_items`` items at a time and emits fewer
    edges than it has members.
    """
    edge_dfs, task_dfs = [], []
    while True:
        members = scratch.store(members.select(*_MEMBER_COLUMNS))
        oversized = members.groupBy("region").agg(
            _count_required_blocks(F.lit(True), region_items).alias("shares")
        )
        oversized = scratch.store(oversized.filter(F.col("shares") > 1))
        if oversized.isEmpty():
            task_dfs.append(members.withColumn("label", F.col("id")))
            break
        oversized = broadcast_if_small(oversized)
        task_dfs.append(
            members.join(oversized, "region", "left_anti").withColumn(
                "label", F.col("id")
            )
        )

        assigned = scratch.store(_place(members.join(oversized, "region"), threshold))
        edge_dfs.append(assigned.select("id", F.col("label").alias("other")))
        assigned = assigned.join(
            broadcast_if_small(scratch.store(_evaluate_region_splits(assigned))),
            "region",
        )
        task_dfs.append(
            _build_block_pairs(
                assigned.filter(~F.col("divides")), region_items, scratch
            )
        )
        cells = assigned.filter("divides").withColumn("cell", F.explode("cells"))
        members = cells.withColumn("region", F.xxhash64("region", "cell"))

    regions = union_all(task_dfs).groupBy("region")
    edge_dfs.append(
        regions.applyInArrow(
            lambda region: _join_region(region, threshold), "id bigint, other bigint"
        )
    )
    return union_all(edge_dfs).filter(F.col("id") != F.col("other"))


def _count_required_blocks(condition: Column, region_items: int) -> Column:
    """Return the number of task-sized blocks needed for a group's members that satisfy ``condition``."""
    weight = F.least(
        F.greatest(F.size("items"), F.lit(_MIN_WEIGHT)), F.lit(region_items)
    )
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / region_items)


def _place(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each member its ``cells`` and set ``label`` to the id of a pivot it is connected to, if any."""

    def compare_to_pivot(items: Column, pivot: Column) -> Column:
        intersection_size = F.size(F.array_intersect(items, pivot["items"])).cast(
            "bigint"
        )
        total_size = F.size(items) + F.size(pivot["items"])
        return F.struct(
            intersection_size.alias("shared"),
            total_size.alias("both"),
            pivot["label"].alias("label"),
        )

    def get_min_matching_label(comparisons: Column) -> Column:
        def meets_threshold(pair: Column) -> Column:
            return (
                pair["shared"] * threshold.denominator
                >= (pair["both"] - pair["shared"]) * threshold.numerator
            )

        return F.array_min(F.filter(comparisons, meets_threshold)["label"])

    def relabel_pivot(pivot: Column) -> Column:
        pivot_comparisons = F.transform(
            "pivots", lambda other: compare_to_pivot(pivot["items"], other)
        )
        return pivot.withField("label", get_min_matching_label(pivot_comparisons))

    row_hash = F.xxhash64("id", "region")
    pivots = (
        members.groupBy("region", "shares", F.pmod(row_hash, _NUM_PIVOTS))
        .agg(
            F.max_by(
                F.struct(F.col("id").alias("label"), "items"),
                F.struct("centrality", row_hash),
            ).alias("pivot")
        )
        .groupBy("region", "shares")
        .agg(F.sort_array(F.collect_list("pivot")).alias("pivots"))
        .select(
            "region", "shares", F.transform("pivots", relabel_pivot).alias("pivots")
        )
        .select(
            "region",
            "pivots",
            F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        )
    )
    member_comparisons = F.transform(
        "pivots", lambda pivot: compare_to_pivot(F.col("items"), pivot)
    )
    min_distance = F.array_min("distances")
    candidate_cells = F.sequence(
        F.lit(0), F.array_position("distances", min_distance).cast("int") - 1
    )
    cells = F.filter(
        candidate_cells,
        lambda cell: F.get("distances", cell) - min_distance
        <= _window_width(threshold),
    )
    return (
        members.withColumn("share", F.pmod(row_hash, "shares"))
        .join(pivots, ["region", "share"])
        .select(*_MEMBER_COLUMNS, member_comparisons.alias("compared"))
        .withColumn(
            "distances",
            F.transform(
                "compared", lambda x: 1 - x["shared"] / (x["both"] - x["shared"])
            ),
        )
        .select(
            *_MEMBER_COLUMNS,
            get_min_matching_label(F.col("compared")).alias("label"),
            cells.alias("cells")
        )
    )


def _evaluate_region_splits(assigned: DataFrame) -> DataFrame:
    """Return whether each region is worth splitting (``divides``) and the label of its largest cluster (``crowd``)."""
    cell_sizes = [
        F.count_if(F.array_contains("cells", cell)) for cell in range(_NUM_PIVOTS)
    ]
    should_split = (
        sum(size**2 for size in cell_sizes) <= _MAX_CELL_FRACTION * F.count("*") ** 2
    )
    return assigned.groupBy("region").agg(
        should_split.alias("divides"),
        F.mode("label", deterministic=True).alias("crowd"),
    )


def _build_block_pairs(
    assigned: DataFrame, region_items: int, scratch: ScratchTables
) -> DataFrame:
    """Build the block pairs for a block nested-loop join of regions that pivots cannot split effectively.

    Blocks of the largest cluster are already connected, so they are not paired with each other.
    """
    assigned = assigned.withColumn(
        "loose", ~F.coalesce(F.col("label") == F.col("crowd"), F.lit(False))
    )
    outside_cluster = F.col("loose")
    n_outside_blocks = F.col("n_loose")
    n_cluster_blocks = F.col("n_crowded")
    block_counts = assigned.groupBy("region").agg(
        _count_required_blocks(outside_cluster, region_items).alias("n_loose"),
        _count_required_blocks(~outside_cluster, region_items).alias("n_crowded"),
    )
    row_hash = F.xxhash64("id")
    return (
        assigned.join(
            broadcast_if_small(
                scratch.store(block_counts.filter(n_outside_blocks > 0))
            ),
            "region",
        )
        .withColumn(
            "share",
            F.when(outside_cluster, F.pmod(row_hash, n_outside_blocks)).otherwise(
                n_outside_blocks + F.pmod(row_hash, n_cluster_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_outside_blocks
                    + F.when(outside_cluster, n_cluster_blocks).otherwise(0)
                    - 1,
                )
            ),
        )
        .withColumn(
            "region",
            F.xxhash64(
                "region", F.least("share", "partner"), F.greatest("share", "partner")
            ),
        )
        .select(*_MEMBER_COLUMNS, F.coalesce("label", "id").alias("label"))
    )


def _window_width(threshold: Fraction) -> float:
    return 2 * float(1 - threshold) + _FLOAT_TOLERANCE


def _join_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    """Run the recursive similarity join within a single task. Members with the same label start out connected."""
    sizes = pc.list_value_length(region["items"]).to_numpy().astype(np.int64)
    unique_items, item_codes = np.unique(
        pc.list_flatten(region["items"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    components = np.unique(region["label"].to_numpy(), return_inverse=True)[1]

    def iter_intersection_sizes(
        pivots: np.ndarray, members: np.ndarray
    ) -> Iterator[np.ndarray]:
        member_items = item_codes[expand_ranges(offsets[members], sizes[members])]
        for pivot in pivots:
            in_pivot = np.zeros(len(unique_items), np.int32)
            in_pivot[item_codes[offsets[pivot] : offsets[pivot + 1]]] = 1
            yield np.add.reduceat(
                in_pivot[member_items],
                lengths_to_offsets(sizes[members])[:-1],
                dtype=np.int64,
            )

    pending = [np.argsort(-region["centrality"].to_numpy())]
    while pending:
        members = pending.pop()
        # Each pivot is compared with all members and then removed, so stop once only the largest component remains.
        outside_largest = members[
            components[members] != np.bincount(components[members]).argmax()
        ]
        if not len(outside_largest):
            continue
        pivots = np.union1d(members[:1], outside_largest[: _NUM_PIVOTS - 1])
        intersection = np.stack(list(iter_intersection_sizes(pivots, members)))
        union = sizes[pivots, None] + sizes[members] - intersection
        for is_match in (
            intersection * threshold.denominator >= union * threshold.numerator
        ):
            to_merge = components[members[is_match]]
            components[np.isin(components, to_merge)] = to_merge.min()
        non_pivot = ~np.isin(members, pivots)
        pending += _partition_by_pivots(
            members[non_pivot],
            1 - intersection[:, non_pivot] / union[:, non_pivot],
            threshold,
        )

    ids = region["id"].to_numpy()
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, components, ids)
    return pa.table({"id": ids, "other": min_ids[components]})


def _partition_by_pivots(
    members: np.ndarray, distances: np.ndarray, threshold: Fraction
) -> list[np.ndarray]:
    """Return each pivot's cell with its replication window, or a single region if splitting is not worthwhile.

    A cross-cell pair needs to be compared only once, so members are replicated only to lower-numbered cells.
    """
    candidate_cells = np.arange(len(distances))[:, None] <= distances.argmin(axis=0)
    cells = candidate_cells & (
        distances - distances.min(axis=0) <= _window_width(threshold)
    )
    if (cells.sum(axis=1) ** 2).sum() > _MAX_CELL_FRACTION * len(members) ** 2:
        return [members]
    return [members[cell] for cell in cells if cell.sum() > 1]

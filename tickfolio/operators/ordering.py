"""Window functions and ranking for ordered groups that are too large for a single task.

A standard window sorts each group in one task. Here, large groups are first range-partitioned into
slices, with boundaries taken from a hash-based sample of their rows. Each slice is computed separately,
using lookback rows or rank offsets from preceding slices. Results do not depend on the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickfolio.operators.skew import MAX_SHARDS, shard_size
from tickfolio.workspace import materialize

# Oversample and use every eighth sampled row as a boundary to keep slice sizes roughly equal.
_SAMPLES_PER_SLICE = 8
_MAX_SAMPLE_HASH = 2**63 - 1
_SLICE = "_slice"


@dataclass(frozen=True)
class _Slices:
    """Up to MAX_SHARDS slice boundaries, stored as a sorted array literal of (key, order) structs."""

    cuts: Column
    cut_count: int
    position: Column
    is_long: Column

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        id_cols: Sequence[str],
    ) -> "_Slices | None":
        slice_size = shard_size(df)
        if slice_size is None:
            return None
        stride = min(_SAMPLES_PER_SLICE, slice_size)
        row_hash = F.shiftrightunsigned(F.xxhash64(*id_cols), 1)
        sample = (
            df.filter(row_hash <= _MAX_SAMPLE_HASH // slice_size * stride)
            .orderBy(row_hash)
            .limit(MAX_SHARDS * stride)
        )

        sort_key = F.struct(*key_cols, *order_cols)
        group_hash = F.xxhash64(*key_cols)
        sorted_keys = F.sort_array(F.collect_list(sort_key))
        bounds = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
        skewed = (
            sample.groupBy(group_hash.alias("group"))
            .agg(bounds.alias("cuts"))
            .filter(F.size("cuts") > 1)
        )

        all_bounds = F.sort_array(F.flatten(F.collect_list("cuts")))
        groups, bounds_json, count = skewed.agg(
            F.collect_list("group"), F.to_json(all_bounds), F.size(all_bounds)
        ).first()
        if not groups:
            return None
        bounds_literal = F.from_json(F.lit(bounds_json), skewed.schema["cuts"].dataType)
        return cls(bounds_literal, count, sort_key, group_hash.isin(groups))

    def number(self) -> Column:
        """Count the boundaries at or before the row using binary search. Returns 0 for unsliced groups."""

        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(self.cuts, index + step - 1) <= self.position, step
            ).otherwise(0)

        steps = F.lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )
        return F.when(self.is_long, F.aggregate(steps, F.lit(0), advance)).otherwise(0)


def apply_trailing_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    tie_break: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window)``, whose window functions may read at most ``lookback`` preceding rows.

    The window is partitioned by ``key_cols`` and ordered by ``order_cols``, then ``tie_break``, which must
    uniquely identify a row. Without a tie-breaker, the ordering is assumed to be a date that is unique
    within each group, so group size is bounded by the number of dates and no slicing is needed.
    """
    sort_cols = [*order_cols, *tie_break]
    slices = _Slices.find(df, key_cols, sort_cols, tie_break) if tie_break else None
    if slices is None:
        return transform(df, Window.partitionBy(*key_cols).orderBy(*sort_cols))

    slice_window = Window.partitionBy(*key_cols, _SLICE)
    sliced = materialize(df.withColumn(_SLICE, slices.number()))
    # A slice may hold just one row, so copy a row with `_age` rows after it to the next `lookback - _age` slices.
    target_slices = F.sequence(
        F.col(_SLICE) + 1, F.col(_SLICE) + lookback - F.col("_age")
    )
    lookback_rows = (
        sliced.filter(slices.is_long)
        .withColumn(
            "_age", F.row_number().over(slice_window.orderBy(*map(F.desc, sort_cols)))
        )
        .filter(F.col("_age") <= lookback)
        .withColumn("_age", F.col("_age") - 1)
        .withColumn(_SLICE, F.explode(target_slices))
    )
    result = transform(
        sliced.unionByName(lookback_rows, allowMissingColumns=True),
        slice_window.orderBy(*sort_cols),
    )
    return result.filter(F.col("_age").isNull()).drop(_SLICE, "_age")


def with_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column,
    id_col: str,
    name: str = "rank",
) -> DataFrame:
    """Rank rows within each key by ``order_by``, ascending; ties share the lowest rank.

    ``df`` is scanned up to three times, so materialize it first if it is expensive to compute.
    """
    scored = df.withColumn("_score", order_by)
    slices = _Slices.find(scored, key_cols, ["_score"], [*key_cols, id_col])
    if slices is None:
        return df.withColumn(
            name,
            F.rank()
            .over(Window.partitionBy(*key_cols).orderBy(order_by))
            .cast("bigint"),
        )

    # Rows equal to a boundary form an odd-numbered slice. They share one rank and need not be
    # co-located, so even a very large tie stays distributed across tasks.
    on_boundary = F.get(slices.cuts, F.col(_SLICE) - 1).eqNullSafe(slices.position)
    sliced = scored.withColumn(_SLICE, slices.number()).withColumn(
        _SLICE, 2 * F.col(_SLICE) - on_boundary.cast("int")
    )
    slice_window = Window.partitionBy(
        *key_cols, _SLICE, F.when(F.col(_SLICE).bitwiseAND(1) == 1, F.col(id_col))
    )

    # At most three offset rows per boundary, so the broadcast size is bounded.
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_key = F.struct(*key_cols)
    offsets = (
        sliced.filter(slices.is_long)
        .groupBy(group_key.alias("_group"), _SLICE)
        .count()
        .select(
            "_group", _SLICE, F.sum("count").over(preceding_slices).alias("_offset")
        )
    )
    rank = F.coalesce("_offset", F.lit(0)) + F.rank().over(
        slice_window.orderBy("_score")
    )
    joined = sliced.withColumn("_group", group_key).join(
        F.broadcast(offsets), ["_group", _SLICE], "left"
    )
    return joined.select(*df.columns, rank.alias(name))

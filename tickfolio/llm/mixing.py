"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks with a fixed number of documents. The mix is a sequence of slots holding
one block each. Block k (zero-based) of a source with proportion w is released at slot floor(k / w) and is due before
slot ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline. This meets every
deadline, so after any t slots a source's block count differs from w * t by less than one (Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation", 1996). With integer weights the schedule is
periodic, so one period is computed, in segments distributed across tasks, and each block's slot is derived from it.

Scheduling operates on *lanes*. Sources of equal weight may share a lane, whose weight is the sum of theirs and whose
slots they take round-robin. A block's window in the lane lies inside its per-source window, so each source keeps its
fairness bound. Weights that sum to n have fewer than sqrt(2 * n) distinct values, regardless of the number of sources.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfolio.llm.corpus import deduplicate_by_id, integer_divide, exclude_doc_ids
from tickfolio.llm.staging import broadcast_if_small
from tickfolio.workspace import materialize

# A longer period is allowed only if the mix has at least that many slots.
MAX_PERIOD = 2**15

# Row numbers are assigned across this many buckets in parallel, so no single task sorts an entire large source.
_NUM_BUCKETS = 1024
_MIN_SEGMENT_LENGTH = 512


@dataclass(frozen=True)
class Mix:
    """Mix configuration: integer ``weights`` by source, total length in ``slots``, and documents per block.

    ``others`` is a DataFrame with the ``source`` and ``weight`` of any number of additional sources. The weight under
    the key None is shared by all sources without their own weight and by documents with a null source.
    """

    weights: Mapping[str | None, int]
    slots: int
    block_size: int = 8
    others: DataFrame | None = None

    def __post_init__(self) -> None:
        if (
            min([*self.weights.values(), self.block_size]) < 1
            or min(self.quotas, default=0) < 1
        ):
            raise ValueError("a mix needs weights and a block size, each of at least 1")
        if sum(self.quotas) > max(MAX_PERIOD, self.slots):
            raise ValueError(
                f"round the weights so that they add up to at most {max(MAX_PERIOD, self.slots)}"
            )

    @cached_property
    def lanes(self) -> list[tuple[int, int]]:
        """(source weight, source count) per lane: one per ``weights`` entry, then one per weight in ``others``."""
        shared_lanes = (
            []
            if self.others is None
            else self.others.groupBy("weight").count().collect()
        )
        return [(weight, 1) for weight in self.weights.values()] + sorted(
            map(tuple, shared_lanes), reverse=True
        )

    @property
    def quotas(self) -> list[int]:
        """The number of slots each lane receives in the shortest period."""
        divisor = math.gcd(*(weight for weight, _ in self.lanes)) or 1
        return [weight // divisor * lane_size for weight, lane_size in self.lanes]

    @classmethod
    def balanced(
        cls,
        documents: DataFrame,
        cap: float = 2.0,
        block_size: int = 8,
        named: int = 255,
    ) -> "Mix":
        """Build a mix of all sources, each capped at ``cap`` times the average source size and rounded up to blocks.

        A source's weight is the number of blocks it contributes. The ``named`` largest sources go in ``weights`` and
        the rest stay in a DataFrame. Documents with a null source are excluded from the average and are all kept.
        """
        source_counts = materialize(
            deduplicate_by_id(documents.select("doc_id", "source"))
            .groupBy("source")
            .count()
        )
        n_sources, n_documents = (
            source_counts.dropna().agg(F.count("*"), F.sum("count")).first()
        )
        max_documents = F.when(
            F.col("source").isNotNull(),
            cap * n_documents / n_sources if n_sources else 0,
        )
        weighted = source_counts.withColumn(
            "weight", F.ceil(F.least("count", max_documents) / block_size)
        )
        weight_if_null_source = F.when(F.col("source").isNull(), F.col("weight"))
        total_weight, null_source_weight = weighted.agg(
            F.sum("weight"), F.sum(weight_if_null_source)
        ).first()
        if not total_weight:
            return cls({None: 1}, 1, block_size)

        weights = dict(
            weighted.dropna()
            .orderBy(F.desc("count"), "source")
            .select("source", "weight")
            .take(named)
        )
        others = (
            weighted.dropna()
            .filter(_source_lane_index(list(weights)).isNull())
            .select("source", "weight")
        )
        if null_source_weight:
            weights[None] = null_source_weight
        return cls(
            weights, total_weight, block_size, others if n_sources > named else None
        )


def schedule_sources(documents: DataFrame, mix: Mix, seed: int = 0) -> DataFrame:
    """Return each ``doc_id`` and ``source`` with its ``block`` and the block's ``release``, ``deadline`` and ``slot``.

    ``position`` orders the documents in the mix, and ``selected`` is true if the slot falls within the mix. An
    exhausted source leaves its later slots empty; documents are never repeated. A source without a weight gets nulls
    and is not selected. Deadline ties are broken by the order of the weights. Document text is ignored, null and
    duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    """
    quotas, period = mix.quotas, sum(mix.quotas)
    lane_docs = _with_lanes(
        deduplicate_by_id(documents.select("doc_id", "source")), mix, seed
    )
    quota = F.get(_bigint_array_literal(quotas), "lane")
    lane_size = F.get(
        _bigint_array_literal([lane_size for _, lane_size in mix.lanes]), "lane"
    )
    block = F.col("block")
    source_quota = integer_divide(quota, lane_size)
    lane_block = block * lane_size + F.col("member")
    slot = integer_divide(lane_block, quota) * period + F.col("offset")
    return (
        _assign_shuffled_row_numbers(lane_docs, ["lane", "member"], "doc_id", seed)
        .withColumn("block", integer_divide(F.col("number"), mix.block_size))
        .withColumn("turn", lane_block % quota)
        .join(
            broadcast_if_small(_schedule_period(documents.sparkSession, quotas)),
            ["lane", "turn"],
            "left",
        )
        .select(
            "doc_id",
            "source",
            "block",
            integer_divide(block * period, source_quota).alias("release"),
            integer_divide((block + 1) * period + source_quota - 1, source_quota).alias(
                "deadline"
            ),
            slot.alias("slot"),
            (slot * mix.block_size + F.col("number") % mix.block_size).alias(
                "position"
            ),
            F.coalesce(slot < mix.slots, F.lit(False)).alias("selected"),
        )
    )


def select_mix(
    documents: DataFrame, mix: Mix, seed: int = 0, order_folder: str | None = None
) -> DataFrame:
    """Return the documents selected by ``schedule_sources``, with all their columns.

    The result is unordered to avoid shuffling document text for a sort. Instead, each selected ``doc_id`` and its
    ``position`` is written as Parquet to ``order_folder``, if given, so a token file reader can fetch the documents in
    order. The folder must not already exist.
    """
    deduplicated = deduplicate_by_id(documents)
    schedule = materialize(
        schedule_sources(deduplicated, mix, seed).select(
            "doc_id", "position", "selected"
        )
    )
    if order_folder is not None:
        schedule.filter("selected").drop("selected").orderBy("position").write.parquet(
            order_folder
        )
    return exclude_doc_ids(deduplicated, schedule.filter(~F.col("selected")))


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _with_lanes(documents: DataFrame, mix: Mix, seed: int) -> DataFrame:
    """Add the ``lane`` of each document's source and the source's index within that lane (``member``)."""
    sources = list(mix.weights)
    lane_docs = documents.withColumns(
        {"lane": _source_lane_index(sources), "member": F.lit(0).cast("bigint")}
    )
    if mix.others is None:
        return lane_docs

    shared_weights = _bigint_array_literal(
        [weight for weight, _ in mix.lanes[len(sources) :]]
    )
    shared_lane = (
        F.array_position(shared_weights, F.col("weight")) - 1 + len(sources)
    ).cast("int")
    lane_lookup = _assign_shuffled_row_numbers(
        mix.others.select("source", shared_lane.alias("shared")),
        ["shared"],
        "source",
        seed,
    )
    lane_lookup = materialize(lane_lookup.select("source", "shared", "number"))
    # Sources listed in the weights bypass the join, where a very large one would skew a partition.
    is_listed = (
        F.col("source").isNull()
        | _source_lane_index(
            [source for source in sources if source is not None]
        ).isNotNull()
    )
    unlisted = lane_docs.filter(~is_listed).join(
        broadcast_if_small(lane_lookup), "source", "left"
    )
    unlisted = unlisted.withColumns(
        {"lane": F.coalesce("shared", "lane"), "member": F.coalesce("number", "member")}
    )
    return lane_docs.filter(is_listed).unionByName(unlisted.select(lane_docs.columns))


def _source_lane_index(sources: Sequence[str | None]) -> Column:
    """Return the index of each row's source in ``sources``, falling back to the index of None, or else null."""
    index = (
        F.array_position(
            F.lit(sources).cast("array<string>"), F.col("source").cast("string")
        )
        - 1
    )
    default_index = sources.index(None) if None in sources else None
    return F.when(index >= 0, index).otherwise(default_index).cast("int")


def _assign_shuffled_row_numbers(
    df: DataFrame, group_cols: Sequence[str], key_col: str, seed: int
) -> DataFrame:
    """Add a zero-based row ``number`` per group, in an order determined only by the unique ``key_col`` and the seed."""
    row_hash = F.xxhash64(key_col, F.lit(seed))
    bucketed = df.withColumn("bucket", F.pmod(row_hash, _NUM_BUCKETS))
    bucket_cols = [*group_cols, "bucket"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    bucket_sizes = bucketed.groupBy(bucket_cols).count()
    offsets = materialize(
        bucket_sizes.select(
            *bucket_cols, (running_count - F.col("count")).alias("before")
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(bucket_cols).orderBy(row_hash, key_col)
    )
    numbered = bucketed.withColumn("in_bucket", bucket_row_number).join(
        broadcast_if_small(offsets), bucket_cols, "left"
    )
    return numbered.withColumn("number", F.col("before") + F.col("in_bucket") - 1)


def _schedule_period(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return the ``offset`` within a period for each ``lane`` and ``turn``, exactly matching sequential scheduling.

    The first pass schedules each segment independently, assuming no backlog of earlier blocks. One row per segment is
    collected to derive each lane's true turn count at the segment start, and a second pass reschedules from there.
    """
    period = sum(quotas)
    segment_length = max(_MIN_SEGMENT_LENGTH, math.isqrt(period))
    starts = range(0, period, segment_length)
    turns = [[0] * len(quotas)]
    if len(starts) > 1:
        released_counts = [
            [-(-start * quota // period) for quota in quotas] for start in starts[:-1]
        ]
        first_pass = _schedule_segments(
            spark, quotas, segment_length, released_counts
        ).select("start", "filled.turns")
        for start, first_pass_turns in sorted(first_pass.collect()):
            turns.append(
                _compute_turn_counts(
                    start + segment_length, quotas, turns[-1], first_pass_turns
                )
            )

    second_pass = _schedule_segments(spark, quotas, segment_length, turns)
    slots = second_pass.select(
        "start", "turns", F.posexplode_outer("filled.lanes").alias("step", "lane")
    )
    slots = slots.select(
        "start", "step", "lane", F.get("turns", "lane").alias("before")
    )
    turn = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("start", "lane").orderBy("step"))
        - 1
    )
    return materialize(
        slots.select(
            "lane", turn.alias("turn"), (F.col("start") + F.col("step")).alias("offset")
        )
    )


def _compute_turn_counts(
    end: int,
    quotas: Sequence[int],
    start_turns: Sequence[int],
    first_pass_turns: Sequence[int],
) -> list[int]:
    """Compute each lane's turn count at the ``end`` of a segment from its ``start_turns`` and ``first_pass_turns``.

    Backlogged blocks compete with those scheduled in the first pass, and those with the latest deadlines are deferred.
    """
    period = sum(quotas)
    last_deadlines = [
        (-(-turn * period // quotas[lane]), lane)
        for lane, turn in enumerate(first_pass_turns)
        if turn > start_turns[lane]
    ]
    deferred_lanes = {
        lane for _, lane in heapq.nlargest(sum(first_pass_turns) - end, last_deadlines)
    }
    return [
        turn - (lane in deferred_lanes) for lane, turn in enumerate(first_pass_turns)
    ]


def _schedule_segments(
    spark: SparkSession,
    quotas: Sequence[int],
    segment_length: int,
    turns: list[list[int]],
) -> DataFrame:
    """Schedule consecutive segments of ``segment_length`` slots, given each lane's ``turns`` so far at each ``start``.

    ``filled`` holds the ``turns`` at the segment's end and the ``lanes`` of its slots, null where no block is released.
    """
    period = sum(quotas)
    lane_quotas = _bigint_array_literal(quotas)

    def fill_slot(state: Column, offset: Column) -> Column:
        def get_released_block(turn: Column, lane: Column) -> Column:
            quota = F.get(lane_quotas, lane)
            deadline = integer_divide((turn + 1) * period + quota - 1, quota)
            block = F.struct(deadline.alias("deadline"), lane.alias("lane"))
            return F.when(integer_divide(turn * period, quota) <= offset, block)

        def advance_lane(state: Column, lane: Column) -> Column:
            updated_turns = F.transform(
                state["turns"],
                lambda turn, index: turn + index.eqNullSafe(lane).cast("int"),
            )
            return F.struct(
                updated_turns.alias("turns"),
                F.array_append(state["lanes"], lane).alias("lanes"),
            )

        # Aggregate over a single-element array so the chosen lane is evaluated once rather than once per source.
        return F.aggregate(
            F.array(
                F.array_min(F.transform(state["turns"], get_released_block))["lane"]
            ),
            state,
            advance_lane,
        )

    segments = spark.createDataFrame(
        pa.table(
            {
                "start": range(0, len(turns) * segment_length, segment_length),
                "turns": turns,
            }
        )
    )
    offsets = F.sequence(
        "start", F.least(F.col("start") + segment_length, F.lit(period)) - 1
    )
    initial_state = F.struct("turns", F.array().cast("array<int>").alias("lanes"))
    n_partitions = min(len(turns), spark.sparkContext.defaultParallelism)
    return segments.repartition(n_partitions).withColumn(
        "filled", F.aggregate(offsets, initial_state, fill_slot)
    )

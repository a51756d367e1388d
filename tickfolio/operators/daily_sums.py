"""Daily aggregation of portfolio holdings, the most expensive step of all history reports.

Joining holdings with daily rows and grouping by portfolio would shuffle one row per holding and
day. Instead, each asset's history is packed into arrays bounded by the calendar length. One row per
holding is shuffled to its portfolio's partition, then exploded and summed there. The partition
count scales with the data volume to keep memory per task bounded.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.operators.calendar import TradingCalendar
from tickfolio.operators.skew import HotKeys, shard_size

# A row with a packed history costs about as much as this many regular rows.
HISTORY_FAN_OUT = 16

# Memory budget per aggregation task, and the estimated sizes of one packed holding-day and one day's sums.
_BYTES_PER_TASK = 384 * 2**20
_HOLDING_DAY_BYTES = 16
_SUM_BYTES = 256

# Sum expressions per group. More would make the generated code too large to compile efficiently.
_SUMS_PER_BLOCK = 24

# Assumed history length when no calendar is provided.
_DEFAULT_HISTORY_DAYS = 500

# Expressions to sum, keyed by output column name.
Terms = Mapping[str, Column]

# Builds one day's terms from that day's array elements, passed by name. Elements before a history starts are null.
DailyTermsFn = Callable[..., Terms]


def pack_histories(series: DataFrame) -> DataFrame:
    """Return one row per ``asset_id``, with ``date`` and every other column collected into date-ordered arrays."""
    fields = ["date", *series.drop("asset_id", "date").columns]
    packed = series.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("history")
    )
    return packed.select(
        "asset_id", *(F.col("history")[name].alias(name) for name in fields)
    )


def attach_histories(
    holdings: DataFrame, series: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Join each holding with its asset's packed history, salting hot asset keys to mitigate skew.

    ``source`` is an optional, cheaper DataFrame to scan for hot keys instead of ``holdings``.
    """
    hot_assets = HotKeys.find(
        holdings if source is None else source, "asset_id", HISTORY_FAN_OUT
    )
    return hot_assets.join(
        holdings, pack_histories(series).hint("merge"), spread_by="portfolio_id"
    )


def _task_count(source: DataFrame, days: int, has_subgroups: bool) -> int | None:
    """Estimate the tasks needed to aggregate ``source``; return None if it is small enough to let Spark decide.

    Spark sizes tasks by compressed shuffle size, but these rows are dozens of times larger once unpacked.
    """
    if shard_size(source, HISTORY_FAN_OUT) is None:
        return None
    holdings, portfolios = source.agg(
        F.count("*"), F.approx_count_distinct("portfolio_id")
    ).first()
    total_bytes = days * (
        holdings * _HOLDING_DAY_BYTES
        + (holdings if has_subgroups else portfolios) * _SUM_BYTES
    )
    cores = source.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(total_bytes / _BYTES_PER_TASK / cores), 1)


def _repartition(
    df: DataFrame, num_partitions: int | None, *keys: str, by_range: bool = False
) -> DataFrame:
    repartition = df.repartitionByRange if by_range else df.repartition
    return (
        repartition(*keys)
        if num_partitions is None
        else repartition(num_partitions, *keys)
    )


def _sum_days(
    df: DataFrame, keys: Sequence[str], array_cols: Sequence[str], terms: Terms
) -> DataFrame:
    return (
        df.select(*df.drop("date").columns, F.posexplode("date").alias("day", "date"))
        .withColumns({name: F.col(name)[F.col("day")] for name in array_cols})
        .groupBy(*keys, "date")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )


def _sum_blocks(
    df: DataFrame,
    keys: Sequence[str],
    array_cols: Sequence[str],
    terms_fn: DailyTermsFn,
    calendar: TradingCalendar,
) -> DataFrame:
    """Sum blocks of days with one group lookup per block. Histories must end on the calendar's last day to align."""
    names = list(terms_fn(**{name: F.col(name) for name in array_cols}))
    steps = range(max(_SUMS_PER_BLOCK // len(names), 1))
    # ``start`` is the index of a block's first day in a history; it is negative if the history begins later.
    length = F.size(array_cols[0])
    start = F.col("start")
    block_starts = F.sequence(
        length - len(calendar.days), length - 1, F.lit(len(steps))
    )
    sum_exprs = (
        F.sum(term).alias(f"{name}_{step}")
        for step in steps
        for name, term in terms_fn(
            **{array: F.col(f"{array}_{step}") for array in array_cols}
        ).items()
    )
    day_structs = (
        F.struct(
            F.lit(step).alias("step"),
            *(F.col(f"{name}_{step}").alias(name) for name in names),
        )
        for step in steps
    )
    day_index = F.col("block") * len(steps) + F.col("step")
    return (
        df.select("*", F.posexplode(block_starts).alias("block", "start"))
        .withColumns(
            {
                f"{array}_{step}": F.get(array, start + step)
                for step in steps
                for array in array_cols
            }
        )
        .groupBy(*keys, "block")
        .agg(F.max(start).alias("start"), *sum_exprs)
        .select(*keys, "block", "start", F.inline(F.array(*day_structs)))
        .filter((start + F.col("step") >= 0) & (day_index < len(calendar.days)))
        .select(*keys, F.get(calendar.as_array(), day_index).alias("date"), *names)
    )


def sum_histories(
    histories: DataFrame,
    terms: Terms | DailyTermsFn,
    by: Sequence[str] = (),
    *,
    source: DataFrame,
    filled: TradingCalendar | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Sum ``terms`` per ``portfolio_id``, ``by`` columns and ``date``; the result is partitioned by portfolio.

    Terms are evaluated per holding and day, with each array column resolving to that day's element.
    Portfolios that are hot keys in ``source`` are aggregated in two stages: per shard, then overall.
    If ``filled`` is given, histories must be forward-filled to the end of that calendar. They are then
    shuffled without their dates, and ``terms`` must be a function of one day's elements. With
    ``in_order`` the result is sorted by portfolio and date, usually without an extra shuffle.
    """
    array_cols = [
        name
        for name, dtype in histories.dtypes
        if dtype.startswith("array") and name != "date"
    ]
    tasks = _task_count(
        source, _DEFAULT_HISTORY_DAYS if filled is None else len(filled.days), bool(by)
    )

    def explode_and_sum(df: DataFrame, *cols: str, by_range: bool = False) -> DataFrame:
        # Sorting keeps one portfolio's sums in the CPU cache while its holdings are aggregated.
        partitioned = _repartition(
            df, tasks, *cols, by_range=by_range
        ).sortWithinPartitions(*cols)
        keys = [*cols, *by]
        if filled is None:
            return _sum_days(partitioned, keys, array_cols, terms)
        return _sum_blocks(partitioned, keys, array_cols, terms, filled)

    hot_portfolios = HotKeys.find(source, "portfolio_id", HISTORY_FAN_OUT)
    if not hot_portfolios:
        sums = explode_and_sum(histories, "portfolio_id", by_range=in_order)
        return sums.sortWithinPartitions("portfolio_id", "date") if in_order else sums
    sharded = histories.filter(hot_portfolios.is_hot()).withColumn(
        "shard", hot_portfolios.shard("asset_id")
    )
    shard_sums = explode_and_sum(sharded, "portfolio_id", "shard")
    sums = explode_and_sum(
        histories.filter(~hot_portfolios.is_hot()), "portfolio_id"
    ).unionByName(
        _repartition(shard_sums, tasks, "portfolio_id")
        .groupBy("portfolio_id", *by, "date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in shard_sums.drop(
                    "portfolio_id", "shard", *by, "date"
                ).columns
            )
        )
    )
    if not in_order:
        return sums
    return _repartition(
        sums, tasks, "portfolio_id", "date", by_range=True
    ).sortWithinPartitions("portfolio_id", "date")


def sum_by_day(
    holdings: DataFrame,
    series: DataFrame,
    terms: Terms | DailyTermsFn,
    by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Join ``holdings`` with daily ``series`` on ``asset_id`` and apply ``sum_histories``, forwarding ``options``."""
    return sum_histories(
        attach_histories(holdings, series), terms, by, source=holdings, **options
    )

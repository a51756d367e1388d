"""Joins and aggregations that handle data skew.

Typical hot keys are a cash fund held by most portfolios, an index ticker that dominates the feeds,
or a portfolio that holds most assets. Adaptive query execution (AQE) splits a skewed key only in a
join between two plain shuffles. It cannot do so when one side is aggregated on the join key, and
it does not account for join fan-out. This module salts those joins.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.workspace import UNKNOWN_SIZE, estimate_input_bytes

ROWS_PER_SHARD_SETTING = "spark.tickfolio.rowsPerShard"
DEFAULT_ROWS_PER_SHARD = 100_000

# Any key outside the top MAX_HOT_KEYS accounts for under 0.05% of the rows and is joined unsalted.
MAX_HOT_KEYS = 2048
MAX_SHARDS = 8192

# Assumed fan-out for pairwise operations on rows with the same key.
PAIRING_FAN_OUT = 100

_TYPICAL_ROW_BYTES = 48
_SHARD = "_shard"


def shard_size(df: DataFrame, fan_out: int = 1) -> int | None:
    """Return the target rows per task for a single key, given that each row expands by a factor of ``fan_out``.

    Return None if the whole input fits in one shard, since skew detection would not be worth its cost.
    The size scales up for very large inputs, limiting the shard count to a small multiple of MAX_SHARDS.
    """
    configured_rows = int(
        df.sparkSession.conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD))
    )
    min_shard_rows = max(configured_rows // fan_out, 1)
    input_bytes = estimate_input_bytes(df)
    if input_bytes == UNKNOWN_SIZE:
        return min_shard_rows
    estimated_rows = input_bytes // _TYPICAL_ROW_BYTES
    return (
        max(min_shard_rows, estimated_rows // (4 * MAX_SHARDS))
        if estimated_rows > min_shard_rows
        else None
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column, stored as a mapping from key hash to shard count."""

    key: str
    shards: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: str, fan_out: int = 1) -> "HotKeys":
        """Detect the keys whose row count exceeds ``shard_size``."""
        shard_rows = shard_size(df, fan_out)
        if shard_rows is None:
            return cls(key, {})
        return cls.from_counts(df.groupBy(key).count(), key, shard_rows)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: str, shard_rows: int = DEFAULT_ROWS_PER_SHARD
    ) -> "HotKeys":
        """Detect hot keys from a DataFrame with a precomputed ``count`` per key."""
        hot_counts = counts.filter(F.col("count") > shard_rows).select(
            F.xxhash64(key), "count"
        )
        top_counts = hot_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        exponents = {
            key_hash: math.ceil(math.log2(count / shard_rows))
            for key_hash, count in top_counts
        }
        return cls(
            key,
            {
                key_hash: min(2**exponent, MAX_SHARDS)
                for key_hash, exponent in exponents.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def is_hot(self) -> Column:
        """Return whether each row has a hot key."""
        return self._is_among(self.shards) if self else F.lit(False)

    def shard_count(self) -> Column:
        """Return the shard count for each row's key. Counts are powers of two, so only a few set lookups are needed."""
        count_expr = F.lit(1)
        for num_shards in sorted(set(self.shards.values())):
            hashes = [
                key_hash
                for key_hash, required_shards in self.shards.items()
                if required_shards == num_shards
            ]
            count_expr = F.when(self._is_among(hashes), num_shards).otherwise(
                count_expr
            )
        return count_expr

    def _is_among(self, hashes: Iterable[int]) -> Column:
        # ``Column.isin`` would send thousands of values to the JVM one by one.
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return F.expr(f"xxhash64(`{self.key}`) IN ({hash_literals})")

    def shard(self, *spread_by: str) -> Column:
        """Return each row's shard index (salt). It is deterministic, so task retries assign the same shard."""
        return F.pmod(F.hash(*spread_by), self.shard_count())

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join on the key, salting hot keys in ``facts`` and replicating their ``lookup`` rows."""
        join_keys = [self.key, *also_on]
        if not self:
            return facts.join(lookup, join_keys, how)
        cast_key = F.col(self.key).cast(facts.schema[self.key].dataType)
        replicated = lookup.withColumn(self.key, cast_key).withColumn(
            _SHARD, F.explode(F.sequence(F.lit(0), self.shard_count() - 1))
        )
        return (
            facts.withColumn(_SHARD, self.shard(spread_by))
            .join(replicated, [*join_keys, _SHARD], how)
            .drop(_SHARD)
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys in ``facts`` with a hash of the ``spread_by`` column."""
    return HotKeys.find(facts, key).join(facts, lookup, spread_by, how)


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's non-null key, using a salted join if any key is hot and a window otherwise."""
    hot_keys = HotKeys.find(df, key)
    if not hot_keys:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(key))
                for name, expr in aggregates.items()
            }
        )
    aggregated = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return hot_keys.join(df, aggregated, spread_by, "left")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the latest row by ``order_cols``. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    latest_values = [
        F.max_by(name, sort_key).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*latest_values).select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

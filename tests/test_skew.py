"""Tests that skew-handling operators shard hot keys and return the same results as their unsharded equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values
from tickfolio.operators.ordering import apply_trailing_window, with_rank
from tickfolio.operators.skew import (
    ROWS_PER_SHARD_SETTING,
    HotKeys,
    latest_per_key,
    salted_join,
    with_group_aggregates,
)
from tickfolio.workspace import session_settings


@pytest.fixture(scope="module")
def skewed(frame):
    """Return a DataFrame with one dominant key, some null keys, and about half the rows tied on the sort column."""
    rng = random.Random(5)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefgh")
    rows = [
        (n, rng.choice(keys), rng.choice([7, rng.randrange(40)]), rng.randrange(1000))
        for n in range(600)
    ]
    return frame(
        "id bigint, key string, step int, amount bigint", *rows, (600, "single", 1, 1)
    ).repartition(3, "id")


@pytest.mark.parametrize("shard_rows", [1, 3, 40])
def test_trailing_window_is_independent_of_shard_size(spark, skewed, shard_rows):
    def add_window_columns(df, window):
        rolling_sum = F.sum("amount").over(window.rowsBetween(-6, 0))
        return df.withColumns(
            {"oldest": F.lag("id", 6).over(window), "recent": rolling_sum}
        )

    with session_settings(spark, {ROWS_PER_SHARD_SETTING: str(shard_rows)}):
        sharded_df = apply_trailing_window(
            skewed, ["key"], ["step"], ["id"], 6, add_window_columns
        )
    assert_same_rows(
        sharded_df,
        add_window_columns(skewed, Window.partitionBy("key").orderBy("step", "id")),
    )


def test_trailing_window_splits_hot_key_across_partitions(spark):
    hot_key_df = spark.range(50_000).select(
        "id", F.lit("hot").alias("key"), F.lit(1).alias("step")
    )

    def add_row_number(df, window):
        return df.withColumn("rows_before", F.row_number().over(window))

    with session_settings(spark, {ROWS_PER_SHARD_SETTING: "500"}):
        sharded_df = apply_trailing_window(
            hot_key_df, ["key"], ["step"], ["id"], 20, add_row_number
        )
    assert sharded_df.count() == 50_000
    assert sharded_df.agg(F.max("rows_before")).first()[0] < 5_000


@pytest.mark.parametrize("shard_rows", [1, 3, 40])
def test_rank_is_independent_of_shard_size(spark, skewed, shard_rows):
    score = F.nullif(F.col("step"), F.lit(9)) / 3
    with session_settings(spark, {ROWS_PER_SHARD_SETTING: str(shard_rows)}):
        ranked_df = with_rank(skewed, ["key"], score, "id")
    expected_rank = (
        F.rank().over(Window.partitionBy("key").orderBy(score)).cast("bigint")
    )
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(tiny_shards, skewed, frame, how):
    lookup_df = frame(
        "step bigint, label string",
        (7, "first"),
        (7, "second"),
        (8, "other"),
        (99, "unused"),
    )
    joined_df = salted_join(skewed, lookup_df, "step", "id", how)
    assert values(joined_df, "id", "label") == values(
        skewed.join(lookup_df, "step", how), "id", "label"
    )


def test_only_hot_keys_are_sharded(spark, skewed):
    with session_settings(spark, {ROWS_PER_SHARD_SETTING: "50"}):
        hot_keys = HotKeys.find(skewed, "key")
    shard_counts_df = skewed.groupBy("key", hot_keys.shard("id").alias("shard")).count()
    assert max(values(shard_counts_df, "count")) < 75
    assert set(values(shard_counts_df.filter("shard > 0"), "key")) == {"hot", None}


def test_group_aggregates_with_hot_keys_match_window_aggregates(tiny_shards, skewed):
    actual_df = with_group_aggregates(skewed, "step", "id", whole=F.sum("amount"))
    expected_df = skewed.withColumn(
        "whole", F.sum("amount").over(Window.partitionBy("step"))
    )
    assert values(actual_df, "id", "whole") == values(expected_df, "id", "whole")


def test_latest_per_key_keeps_entire_row_including_nulls(frame):
    df = frame(
        "key int, file int, line int, amount int",
        (1, 1, 9, 10),
        (1, 2, 1, None),
        (2, 1, 1, 30),
    )
    assert values(latest_per_key(df, ["key"], ["file", "line"])) == [
        (1, 2, 1, None),
        (2, 1, 1, 30),
    ]

"""Tests for the physical plan properties the design relies on and the diagnostics the plans emit."""

import logging
import re
import threading

import pytest

from tests.support import day
from tickfolio.operators.cleaning import valid_bars
from tickfolio.operators.performance import portfolio_daily_returns
from tickfolio.operators.valuation import portfolio_valuation
from tickfolio.plans import holdings, loads, performance, valuation
from tickfolio.sources.store import Store
from tickfolio.workspace import session_settings


@pytest.fixture
def physical_plan(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_parses_each_number_once_and_never_shuffles(
    spark, sample_dir, physical_plan
):
    plan = physical_plan(valid_bars(Store(spark, sample_dir)["raw_prices"]))
    assert len(re.findall(r"END as double\)", plan)) == 5
    assert "Exchange" not in plan


def test_month_filter_is_pushed_down_to_unpartitioned_parquet(
    spark, sample_dir, physical_plan
):
    plan = physical_plan(
        Store(spark, sample_dir).table("market_prices").read([202312, 202401, 202406])
    )
    assert (
        "And(GreaterThanOrEqual(price_date,2023-12-01),LessThanOrEqual(price_date,2024-01-31))"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        valuation.portfolio_valuation,
        valuation.daily_drawdown,
        valuation.drawdown_episodes,
        performance.sector_return_contribution,
    ],
)
def test_exploded_daily_holdings_are_not_shuffled(
    spark, sample_dir, physical_plan, query
):
    plan_after_explode, _ = physical_plan(query(spark, sample_dir)).split("posexplode")
    assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize("portfolios", [100_000, 1_000_000])
def test_rows_per_partition_stay_bounded_as_portfolio_count_grows(
    spark, frame, physical_plan, portfolios
):
    num_days = 300
    prices_df = frame(
        "asset_id bigint, price_date date, close decimal(18,6)",
        *((1, day(n), 5) for n in range(num_days)),
    )
    returns_df = prices_df.selectExpr(
        "asset_id", "price_date AS date", "0D AS daily_return"
    )
    holdings_df = spark.range(portfolios).selectExpr(
        "id portfolio_id", "1L asset_id", "2 quantity", "1 weight_pct"
    )
    for result_df in (
        portfolio_valuation(holdings_df, prices_df, in_order=True),
        portfolio_daily_returns(holdings_df, returns_df),
    ):
        (num_partitions,) = re.findall(
            r"partitioning\(portfolio_id[^,]*, (\d+)\)", physical_plan(result_df)
        )
        assert portfolios * num_days / int(num_partitions) < 2_000_000


@pytest.mark.parametrize(
    "query", [performance.top_managers, holdings.look_through_exposure]
)
def test_top_k_queries_apply_partial_limit_before_shuffle(
    spark, sample_dir, physical_plan, query
):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize("query", [valuation.portfolio_valuation])
def test_counting_and_sorting_need_no_checkpoint(
    spark, sample_dir, physical_plan, query
):
    assert "ExistingRDD" not in physical_plan(query(spark, sample_dir))


def test_upsert_labels_rows_without_join_or_shuffle(spark, awkward_dir, physical_plan):
    assert not re.search(
        "Join|Exchange", physical_plan(loads.upsert_prices(spark, awkward_dir))
    )

"""Portfolio and manager performance: daily and compounded returns, rankings and attribution.

``returns`` is the output of ``asset_returns``. Weights are normalised over the holdings or
portfolios with a non-null return on each date, so they need not sum to 100.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.functions.market_time import calendar_quarter
from tickfolio.functions.ratios import (
    to_basis_points,
    compound_returns,
    null_to_zero,
    safe_divide,
)
from tickfolio.functions.text import normalize_ticker
from tickfolio.operators.daily_sums import attach_histories, sum_by_day, sum_histories
from tickfolio.operators.ordering import with_rank
from tickfolio.operators.sectors import fill_unclassified_sector
from tickfolio.operators.skew import salted_join
from tickfolio.operators.tickers import resolve_asset_ids
from tickfolio.workspace import materialize

TRADING_DAYS_PER_YEAR = 252

# Round returns to this many decimal places for ranking, so floating-point error never breaks a tie.
RANK_PLACES = 10

QUARTER_KEY = ["year", "quarter"]


def _weighted_terms() -> dict[str, Column]:
    """Return the numerator and denominator terms for the weighted mean of non-null returns."""
    weight = F.col("weight")
    daily_return = F.col("daily_return")
    return {
        "weighted": weight * daily_return,
        "covered": F.when(daily_return.isNotNull(), weight),
    }


def _weights(holdings: DataFrame) -> DataFrame:
    return holdings.select(
        "portfolio_id", "asset_id", to_basis_points(F.col("weight_pct")).alias("weight")
    )


def portfolio_daily_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each portfolio's return for every date on which at least one holding has a close.

    ``daily_return`` is weighted by ``weight_pct``, ``covered_weight_pct`` is the total weight of
    holdings with a non-null return, and ``equal_weight_return`` is the unweighted mean.
    """
    terms = {
        **_weighted_terms(),
        "unweighted": F.col("daily_return"),
        "holdings": F.col("daily_return").isNotNull().cast("int"),
    }
    return sum_by_day(
        _weights(holdings), returns.select("asset_id", "date", "daily_return"), terms
    ).select(
        "portfolio_id",
        "date",
        safe_divide(F.col("weighted"), F.col("covered")).alias("daily_return"),
        (null_to_zero("covered") / 100).alias("covered_weight_pct"),
        safe_divide(F.col("unweighted"), F.col("holdings")).alias(
            "equal_weight_return"
        ),
    )


def manager_daily_returns(
    portfolio_returns: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute each manager's ``daily_return``, weighted by ``allocation_pct``, and ``equal_weight_return``."""
    allocations = portfolios.select(
        "portfolio_id",
        "manager_id",
        to_basis_points(F.col("allocation_pct")).alias("weight"),
    )
    terms = _weighted_terms()
    return (
        portfolio_returns.join(allocations, "portfolio_id")
        .groupBy("manager_id", "date")
        .agg(
            safe_divide(F.sum(terms["weighted"]), F.sum(terms["covered"])).alias(
                "daily_return"
            ),
            F.avg("equal_weight_return").alias("equal_weight_return"),
        )
    )


def quarterly_returns(manager_returns: DataFrame) -> DataFrame:
    """Compound each manager's daily returns per calendar quarter. Null returns are treated as zero."""
    by_quarter = manager_returns.groupBy("manager_id", *calendar_quarter())
    return by_quarter.agg(compound_returns("daily_return").alias("quarterly_return"))


def _rank_sort_key() -> Column:
    return F.coalesce(F.round(-F.col("quarterly_return"), RANK_PLACES), F.lit(math.inf))


def rank_managers(quarterly: DataFrame) -> DataFrame:
    """Add ``rank`` per quarter by descending return. Ties share the lowest rank; null returns get a null rank.

    There are few quarters and many managers, so this avoids sorting a whole quarter in a single task.
    """
    ranked = with_rank(
        materialize(quarterly), QUARTER_KEY, _rank_sort_key(), "manager_id"
    )
    return ranked.withColumn(
        "rank", F.when(F.col("quarterly_return").isNotNull(), F.col("rank").cast("int"))
    )


def top_managers(quarterly: DataFrame, managers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` managers per quarter, including ties, with their firm name and strategy."""
    # Spark also applies the rank limit before the shuffle, so each task emits only its local top k.
    rank = F.rank().over(Window.partitionBy(*QUARTER_KEY).orderBy(_rank_sort_key()))
    return (
        quarterly.filter(F.col("quarterly_return").isNotNull())
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .join(managers, "manager_id", "left")
        .select(
            *QUARTER_KEY,
            "rank",
            "manager_id",
            "firm_name",
            "strategy_type",
            "quarterly_return"
        )
    )


def rank_persistence(ranked: DataFrame) -> DataFrame:
    """Count the managers in each quartile transition between consecutive quarters."""
    # One row per calendar quarter, so this is small enough to broadcast.
    manager_counts = ranked.groupBy(*QUARTER_KEY).agg(
        F.count("quarterly_return").alias("ranked")
    )
    quartile = 1 + F.floor(4 * (F.col("rank").cast("bigint") - 1) / F.col("ranked"))
    quarter_index = F.col("year") * 4 + F.col("quarter")
    previous_quarter_window = (
        Window.partitionBy("manager_id").orderBy(quarter_index).rangeBetween(-1, -1)
    )
    return (
        ranked.join(F.broadcast(manager_counts), QUARTER_KEY)
        .withColumn("quartile", quartile.cast("int"))
        .withColumn(
            "previous_quartile", F.max("quartile").over(previous_quarter_window)
        )
        .dropna(subset=["previous_quartile", "quartile"])
        .groupBy(*QUARTER_KEY, "previous_quartile", "quartile")
        .agg(F.count("*").alias("manager_count"))
    )


def manager_scorecard(manager_returns: DataFrame) -> DataFrame:
    """Compute each manager's total return, annualised volatility and maximum drawdown over its full history."""
    cumulative_window = (
        Window.partitionBy("manager_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        manager_returns.filter(F.col("daily_return").isNotNull())
        .withColumn(
            "index", F.product(1 + F.col("daily_return")).over(cumulative_window)
        )
        .withColumn(
            "peak", F.greatest(F.max("index").over(cumulative_window), F.lit(1.0))
        )
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("return_days"),
            (F.max_by("index", "date") - 1).alias("total_return"),
            (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.min(F.col("index") / F.col("peak") - 1).alias("max_drawdown"),
        )
    )


def benchmark_comparison(
    holdings: DataFrame, returns: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute each portfolio's quarterly return and tracking error against its benchmark asset.

    Only dates on which both have a return are included. The benchmark is unioned in as an extra
    holding, which avoids joining the two daily series.
    """
    benchmark_tickers = portfolios.select(
        "portfolio_id", normalize_ticker(F.col("benchmark")).alias("ticker")
    )
    benchmarks = resolve_asset_ids(
        benchmark_tickers, assets, spread_by="portfolio_id"
    ).select("portfolio_id", "asset_id")
    holdings_with_benchmarks = (
        _weights(holdings)
        .join(benchmarks, "portfolio_id", "left_semi")
        .unionByName(
            benchmarks.withColumn("is_benchmark", F.lit(True)), allowMissingColumns=True
        )
    )
    terms = {
        **_weighted_terms(),
        "benchmark": F.when(F.col("is_benchmark"), F.col("daily_return")),
    }
    portfolio_return = F.col("own")
    benchmark_return = F.col("benchmark")
    return (
        sum_by_day(holdings_with_benchmarks, returns, terms)
        .withColumn("own", safe_divide(F.col("weighted"), F.col("covered")))
        .filter(portfolio_return.isNotNull() & benchmark_return.isNotNull())
        .groupBy("portfolio_id", *calendar_quarter())
        .agg(
            F.count("*").alias("shared_days"),
            compound_returns(portfolio_return).alias("portfolio_return"),
            compound_returns(benchmark_return).alias("benchmark_return"),
            (
                compound_returns(portfolio_return) - compound_returns(benchmark_return)
            ).alias("excess_return"),
            F.stddev_samp(portfolio_return - benchmark_return).alias("tracking_error"),
        )
    )


def sector_return_contribution(
    holdings: DataFrame, returns: DataFrame, assets: DataFrame
) -> DataFrame:
    """Attribute each portfolio's compounded quarterly return to the sectors of its holdings.

    Daily contributions are scaled by the portfolio's quarter-to-date growth, so the sector
    contributions sum to the quarterly return.
    """
    sectors = assets.select("asset_id", "sector")
    weights = fill_unclassified_sector(
        salted_join(_weights(holdings), sectors, "asset_id", "portfolio_id", "left")
    )
    histories = attach_histories(weights, returns, source=holdings)
    sector_sums = sum_histories(
        histories, _weighted_terms(), ["sector"], source=holdings
    )

    # All window frames share an ordering, so Spark sorts once. Only each day's first row holds its growth factor.
    window = Window.partitionBy("portfolio_id", *QUARTER_KEY).orderBy("day")
    same_day_window = window.rangeBetween(0, 0)
    prior_days_window = window.rangeBetween(Window.unboundedPreceding, -1)
    daily_totals = {
        "day_weighted": F.sum("weighted").over(same_day_window),
        "day_covered": F.sum("covered").over(same_day_window),
        "opens_day": F.row_number().over(window) == F.rank().over(window),
    }
    daily_growth = F.when(
        F.col("opens_day"), 1 + F.col("day_weighted") / F.col("day_covered")
    )
    cumulative_growth = F.coalesce(
        F.product(daily_growth).over(prior_days_window), F.lit(1.0)
    )
    return (
        sector_sums.select("*", *calendar_quarter(), F.unix_date("date").alias("day"))
        .withColumns(daily_totals)
        .filter(F.col("day_covered") != 0)
        .withColumn(
            "contribution", F.col("weighted") / F.col("day_covered") * cumulative_growth
        )
        .groupBy("portfolio_id", *QUARTER_KEY, "sector")
        .agg(F.sum("contribution").alias("contribution"))
        .filter(F.col("contribution").isNotNull())
    )

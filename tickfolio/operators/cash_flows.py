"""Portfolio cash flows: dividends, purchases and sales."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.functions.ratios import safe_divide
from tickfolio.operators.daily_sums import HISTORY_FAN_OUT
from tickfolio.operators.positions import position_periods
from tickfolio.operators.skew import HotKeys
from tickfolio.workspace import materialize

DAYS_PER_YEAR = 365

# Search bounds for the annual rate.
LOWEST_RATE, HIGHEST_RATE = -0.9, 10.0

# A future value within this tolerance of 0 has no reliable sign.
NEGLIGIBLE_AMOUNT = 0.001

BISECTION_STEPS = 36


def dividend_income(dividends: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each portfolio's number of dividend ``payments`` and its ``income`` per calendar year.

    Each payment is allocated pro rata by quantity to the long positions held on the payment date.
    Payments are pre-aggregated by asset and day, so a position joins to at most one row per day.
    """
    periods = materialize(
        position_periods(changes).filter(F.col("quantity") > 0).drop("change_id")
    )
    hot_assets = HotKeys.find(periods, "asset_id", HISTORY_FAN_OUT)

    def join_active_positions(payments: DataFrame) -> DataFrame:
        day = F.col("payment_date")
        is_active = (F.col("valid_from") <= day) & (
            F.col("valid_to").isNull() | (day < F.col("valid_to"))
        )
        return hot_assets.join(
            periods, payments.hint("merge"), spread_by="portfolio_id"
        ).filter(is_active)

    daily_payments = dividends.groupBy("asset_id", "payment_date").agg(
        F.count("*").alias("payments"),
        F.sum("dividend_amount").cast("double").alias("amount"),
    )
    payments_per_unit = (
        join_active_positions(daily_payments)
        .groupBy("asset_id", "payment_date", "payments", "amount")
        .agg(safe_divide(F.col("amount"), F.sum("quantity")).alias("per_unit"))
    )
    return (
        join_active_positions(payments_per_unit)
        .groupBy("portfolio_id", F.year("payment_date").alias("year"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(F.col("quantity") * F.col("per_unit")).alias("income"),
        )
    )


def trade_flows(trades: DataFrame) -> DataFrame:
    """Aggregate ``priced_trades`` into a net cash ``flow`` per portfolio and ``days_to_end``.

    Purchases are negative. Open positions are treated as liquidated on the last trading day.
    """
    payment = -F.col("traded") * F.col("price")
    liquidation = F.when(F.col("is_last"), F.col("quantity") * F.col("last_price"))
    flows = F.array(
        F.struct("days_to_end", payment.alias("flow")),
        F.struct(F.lit(0).alias("days_to_end"), liquidation.alias("flow")),
    )
    return (
        trades.select("portfolio_id", F.inline(flows))
        .filter(F.col("flow").isNotNull())
        .groupBy("portfolio_id", "days_to_end")
        .agg(F.sum("flow").alias("flow"))
    )


def money_weighted_return(flows: DataFrame) -> DataFrame:
    """Return each portfolio's ``net_gain`` and ``annual_rate``, the internal rate of return of its ``trade_flows``.

    The rate is found by bisection on the logarithm of the growth factor. It is null unless the
    future value changes sign between ``LOWEST_RATE`` and ``HIGHEST_RATE``.
    """
    dated_flow = F.struct(
        (F.col("days_to_end") / DAYS_PER_YEAR).alias("years"),
        F.col("flow").cast("double").alias("amount"),
    )

    def future_value(log_growth: Column) -> Column:
        return F.aggregate(
            "flows",
            F.lit(0.0),
            lambda acc, flow: acc + flow.amount * F.exp(log_growth * flow.years),
        )

    def advance_lower_bound(lower_bound: Column, step: Column) -> Column:
        same_sign = F.signum(future_value(lower_bound + step)) == F.signum("at_lowest")
        return lower_bound + F.when(same_sign, step).otherwise(0.0)

    log_min = math.log1p(LOWEST_RATE)
    log_max = math.log1p(HIGHEST_RATE)
    steps = [(log_max - log_min) / 2 ** (i + 1) for i in range(BISECTION_STEPS)]
    root = (
        F.aggregate(F.lit(steps), F.lit(log_min), advance_lower_bound) + steps[-1] / 2
    )
    endpoint_values = [F.col("at_lowest"), F.col("at_highest")]
    changes_sign = (F.least(*endpoint_values) < -NEGLIGIBLE_AMOUNT) & (
        F.greatest(*endpoint_values) > NEGLIGIBLE_AMOUNT
    )
    return (
        flows.groupBy("portfolio_id")
        .agg(
            F.sum("flow").cast("double").alias("net_gain"),
            F.sort_array(F.collect_list(dated_flow)).alias("flows"),
        )
        .withColumns(
            {
                "at_lowest": future_value(F.lit(log_min)),
                "at_highest": future_value(F.lit(log_max)),
            }
        )
        .select(
            "portfolio_id",
            "net_gain",
            F.when(changes_sign, F.expm1(root)).alias("annual_rate"),
        )
    )

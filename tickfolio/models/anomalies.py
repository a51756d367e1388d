"""Anomaly scoring of incoming bars against each asset's historical profile.

The rolling rule considers only returns, and a large error inflates the standard deviation used to
detect it. This module compares a bar's price and volume with centred rolling medians, which are
robust to bad bars and splits. The typical spread of each feature is estimated from the stored
history: per asset where there is enough data, and per asset class otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.operators.skew import HotKeys, salted_join
from tickfolio.operators.tickers import resolve_asset_ids
from tickfolio.workspace import materialize

# Number of days on each side of a bar used to compute its expected price and volume.
NEIGHBOUR_DAYS = 4

MIN_HISTORY = 40

# Minimum spread for each feature, on a log scale. Without a floor, any change in a historically
# constant price would get an infinite score.
SPREAD_FLOORS = {"price": 0.005, "volume": 0.1, "range": 0.002}

# Distance between a normal distribution's 5% and 95% quantiles, in standard deviations.
_QUANTILE_SPAN = 3.29
_QUANTILE_ACCURACY = 200


def _log_transform(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Log-transform close, volume and the high/low ratio. Unreported volume becomes null and is not scored."""
    return bars.select(
        *extra_columns,
        "asset_id",
        "date",
        F.ln("close").alias("log_close"),
        F.ln("volume").alias("log_volume"),
        (F.ln("high") - F.ln("low")).alias("log_range"),
    )


def _rolling_medians(bars: DataFrame) -> DataFrame:
    """Compute centred rolling medians per asset and date. Duplicate bars are averaged so each day counts once."""
    window = (
        Window.partitionBy("asset_id")
        .orderBy("date")
        .rowsBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    )

    def median(name: str) -> Column:
        return F.get(F.sort_array(name), F.shiftright(F.size(name), 1))

    return (
        bars.groupBy("asset_id", "date")
        .agg(
            F.avg("log_close").alias("log_close"),
            F.avg("log_volume").alias("log_volume"),
        )
        .withColumns(
            {
                name: F.collect_list(name).over(window)
                for name in ("log_close", "log_volume")
            }
        )
        .select(
            "asset_id",
            "date",
            median("log_close").alias("usual_close"),
            median("log_volume").alias("usual_volume"),
        )
    )


def _anomaly_features() -> dict[str, Column]:
    return {
        "price": F.col("log_close") - F.col("usual_close"),
        "volume": F.col("log_volume") - F.col("usual_volume"),
        "range": F.col("log_range"),
    }


def _fit_asset_profiles(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate each feature's centre and spread per asset, falling back to the asset class average."""
    aggs = {}
    for name, feature in _anomaly_features().items():
        quantiles = F.percentile_approx(feature, [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
        has_min_history = F.count(feature) >= MIN_HISTORY
        aggs[f"{name}_centre"] = F.when(has_min_history, quantiles[1])
        aggs[f"{name}_spread"] = F.when(
            has_min_history, (quantiles[2] - quantiles[0]) / _QUANTILE_SPAN
        )
    by_asset = materialize(
        assets.select("asset_id", "asset_class").join(
            history.groupBy("asset_id").agg(
                *(expr.alias(name) for name, expr in aggs.items())
            ),
            "asset_id",
            "left",
        )
    )
    by_class = materialize(
        by_asset.groupBy("asset_class").agg(
            *(F.avg(name).alias(f"class_{name}") for name in aggs)
        )
    )
    return salted_join(by_asset, by_class, "asset_class", spread_by="asset_id").select(
        "asset_id",
        *(F.coalesce(name, f"class_{name}", F.lit(0.0)).alias(name) for name in aggs),
    )


def score_bar_anomalies(
    bars: DataFrame, market_prices: DataFrame, assets: DataFrame
) -> DataFrame:
    """Score every valid feed bar of a known asset; a higher ``anomaly_score`` is more anomalous.

    ``price_score``, ``volume_score`` and ``range_score`` are signed robust z-scores for the close,
    the volume and the daily range. The anomaly score is the largest of their absolute values, and
    ``suspect_field`` names the feature that produced it.
    """
    extra_columns = ("line_id", "ticker", "close", "volume")
    incoming = materialize(
        _log_transform(
            resolve_asset_ids(bars, assets, spread_by="line_id"), *extra_columns
        )
    )
    history = _log_transform(market_prices.withColumnRenamed("price_date", "date"))
    medians = materialize(
        _rolling_medians(history.unionByName(incoming.drop(*extra_columns)))
    )
    profiles = _fit_asset_profiles(history.join(medians, ["asset_id", "date"]), assets)

    scores = {
        f"{name}_score": (feature - F.col(f"{name}_centre"))
        / F.greatest(f"{name}_spread", F.lit(SPREAD_FLOORS[name]))
        for name, feature in _anomaly_features().items()
    }
    max_abs_score = F.greatest(*map(F.abs, scores))
    suspect_field = F.coalesce(
        *(
            F.when(F.abs(f"{name}_score") == max_abs_score, name)
            for name in SPREAD_FLOORS
        )
    )
    return (
        HotKeys.find(incoming, "asset_id")
        .join(incoming, medians.join(profiles, "asset_id"), "line_id", also_on=["date"])
        .withColumns(scores)
        .select(
            "line_id",
            "asset_id",
            "ticker",
            "date",
            "close",
            "volume",
            *scores,
            max_abs_score.alias("anomaly_score"),
            suspect_field.alias("suspect_field"),
        )
    )

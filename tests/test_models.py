"""Tests for estimates and fitted models against brute-force results or held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.support import day, run_sql, values
from tickfolio.models import anomalies, factors, sectors, styles
from tickfolio.operators.performance import sector_return_contribution
from tickfolio.plans.common_sql import ASSET_RETURNS
from tickfolio.schemas import ASSETS, MARKET_PRICES

RETURNS_SCHEMA = "asset_id bigint, date date, daily_return double"


def load_reference_returns(data_dir, condition="true") -> pd.DataFrame:
    query = f"""WITH {ASSET_RETURNS}
        SELECT asset_id, date, r FROM asset_returns LEFT JOIN assets USING (asset_id) WHERE {condition}"""
    return run_sql(data_dir, query).to_pandas().dropna()


def to_unit_vectors(returns: pd.DataFrame) -> pd.DataFrame:
    wide_df = returns.pivot(index="asset_id", columns="date", values="r")
    wide_df = wide_df[
        (wide_df.count(axis=1) >= 60) & (wide_df.nunique(axis=1) > 1)
    ].dropna(axis=1, how="all")
    centred_df = wide_df.sub(wide_df.mean(axis=1), axis=0).fillna(0)
    return centred_df.div(np.linalg.norm(centred_df, axis=1), axis=0)


def test_factor_count_does_not_exceed_matrix_rank(frame):
    collinear = [
        (asset, day(n), scale * (n % 5))
        for asset, scale in enumerate([0.01, -0.02, 0.0])
        for n in range(60)
    ]
    factors_df = factors.return_factors(frame(RETURNS_SCHEMA, *collinear))
    assert values(factors_df.select("factor", "explained_share").distinct()) == [
        (1, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["Energy", "Healthcare", None], ["Healthcare", "Energy", "Energy"]),
        (["Energy", None, None], [None, "Energy", "Energy"]),
        ([None, None, None], [None, None, None]),
    ],
)
def test_sector_prediction_uses_only_labels_of_other_assets(frame, labels, expected):
    returns_df = frame(
        RETURNS_SCHEMA,
        *(
            (asset, day(n), 0.01 * (n % period))
            for asset, period in enumerate([2, 3, 1])
            for n in range(60)
        ),
    )
    predictions_df = sectors.predict_sectors(
        returns_df, frame("asset_id bigint, sector string", *enumerate(labels))
    )
    assert [row[-1] for row in values(predictions_df)] == expected


def test_prediction_clustering_and_attribution_handle_high_sector_cardinality(spark):
    assets_df = spark.range(6000).selectExpr(
        "id AS asset_id", "'Equities' AS asset_class", "string(id div 2) AS sector"
    )
    holdings_df = assets_df.selectExpr(
        "asset_id div 100 AS portfolio_id", "asset_id", "1 AS weight_pct"
    )
    returns_df = assets_df.selectExpr(
        "*", "explode(sequence(DATE '2026-01-01', DATE '2026-07-19')) AS date"
    ).selectExpr("asset_id", "date", "hash(sector, date) % 100 / 10000 AS daily_return")
    assert sectors.held_out_accuracy(
        sectors.predict_sectors(returns_df, assets_df)
    ) == (1, 6000)
    assert set(
        values(styles.cluster_portfolio_styles(holdings_df, assets_df), "cluster")
    ) == set(range(8))
    assert (
        sector_return_contribution(holdings_df, returns_df, assets_df).count()
        == 3000 * 3
    )


def test_return_factors_handles_long_time_series(frame):
    waves = [np.sin(np.arange(9000) * 2 * np.pi / period) for period in (10, 10, 10, 9)]
    returns = [
        (asset, day(n), value)
        for asset, wave in enumerate(waves)
        for n, value in enumerate(wave)
    ]
    factors_df = (
        factors.return_factors(frame(RETURNS_SCHEMA, *returns))
        .select("factor", "explained_share")
        .distinct()
    )
    assert values(factors_df) == [(1, pytest.approx(0.75)), (2, pytest.approx(0.25))]


def test_portfolios_with_equal_normalised_weights_share_a_cluster(frame):
    assets_df = frame(
        ASSETS.schema, (1, "A", "Cash", None), (2, "B", "Equities", "Energy")
    )
    holdings_df = frame(
        "portfolio_id int, asset_id int, weight_pct decimal(5,2)",
        (1, 1, 0.1),
        (1, 2, 0.2),
        (2, 1, 30),
        (2, 2, 60),
        (3, 1, 0),
    )
    assert values(styles.cluster_portfolio_styles(holdings_df, assets_df)) == [
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_anomaly_scores_flag_injected_errors_but_not_stock_split(frame):
    rng = random.Random(2)

    def make_bar(base_price=100.0, volume_scale=1.0, high_ratio=1.01):
        close = round(base_price * rng.gauss(1, 0.01), 2)
        return (
            close,
            round(close * high_ratio, 2),
            round(close * 0.99, 2),
            close,
            round(volume_scale * rng.gauss(10_000, 1_000)),
        )

    injected_errors = {
        105: make_bar(base_price=10_000),
        106: make_bar(base_price=10_000),
        115: make_bar(volume_scale=1000),
        122: make_bar(high_ratio=3),
    }
    incoming_bars = [
        (n, "ACME", day(n), *injected_errors.get(n, make_bar(100 if n < 130 else 50)))
        for n in range(100, 150)
    ]
    new_asset_bars = [(1000 + n, "NEW", day(n), *make_bar()) for n in range(100, 110)]
    scored_df = anomalies.score_bar_anomalies(
        frame(
            "line_id bigint, ticker string, date date, "
            "open double, high double, low double, close double, volume double",
            *incoming_bars,
            *new_asset_bars,
        ),
        frame(MARKET_PRICES.schema, *((1, day(n), *make_bar()) for n in range(100))),
        frame(ASSETS.schema, (1, "ACME", "Equities"), (2, "NEW", "Equities")),
    )
    assert scored_df.count() == 60
    flagged_rows = values(
        scored_df.where("anomaly_score > 6"), "line_id", "suspect_field"
    )
    assert flagged_rows == [
        (105, "price"),
        (106, "price"),
        (115, "volume"),
        (122, "range"),
    ]

"""Tests for portfolio similarity and families (connected components) against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import values
from tickfolio.operators.components import connected_components
from tickfolio.operators.overlap import portfolio_families, similar_portfolios

HOLDINGS_SCHEMA = "portfolio_id bigint, asset_id bigint"


def brute_force_similar_pairs(asset_sets, threshold="0.7", min_assets=5):
    eligible_ids = sorted(
        key for key, assets in asset_sets.items() if len(assets) >= min_assets
    )
    overlaps = (
        (a, b, len(asset_sets[a] & asset_sets[b]), len(asset_sets[a] | asset_sets[b]))
        for a, b in combinations(eligible_ids, 2)
    )
    min_jaccard = Fraction(threshold)
    return [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= min_jaccard * union
    ]


def brute_force_families(asset_sets):
    components = {key: {key} for key in asset_sets}
    for a, b, *_ in brute_force_similar_pairs(asset_sets):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted((key, min(family), len(family)) for key, family in components.items())


def make_holdings_df(frame, asset_sets):
    return frame(
        HOLDINGS_SCHEMA,
        *(
            (portfolio, asset)
            for portfolio, assets in asset_sets.items()
            for asset in assets
        ),
    )


@pytest.fixture(scope="module")
def near_copies():
    """Return chains of gradually diverging asset sets, with exact duplicates and sizes near the split thresholds."""
    rng = random.Random(3)
    asset_sets = []
    for size in (1, 4, 5, 7, 10, 28, 33, 60, 70, 300):
        assets = {0, *rng.sample(range(1, 500), size - 1)}
        for _ in range(12):
            asset_sets += [assets] * rng.choice([1, 1, 3])
            dropped = rng.sample(
                sorted(assets), min(rng.randint(0, size // 6 + 1), len(assets) - 1)
            )
            assets = assets - set(dropped) | set(
                rng.sample(range(500), rng.randint(0, size // 6 + 1))
            )
    asset_sets += [
        {*range(600, 609), 700 + n, 700 + n + rng.choice([0, 1, 2])} for n in range(40)
    ]
    return dict(zip(rng.sample(range(2**40), len(asset_sets)), asset_sets))


@pytest.mark.parametrize(
    ("threshold", "min_assets"), [("0.7", 5), ("0.51", 1), ("1", 5)]
)
def test_similar_portfolios_matches_brute_force(
    frame, near_copies, threshold, min_assets
):
    pairs_df = similar_portfolios(
        make_holdings_df(frame, near_copies), float(threshold), min_assets
    )
    assert values(pairs_df) == brute_force_similar_pairs(
        near_copies, threshold, min_assets
    )


def test_pairs_and_families_with_hot_keys(tiny_shards, frame, near_copies):
    holdings_df = make_holdings_df(frame, near_copies)
    assert values(similar_portfolios(holdings_df)) == brute_force_similar_pairs(
        near_copies
    )
    assert values(portfolio_families(holdings_df)) == brute_force_families(near_copies)


def test_similar_portfolios_rejects_threshold_of_one_half(frame):
    with pytest.raises(ValueError):
        similar_portfolios(frame(HOLDINGS_SCHEMA), 0.5)


def test_connected_components_handles_long_chains(frame):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    edges_df = frame(
        "a int, b int",
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (1, 0),
    )
    expected = [(node, 0) for node in range(1, 201)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    assert values(connected_components(edges_df, "a", "b")) == expected


def test_near_duplicates_form_one_family_without_enumerating_all_pairs(spark):
    """Each portfolio holds nine common assets and one unique asset, giving over a billion similar pairs."""
    holdings_df = spark.range(50_000).selectExpr(
        "id AS portfolio_id", "explode(sequence(-9L, -1L) || array(id)) AS asset_id"
    )
    assert values(
        portfolio_families(holdings_df).select("family_id", "family_size").distinct()
    ) == [(0, 50_000)]

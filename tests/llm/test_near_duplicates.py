import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    replace_random_words,
    random_text,
    random_words,
)
from tests.support import values
from tickfolio.llm import metric_join, queries
from tickfolio.llm.metric_join import find_spanning_links
from tickfolio.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tickfolio.llm.staging import scratch_space
from tickfolio.operators.skew import HotKeys

MEMBERS_SCHEMA = "region bigint, id bigint, items array<bigint>, centrality double"


def find_components(nodes, links):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for link in links:
        min_root, max_root = sorted(map(find_root, link))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def brute_force_links(item_sets, threshold_pct=80):
    for left, right in combinations(item_sets, 2):
        overlap = len(item_sets[left] & item_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(item_sets[left]) + len(item_sets[right]) - overlap
        ):
            yield left, right


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    clusters = find_components(shingles, brute_force_links(shingles, threshold_pct))
    return [(doc_id, len(shingles[doc_id]), clusters[doc_id]) for doc_id in shingles]


def make_near_duplicate_corpus():
    base_text = random_text(1, 150)
    chain_words = random_words(2, 400)
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + seed, seed)}" for seed in range(40)
    ]
    texts += [
        "one two",
        "ONE\ttwo\n",
        "two one",
        "one two three four five",
        "a " * 9,
        "a " * 30,
        "é",
        "É",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_jaccard_threshold_is_exact(corpus):
    words = random_words(5, 15)
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14])),
        (3, random_text(6, 11)),
        (4, random_text(6, 13)),
    ]
    assert values(near_duplicate_classes(corpus(rows))) == [
        (1, 8, 1),
        (2, 10, 1),
        (3, 7, 3),
        (4, 9, 4),
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(corpus, width, percent):
    rows = make_near_duplicate_corpus()
    assert values(
        near_duplicate_classes(corpus(rows), width, percent / 100)
    ) == brute_force_clusters(rows, width, percent)


def test_oversized_regions_match_brute_force(corpus, no_broadcasts):
    rows = make_near_duplicate_corpus()
    assert values(
        near_duplicate_classes(corpus(rows), region_items=16_000)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("region_items", [40_000, 10**9])
def test_metric_join_preserves_connected_components(spark, frame, region_items):
    rng = random.Random(4)
    item_sets = {
        node: set(rng.sample(range(18), rng.randint(4, 14))) for node in range(500)
    }
    members = frame(
        MEMBERS_SCHEMA,
        *((0, node, list(items), 0.0) for node, items in item_sets.items()),
    )
    with scratch_space(spark, "test") as scratch:
        links = find_spanning_links(
            members, Fraction(4, 5), scratch, region_items
        ).collect()
    expected = find_components(item_sets, brute_force_links(item_sets))
    assert find_components(item_sets, links) == expected
    assert 100 < len(set(expected.values())) < 450


def test_distant_clusters_are_partitioned_by_cell_without_tiling(
    spark, frame, monkeypatch
):
    place_spy = Mock(wraps=metric_join._place)
    monkeypatch.setattr(metric_join, "_place", place_spy)
    item_sets = {
        node: set(range(start, start + 30))
        for node in range(240)
        for start in [node % 4 * 1000 + node // 40]
    }
    members = frame(
        MEMBERS_SCHEMA,
        *((0, node, list(items), 0.0) for node, items in item_sets.items()),
    )
    with scratch_space(spark, "test") as scratch:
        links = find_spanning_links(
            members, Fraction(4, 5), scratch, region_items=20_000
        ).collect()
        second_level_members = place_spy.call_args_list[1].args[0]
        assert (
            values(second_level_members.groupBy("region").count(), "count") == [60] * 4
        )
    assert find_components(item_sets, links) == {node: node % 4 for node in item_sets}


def test_keeps_one_document_per_cluster(corpus):
    rows = [
        (7, random_text(1, 200)),
        (3, replace_random_words(random_text(1, 200), 1, 1)),
        (3, None),
        (5, "alone"),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(corpus(rows))
    assert (deduplicated.columns, values(deduplicated, "doc_id")) == (
        corpus([]).columns,
        [3, 5, 8, 9],
    )


def test_blank_documents_are_sharded_as_hot_key_but_not_clustered(corpus, monkeypatch):
    original_from_counts = HotKeys.from_counts
    hot_keys = {}

    def from_counts_with_small_shards(counts, key, shard_rows=None):
        hot_keys[key] = original_from_counts(counts, key, 5)
        return hot_keys[key]

    monkeypatch.setattr(HotKeys, "from_counts", from_counts_with_small_shards)
    rows = [*enumerate([None, "", " \n"] * 10), (30, "a copy"), (31, "A copy")]
    assert values(near_duplicate_classes(corpus(rows))) == brute_force_clusters(rows)
    assert list(hot_keys["digest"].shards.values()) == [8]


def test_empty_input_returns_no_rows(corpus):
    assert values(near_duplicate_classes(corpus([]))) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(queries.near_duplicates(spark, sample_dir)) == brute_force_clusters(
        rows
    )

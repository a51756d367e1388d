import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, get_texts_by_id
from tests.support import values
from tickfolio.llm.mixing import Mix, schedule_sources, select_mix


@pytest.fixture(scope="module")
def sourced(frame):
    def make_documents(sizes):
        sources = [source for source, size in sizes.items() for _ in range(size)]
        return frame("doc_id bigint, source string", *enumerate(sources))

    return make_documents


@pytest.mark.parametrize(
    "weights",
    [{"a": 1}, {"a": 50, "b": 30, "c": 20}, {"a": 17, **dict.fromkeys("bcdefgh", 1)}],
)
def test_every_prefix_is_within_one_block_of_target_weights(sourced, weights):
    mix = Mix(weights, slots=75, block_size=2)
    rows = (
        schedule_sources(sourced(dict.fromkeys(weights, 200)), mix)
        .filter("selected")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(150))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    block_counts = Counter()
    for elapsed_slots, row in enumerate(rows[::2], 1):
        block_counts[row.source] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    block_counts[source]
                    - Fraction(weight * elapsed_slots, sum(weights.values()))
                )
                < 1
            )


def test_schedule_respects_release_slots_and_breaks_ties_by_source_order(sourced):
    mix = Mix({"a": 4, "c": 1, "b": 1}, slots=6, block_size=1)
    schedule = schedule_sources(sourced({"a": 9, "b": 9, "c": 9}), mix).filter(
        "selected"
    )
    assert (
        "".join(source for _, source in values(schedule, "slot", "source")) == "aacaab"
    )


def test_order_depends_on_seed_but_not_partitioning(sourced):
    documents = sourced({"a": 3000, "b": 50})
    mix = Mix({"a": 1, "b": 1}, slots=10)
    schedule = values(schedule_sources(documents, mix))
    assert len({row[6] for row in schedule}) == 3050
    assert schedule == values(schedule_sources(documents.repartition(5), mix))
    assert schedule != values(schedule_sources(documents, mix, seed=1))


def test_balanced_mix_downsamples_only_oversized_source(sourced):
    documents = sourced({"hot": 700, "b": 100, "c": 100, "d": 90, "tiny": 1, None: 9})
    selected_counts = Counter(
        values(select_mix(documents, Mix.balanced(documents, named=4)), "source")
    )
    assert selected_counts == {
        "hot": 400,
        "b": 100,
        "c": 100,
        "d": 90,
        "tiny": 1,
        None: 9,
    }


def test_balanced_mix_keeps_all_documents_from_many_equal_sources(sourced):
    documents = sourced({f"site{i}": 20 for i in range(1000)})
    assert select_mix(documents, Mix.balanced(documents)).count() == 20_000


@pytest.mark.parametrize("named", [0, 255])
def test_caps_and_deadlines_apply_per_source_with_many_sources(
    sourced, no_broadcasts, named
):
    sizes = {"hot": 900, "warm": 300, **{f"site{i}": 1 + i % 9 for i in range(300)}}
    source_cap = math.ceil(2 * sum(sizes.values()) / len(sizes))
    expected_counts = {
        source: min(size, source_cap) for source, size in sizes.items()
    } | {None: 40}
    documents = sourced(sizes | {None: 40})
    total = sum(expected_counts.values())
    rows = (
        schedule_sources(documents, Mix.balanced(documents, block_size=1, named=named))
        .orderBy("slot")
        .collect()
    )
    assert len({row.position for row in rows}) == documents.count()
    assert [row.slot for row in rows if row.selected] == list(range(total))

    block_counts = Counter()
    for row in rows[:total]:
        share = Fraction(expected_counts[row.source], total)
        assert row.block == block_counts[row.source]
        assert (
            row.block // share
            == row.release
            <= row.slot
            < row.deadline
            == math.ceil((row.block + 1) / share)
        )
        block_counts[row.source] += 1
    assert block_counts == expected_counts


def test_long_schedule_matches_earliest_deadline_first_reference(sourced):
    sizes = {
        "a": 7001,
        "b": 6500,
        "c": 5003,
        "d": 4000,
        "e": 37,
        "f": 5,
        "g": 2,
        "h": 1,
    }
    documents = sourced(sizes)
    total = sum(sizes.values())
    block_counts, expected = Counter(), []
    for slot in range(total):
        windows = [
            (
                s,
                block_counts[s] * total // n,
                math.ceil((block_counts[s] + 1) * total / n),
            )
            for s, n in sizes.items()
        ]
        source, release, deadline = min(
            (w for w in windows if w[1] <= slot), key=lambda w: w[2]
        )
        expected.append((slot, source, release, deadline, True))
        block_counts[source] += 1
    schedule = schedule_sources(documents, Mix.balanced(documents, cap=3, block_size=1))
    assert (
        values(schedule, "slot", "source", "release", "deadline", "selected")
        == expected
    )


def test_read_order_interleaves_exactly_the_selected_documents(
    spark, sourced, tmp_path
):
    order_dir = str(tmp_path / "order")
    mix = Mix({"a": 2, "b": 1}, slots=9, block_size=1)
    sources_by_id = dict(
        values(select_mix(sourced({"a": 20, "b": 20}), mix, order_folder=order_dir))
    )
    ordered_ids = [
        doc_id
        for _, doc_id in values(spark.read.parquet(order_dir), "position", "doc_id")
    ]
    assert sorted(ordered_ids) == sorted(sources_by_id)
    assert "".join(sources_by_id[doc_id] for doc_id in ordered_ids) == "aab" * 3


def test_unweighted_source_is_reported_but_not_selected(sourced):
    schedule = schedule_sources(
        sourced({"a": 1, "b": 1, None: 1}), Mix({"a": 1, "gone": 1}, slots=9)
    )
    assert values(schedule, "source", "slot", "selected") == [
        (None, None, False),
        ("a", 0, True),
        ("b", None, False),
    ]


def test_select_mix_handles_edge_cases_and_empty_input(corpus):
    for rows in (EDGE_CASE_ROWS, []):
        documents = corpus(rows).withColumn("source", F.lit(None).cast("string"))
        selected = select_mix(documents, Mix.balanced(documents))
        assert (selected.columns, values(selected, "doc_id")) == (
            documents.columns,
            list(get_texts_by_id(rows)),
        )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 10**6, "b": 1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mix(weights, slots=1)

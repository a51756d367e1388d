import hashlib
import os
import random
import re
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    replace_random_words,
    random_text,
)
from tests.support import values
from tickfolio.llm import anchors, queries
from tickfolio.llm.passage_dedup import remove_repeated_passages
from tickfolio.llm.run_length_index import RunLengthIndex


def brute_force_passage_dedup(rows, window_size=50):
    seen, results = set(), []
    for doc_id, text in get_texts_by_id(rows).items():
        content = text.encode()
        windows = [
            content[start : start + window_size]
            for start in range(len(content) - window_size + 1)
        ]
        keep_mask = bytearray([1]) * len(content)
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append(
            (doc_id, len(content), spans, bytes(compress(content, keep_mask)))
        )
    return results


def make_repetitive_corpus():
    base_text = random_text(1, 300)
    footer = random_text(2, 12)
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(30)]
    texts += [
        f"{random_text(100 + seed, 20)} {footer} {random_text(200 + seed, seed % 3)}"
        for seed in range(60)
    ]
    texts += [
        f"{random_text(3, 30)} | {random_text(3, 30)}",
        random_text(3, 20),
        f"{random_text(4, 30)} | {random_text(4, 30)}",
    ]
    texts += [
        "ab" * 2000,
        "ba" * 40,
        "x" * 49,
        "x" * 50,
        "€" * 30 + "₤",
        "€" * 30 + "₥",
        "\0" * 70,
        "\0" * 60,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_agree_with_suffix_array(passages):
    text = [symbol for passage in passages for symbol in (*passage, -1)] + [-2]
    suffix_array = sorted(range(len(text)), key=lambda position: text[position:])
    expected = {}
    for predecessor, position in zip(suffix_array, suffix_array[1:]):
        if text[position] >= 0:
            suffix = text[position : text.index(-1, position)]
            expected[position] = (
                predecessor,
                min(len(os.path.commonprefix([suffix, text[predecessor:]])), 6),
            )
    steps = RunLengthIndex.build(passages, longest=6).matching_statistics()
    assert {
        position: (predecessor, lcp)
        for step in steps
        for position, predecessor, lcp in zip(*step)
    } == expected


def test_matches_require_fifty_bytes_and_never_cross_document_boundaries(corpus):
    text = "".join(chr(33 + i) for i in range(90))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, "}" + text[:49]),
        (4, "~" + text[:50] + "~"),
        (5, text[30:]),
    ]
    removed_spans = values(remove_repeated_passages(corpus(rows)), "doc_id", "spans")
    assert removed_spans == [(1, []), (2, []), (3, []), (4, [(1, 51)]), (5, [])]


@pytest.mark.parametrize("length", [50, 9])
def test_duplicates_footers_and_edge_cases_match_brute_force(corpus, length):
    rows = make_repetitive_corpus()
    assert values(
        remove_repeated_passages(corpus(rows), length)
    ) == brute_force_passage_dedup(rows, length)


def test_frequent_anchors_and_hot_keys_match_brute_force(
    corpus, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(anchors, "_BUCKET_PIECES", 400)
    monkeypatch.setattr(anchors, "_COUNTING_STEP", 2)
    rows = make_repetitive_corpus()
    assert values(
        remove_repeated_passages(corpus(rows), shard_bytes=1500)
    ) == brute_force_passage_dedup(rows)


def test_handles_empty_input_and_documents_shorter_than_window(corpus):
    assert values(remove_repeated_passages(corpus([]))) == []
    assert values(remove_repeated_passages(corpus([(1, None), (2, "a")]))) == [
        (1, 0, [], b""),
        (2, 1, [], b"a"),
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_passage_dedup(rows)
    ]
    assert values(queries.repeated_passages(spark, sample_dir)) == expected

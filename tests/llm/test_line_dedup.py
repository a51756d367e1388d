import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, get_texts_by_id, random_text
from tests.support import values
from tickfolio.llm import line_dedup
from tickfolio.llm.line_dedup import LineIndex, drop_common_lines
from tickfolio.llm.perfect_hash import BYTES_PER_KEY, CountTable


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_id = {
        doc_id: text.split("\n") for doc_id, text in get_texts_by_id(rows).items()
    }
    doc_counts = Counter(
        key
        for lines in lines_by_id.values()
        for key in set(map(normalize, lines))
        if key
    )
    retained_lines = {
        doc_id: [line for line in lines if doc_counts[normalize(line)] < min_documents]
        for doc_id, lines in lines_by_id.items()
    }
    return [
        (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
            "\n".join(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_id.items()
    ]


def make_repetitive_corpus():
    rng = random.Random(3)
    line_pool = [random_text(seed, 3) for seed in range(60)] + [
        "",
        " ",
        "x",
        "É",
        "é",
        " x",
    ]
    padding_formats = ["{}", " {}\r", "\t{}\x0b"]
    rows = [
        (
            i,
            "\n".join(
                rng.choice(padding_formats).format(line)
                for line in rng.choices(line_pool, k=i % 14)
            ),
        )
        for i in range(100)
    ]
    rows += [
        (200 + i, "Ten Times" if i % 2 else "ten times\nTEN TIMES") for i in range(10)
    ]
    return rows + [(300 + i, "nine\nnine\n") for i in range(9)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("size", [1, 63, 20_000])
def test_count_table_uses_minimal_perfect_hash(size):
    high, low = np.random.default_rng(size).integers(0, 2**64, (2, 2 * size), np.uint64)
    row = CountTable.build(high[:size], low[:size], np.arange(size) + 1).to_row()
    table = CountTable.from_row(row)
    assert sorted(table.slots(high[:size], low[:size])) == list(range(size))
    assert list(table.lookup(high, low)) == [*range(1, size + 1), *[0] * size]
    assert sum(map(len, row.values())) <= BYTES_PER_KEY * size + 100


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_matches_brute_force_with_and_without_broadcast(
    corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_COPY", 20)
    rows = make_repetitive_corpus()
    index = LineIndex.build(corpus(rows), keys_per_shard=3)
    for min_documents in (2, 10):
        cleaned_df = drop_common_lines(
            corpus(rows), index, min_documents, broadcast_bytes
        )
        assert values(cleaned_df) == brute_force_line_dedup(rows, min_documents)


def test_empty_index_drops_nothing_and_rejects_threshold_below_minimum(corpus):
    index = LineIndex.build(corpus([]))
    assert values(drop_common_lines(corpus([]), index)) == []
    assert values(drop_common_lines(corpus([(1, "a\nb"), (2, None)]), index)) == [
        (1, 2, 0, "a\nb"),
        (2, 1, 0, ""),
    ]
    with pytest.raises(ValueError):
        drop_common_lines(corpus([]), index, min_documents=1)

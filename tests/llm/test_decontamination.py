import random
import re

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    random_text,
    random_words,
)
from tests.support import values
from tickfolio.llm.decontamination import build_contamination_report, drop_contaminated
from tickfolio.llm.phrase_index import PhraseIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(rows, items, size=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngrams = [
        (item_id, words[start : start + size])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - size + 1, 1))
    ]
    results = []
    for doc_id, text in get_texts_by_id(rows).items():
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def test_contamination_requires_13_gram_match_and_5_percent_overlap(corpus, frame):
    item_words = random_words(1, 20)
    excerpt = "-".join(item_words[3:16]).title().replace("É", "é")
    rows = [
        (1, " ".join(item_words[:12])),
        (2, f"{excerpt} {random_text(2, 247)}"),
        (3, f"{excerpt} {random_text(2, 248)}"),
    ]
    benchmark = frame(BENCHMARK_SCHEMA, (5, " ".join(item_words)))
    assert values(build_contamination_report(corpus(rows), benchmark)) == [
        (1, 12, 0, [], False),
        (2, 260, 13, ["5"], True),
        (3, 261, 13, ["5"], False),
    ]
    clean_df = drop_contaminated(corpus(rows), benchmark)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        corpus([]).columns,
        [1, 3],
    )


def test_overlaps_short_items_and_edge_cases_match_brute_force(
    corpus, frame, no_broadcasts
):
    rng = random.Random(2)

    def make_text(num_words):
        return " ".join(rng.choices(["a", "B", "c"], k=num_words))

    rows = [
        *((doc_id, make_text(doc_id * 4)) for doc_id in range(25)),
        (30, "a " * 20),
        *EDGE_CASE_ROWS,
    ]
    items = [
        (9, make_text(12)),
        (10, make_text(9)),
        (11, "a a a a a a"),
        (11, "a a a a a a"),
        (12, "Repeated, row!"),
    ]
    items += [
        (None, "two texts"),
        (13, None),
        (14, "..."),
        (15, "words that no document has"),
    ]
    report_df = build_contamination_report(
        corpus(rows), frame(BENCHMARK_SCHEMA, *items), window=5
    )
    assert values(report_df) == brute_force_overlap(rows, items, size=5)


def test_proximity_search_allows_gaps_and_reordering(corpus, frame, tmp_path):
    rows = [
        (1, "red rare fox"),
        (2, "red big rare fox"),
        (3, "so rare fox red"),
        (4, "red fox"),
        (5, "rare red red"),
    ]
    index = PhraseIndex.build(corpus([*rows, (6, "fox fox")]), str(tmp_path / "index"))
    phrases = frame(
        "phrase_id int, words array<string>", (7, ["red", "rare", "fox"]), (8, [])
    )
    assert values(index.search(phrases)) == [(7, 1, 0, 2)]
    assert values(index.search(phrases, slop=1)) == [(7, 1, 0, 2), (7, 2, 0, 3)]
    assert values(index.search(phrases, slop=3)) == [
        (7, 1, 0, 2),
        (7, 2, 0, 3),
        (7, 3, 1, 3),
    ]


def test_repeated_phrase_words_require_distinct_positions(corpus, frame, tmp_path):
    rows = [
        (1, "very rare"),
        (2, "very very rare"),
        (3, "very so very rare"),
        (4, "very so so very rare"),
        (5, "rare"),
    ]
    index = PhraseIndex.build(corpus(rows), str(tmp_path / "index"))
    phrases = frame("phrase_id int, words array<string>", (7, ["very", "very", "rare"]))
    assert values(index.search(phrases, slop=1)) == [(7, 2, 0, 2), (7, 3, 0, 3)]


def test_empty_tables(corpus, frame):
    assert (
        values(
            build_contamination_report(corpus([]), frame(BENCHMARK_SCHEMA, (1, "a")))
        )
        == []
    )
    assert values(
        build_contamination_report(corpus([(1, "a")]), frame(BENCHMARK_SCHEMA))
    ) == [(1, 1, 0, [], False)]

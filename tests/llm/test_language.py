import math
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import values
from tickfolio.llm import queries
from tickfolio.llm.language import (
    filter_by_language_confidence,
    predict_language,
    train_language_model,
)
from tickfolio.llm.sharing import broadcast_value

# Two synthetic languages.
TRAINING_ROWS = [
    ("aa", "kala mana kala tana ika"),
    ("aa", "Mana, kalama!"),
    ("oo", "porto sorro porto ika lorso"),
    (None, "porto porto porto"),
    ("oo", None),
    ("no-letters", "123"),
]


@pytest.fixture(scope="module")
def model(frame):
    return train_language_model(frame("lang string, text string", *TRAINING_ROWS))


def collect_predictions(documents, model):
    predictions_df = documents.select(
        "doc_id",
        predict_language(documents.sparkSession, model, "text").alias("predicted"),
    )
    return {
        doc_id: tuple(prediction) for doc_id, prediction in predictions_df.collect()
    }


def brute_force_prediction(text_words):
    def extract_features(word, length):
        return (
            [
                f" {word} "[start : start + length]
                for start in range(len(word) + 3 - length)
            ]
            if length
            else [word]
        )

    training_words = {
        "aa": "kala mana kala tana ika mana kalama".split(),
        "oo": "porto sorro porto ika lorso".split(),
    }
    log_scores = Counter()
    for word in text_words:
        for length in (0, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(f for w in words for f in extract_features(w, length))
                for lang, words in training_words.items()
            }
            if known_features := [
                f
                for f in extract_features(word, length)
                if any(f in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    log_scores[lang] += sum(
                        math.log10(counts[f] / counts.total() or 2e-7)
                        for f in known_features
                    ) / len(known_features)
                break
    likelihoods = {
        lang: 10 ** (log_score / len(text_words))
        for lang, log_score in log_scores.items()
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    return best_lang, pytest.approx(
        likelihoods[best_lang] / sum(likelihoods.values()), abs=1e-3
    )


def test_known_words_and_each_backoff_level_match_brute_force(corpus, model):
    texts = [
        "kala",
        "ika",
        "portos",
        "zporz",
        "zzrozz",
        "zzzpzzz",
        "kala porto sorro",
        "mana lorso tanaka",
    ]
    expected = {
        doc_id: brute_force_prediction(text.split())
        for doc_id, text in enumerate(texts)
    }
    assert collect_predictions(corpus(enumerate(texts)), model) == expected


def test_long_text_is_not_truncated(corpus, model):
    assert (
        collect_predictions(
            corpus([(1, "kala " * 300_000 + "PORTO " * 600_000)]), model
        )[1][0]
        == "oo"
    )


def test_only_texts_without_letters_are_undetermined(corpus, model):
    predictions = collect_predictions(
        corpus([*EDGE_CASE_ROWS, (1, "12 + 3 ́"), (2, "日本語")]), model
    )
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0)
    } == {-9001, -9002, -9003, 1}
    assert predictions[2][1] == pytest.approx(0.5, abs=0.05)
    assert None in predictions


def test_filter_preserves_columns_and_keeps_mixed_language_texts(corpus, model):
    documents = corpus([(1, "kala mana"), (2, "kala porto"), (3, "..."), (4, None)])
    filtered_df = filter_by_language_confidence(documents, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        documents.columns,
        [1, 2],
    )
    assert values(
        filter_by_language_confidence(documents, model, min_score=0.9), "doc_id"
    ) == [1]


@pytest.mark.parametrize(
    "lessons", [TRAINING_ROWS[:2], TRAINING_ROWS], ids=["one language", "two languages"]
)
def test_filter_drops_unknown_languages_even_with_few_trained_languages(
    frame, corpus, lessons
):
    trained_model = train_language_model(
        frame("lang string, text string", *lessons, *lessons)
    )
    # Synthetic texts: known words, unseen words in the same language, mixed languages, and three unknown languages.
    texts = [
        "kala mana",
        "kalana tanama",
        "kala 日本語",
        "日本語",
        "привет мир",
        "nkit lmin aktl",
    ]
    assert values(
        filter_by_language_confidence(corpus(enumerate(texts)), trained_model), "doc_id"
    ) == [0, 1, 2]


def test_filter_falls_back_to_characters_for_low_resource_languages(corpus, model):
    assert values(
        filter_by_language_confidence(
            corpus([(1, "nakil milka"), (2, "日本語")]), model
        ),
        "doc_id",
    ) == [1]


def test_empty_tables(frame, corpus, model):
    empty_model = train_language_model(frame("lang string, text string"))
    assert collect_predictions(corpus([(1, "kala")]), empty_model) == {1: ("und", 0.0)}
    assert (
        filter_by_language_confidence(corpus([(1, "kala")]), empty_model).count() == 1
    )
    assert collect_predictions(corpus([]), model) == {}


def test_model_respects_max_entries(frame):
    assert (
        len(
            train_language_model(
                frame("lang string, text string", *TRAINING_ROWS), max_entries=9
            ).entry_scores
        )
        == 9
    )


def test_broadcast_model_unpickles_without_package_installed(spark, model):
    unpickle_script = "import pickle, sys; sys.modules['tickfolio'] = None; print(*pickle.load(sys.stdin.buffer).languages)"
    with open(broadcast_value(spark, model)._path, "rb") as broadcast_file:
        assert subprocess.check_output(
            [sys.executable, "-c", unpickle_script], stdin=broadcast_file
        ).split() == [b"aa", b"oo"]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )

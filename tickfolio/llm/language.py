"""Language identification using a word-level model with character n-gram backoff.

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary (OOV) words back off to
character n-grams, using the longest length with at least one match in the model. Each text is assigned the language
with the highest mean word score. The method is from Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.llm.batches import (
    Words,
    iter_chunks,
    expand_ranges,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    iter_text_slices,
)
from tickfolio.llm.sharing import broadcast_value, use_small_batches
from tickfolio.llm.staging import broadcast_if_small, scratch_space

UNDETERMINED = "und"

# Sentinel n-gram length for whole-word features.
_WHOLE_WORD = 0
# Scores are fixed-point log10 values (integer thousandths), so their sums do not depend on batching.
_SCORE_SCALE = 1000
# A feature missing from a language is treated as having the minimum frequency divided by this factor.
_UNSEEN_FEATURE_FACTOR = 10
# Minimum coverage an n-gram length needs in a language before unknown n-grams of that length penalize a text.
_MIN_NGRAM_COVERAGE = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """Sparse mapping from sorted ``features`` to (language, log frequency above the floor) entries.

    ``telling_lengths`` holds the n-gram length used to compute familiarity for each language.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    entry_offsets: np.ndarray
    entry_languages: np.ndarray
    entry_scores: np.ndarray
    telling_lengths: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's language (``lang_pred``) and its probability (``score``), based on mean word scores."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            tokens = Words.split(texts)
            word_counts, lang_indices, confidence = self._best(
                tokens, _extract_letter_words(tokens.distinct)
            )
            labels[word_counts > 0] = np.array(self.languages, object)[
                lang_indices[word_counts > 0]
            ]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), confidence], ["lang_pred", "score"]
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``predict`` score and familiarity (mean vocabulary coverage per word, 0 to 1)."""
        tokens = Words.split(texts)
        words = _extract_letter_words(tokens.distinct)
        word_counts, lang_indices, confidence = self._best(tokens, words)
        lengths = self.telling_lengths[lang_indices]
        familiarity_sums = np.zeros(len(texts))
        for length in np.unique(lengths).tolist():
            totals = tokens.sum_per_text(
                words.sum_per_text(self._familiarity(words.distinct, length))
            )
            familiarity_sums[lengths == length] = totals[lengths == length]
        return confidence, familiarity_sums / word_counts.clip(min=1) / _SCORE_SCALE

    def _best(
        self, tokens: Words, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, top language index and that language's probability (0 if it has no words)."""
        word_counts = tokens.sum_per_text(np.diff(words.offsets))
        totals = [
            tokens.sum_per_text(words.sum_per_text(column))
            for column in self._scores(words.distinct).T
        ]
        means = np.stack(totals) / word_counts.clip(min=1) / _SCORE_SCALE
        return (
            word_counts,
            means.argmax(axis=0),
            (word_counts > 0) / (10 ** (means - means.max(axis=0))).sum(axis=0),
        )

    def _look_up(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's index in the model and a mask of the features that were found."""
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        return indices, self.features[indices] == features

    def _familiarity(self, words: pa.Array, length: int) -> np.ndarray:
        """Return per-word coverage in thousandths: 1000 if in vocabulary, else the known share of its n-grams."""
        coverage = np.full(len(words), _SCORE_SCALE, np.int32)
        oov_indices = np.flatnonzero(
            ~self._look_up(_extract_features(words, _WHOLE_WORD)[1])[1]
        )
        word_indices, features = _extract_features(words.take(oov_indices), length)
        # Ignore padding-space unigrams: they occur in every language and carry no signal.
        has_letters = ~np.isin(features, _extract_features(pa.array([""]), 1)[1])
        word_indices = word_indices[has_letters]
        is_known = self._look_up(features[has_letters])[1]
        sizes = np.bincount(word_indices, minlength=len(oov_indices)).clip(min=1)
        coverage[oov_indices] = np.rint(
            np.bincount(word_indices[is_known], minlength=len(oov_indices))
            * _SCORE_SCALE
            / sizes
        )
        return coverage

    def _scores(self, words: pa.Array) -> np.ndarray:
        """Score each word per language, backing off from the whole word to shorter n-grams until a feature matches."""
        n_languages = len(self.languages)
        scores = np.zeros((len(words), n_languages), np.int32)
        unscored = np.arange(len(words))
        for length in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            word_indices, features = _extract_features(words.take(unscored), length)
            feature_indices, is_known = self._look_up(features)
            word_indices = word_indices[is_known]
            feature_indices = feature_indices[is_known]

            sizes = (
                self.entry_offsets[feature_indices + 1]
                - self.entry_offsets[feature_indices]
            )
            entries = expand_ranges(self.entry_offsets[feature_indices], sizes)
            flat_indices = (
                np.repeat(word_indices, sizes) * n_languages
                + self.entry_languages[entries]
            )
            sums = np.bincount(
                flat_indices, self.entry_scores[entries], len(unscored) * n_languages
            ).reshape(-1, n_languages)
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            scores[unscored] = np.rint(sums / match_counts.clip(min=1)[:, None])
            unscored = unscored[match_counts == 0]
        return scores


def train_language_model(
    labelled: DataFrame,
    longest_ngram: int = 4,
    min_frequency: float = 2e-6,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model from the word and character n-gram counts of ``text``, grouped by ``lang``.

    Features need a relative frequency of at least ``min_frequency`` within their language and n-gram length. Only the
    ``max_entries`` most frequent are kept, capping the model at 24 * ``max_entries`` bytes. Rows with no label or no
    letters are ignored, and duplicate rows are counted each time. Empty input produces a model with no languages.
    """
    use_small_batches(labelled.sparkSession)
    word_counts = (
        labelled.select("lang", "text")
        .dropna()
        .mapInArrow(_count_words, "lang string, word string, count bigint")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    feature_counts = (
        word_counts.mapInArrow(
            partial(_count_features, longest_ngram),
            "lang string, length int, feature bigint, count bigint",
        )
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_space(labelled.sparkSession, "language") as scratch:
        counts = scratch.store(feature_counts)
        totals = scratch.store(
            counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
        )
        entries = (
            counts.join(broadcast_if_small(totals), ["lang", "length"])
            .select(
                "feature",
                "lang",
                "length",
                "count",
                (F.col("count") / F.col("total")).alias("frequency"),
            )
            .filter(F.col("frequency") >= min_frequency)
            .orderBy(F.desc("frequency"), "feature", "lang")
            .limit(max_entries)
            .toArrow()
            .sort_by("feature")
        )

    languages = sorted(entries["lang"].unique().to_pylist())
    features, sizes = np.unique(entries["feature"].to_numpy(), return_counts=True)
    log_ratios = np.log10(
        entries["frequency"].to_numpy() * _UNSEEN_FEATURE_FACTOR / min_frequency
    )
    return LanguageModel(
        languages=tuple(languages),
        longest_ngram=longest_ngram,
        features=features,
        entry_offsets=lengths_to_offsets(sizes),
        entry_languages=pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy(),
        entry_scores=np.rint(log_ratios * _SCORE_SCALE).astype(np.int32),
        telling_lengths=_select_ngram_lengths(entries, languages),
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` (0 to 1) for each full text, without a shuffle.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties go to
    the language that sorts first. Text in an unknown script scores roughly 1 / number of languages.
    """
    use_small_batches(spark)
    broadcast_model = broadcast_value(spark, model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    return predict(text)


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Keep the rows that meet both ``min_score`` and ``min_familiarity``, preserving all columns.

    The score is only relative to the trained languages. Familiarity (see ``LanguageModel.judge``) measures whether a
    text resembles any of them, however few there are. The defaults accept an even mix of two languages, and therefore
    also languages closely related to a trained one. If the model has no languages, all rows are kept.
    """
    if not model.languages:
        return documents
    use_small_batches(documents.sparkSession)
    broadcast_model = broadcast_value(documents.sparkSession, model)

    @F.arrow_udf("boolean")
    def meets_thresholds(texts: pa.Array) -> pa.Array:
        metrics = (
            broadcast_model.value.judge(texts[text_slice])
            for text_slice in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    (score >= min_score) & (familiarity >= min_familiarity)
                    for score, familiarity in metrics
                ]
            )
        )

    return documents.filter(meets_thresholds("text"))


def _select_ngram_lengths(entries: pa.Table, languages: list[str]) -> np.ndarray:
    """Return each language's longest n-gram length with sufficient estimated coverage of new text, defaulting to 1.

    Features seen only once are excluded, since their total frequency estimates that of unseen features (Good-Turing).
    """
    coverage = (
        entries.filter(pc.field("count") > 1)
        .group_by(["lang", "length"])
        .aggregate([("frequency", "sum")])
    )
    lengths = dict.fromkeys(languages, 1)
    for row in coverage.filter(
        pc.field("frequency_sum") >= _MIN_NGRAM_COVERAGE
    ).to_pylist():
        lengths[row["lang"]] = max(lengths[row["lang"]], row["length"])
    return np.array(list(lengths.values()), np.int32)


def _extract_letter_words(tokens: pa.Array) -> Words:
    """Extract lowercased runs of letters, including combining marks, from each token."""
    pieces = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " "), " "
    )
    return Words.select(pieces, pc.match_substring_regex(pieces.flatten(), r"\pL"))


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes, for whole words or for the n-grams of each space-padded word."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    ngram_counts = (padded_lengths - length + 1).clip(min=0)
    starts = expand_ranges(lengths_to_offsets(padded_lengths)[:-1], ngram_counts)
    hashes = np.full(len(starts), length << 32, np.uint64)
    for offset in range(length):
        hashes = combine_hashes(hashes, code_points[starts + offset])
    return np.repeat(np.arange(len(words)), ngram_counts), hashes.view(np.int64)


def _iter_chunks_by_language(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["lang"], language))], column
            ):
                yield language, chunk


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, chunk in _iter_chunks_by_language(batches, "text"):
        tokens = Words.split(chunk["text"])
        words = _extract_letter_words(tokens.distinct)
        counts = np.bincount(
            words.codes, np.repeat(np.bincount(tokens.codes), np.diff(words.offsets))
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(counts)),
                "word": words.distinct,
                "count": counts.astype(np.int64),
            }
        )


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, chunk in _iter_chunks_by_language(batches, "word"):
        for length in range(longest_ngram + 1):
            word_indices, hashes = _extract_features(chunk["word"], length)
            features, feature_indices = np.unique(hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(features)),
                    "length": np.full(len(features), length, np.int32),
                    "feature": features,
                    "count": np.bincount(
                        feature_indices, chunk["count"].to_numpy()[word_indices]
                    ).astype(np.int64),
                }
            )

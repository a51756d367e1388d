"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each Parquet file holds the postings of one corpus partition, sorted by term.
Building it needs no shuffle, and even the most frequent word is distributed across all files. A term is the 64-bit
hash of a word. Each document ends with a sentinel posting (the empty string) whose position is the document's length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfolio.llm.corpus import select_document_texts, tokenize_words
from tickfolio.llm.staging import (
    ScratchTables,
    broadcast_if_small,
    bloom_prefilter,
    scratch_space,
)
from tickfolio.sources.filesystem import literal_path
from tickfolio.workspace import materialize

_POSTING_SCHEMA = "term bigint, doc_id bigint, position int"
_CANDIDATE_COLUMNS = ["phrase_id", "doc_id", "start"]
_END_OF_TEXT = ""


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index whose ``postings`` record each ``term`` with its ``doc_id`` and zero-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> "PhraseIndex":
        """Tokenize every document with ``tokenize_words`` and write the index to a new folder."""
        words = F.concat(tokenize_words("text"), F.array(F.lit(_END_OF_TEXT)))
        (
            select_document_texts(documents)
            .select("doc_id", F.posexplode(words).alias("position", "word"))
            .select(F.xxhash64("word").alias("term"), "doc_id", "position")
            .sortWithinPartitions("term")
            .write.parquet(folder)
        )
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_POSTING_SCHEMA).parquet(literal_path(folder)))

    def document_lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        sentinels = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_OF_TEXT))
        )
        return sentinels.select(
            "doc_id", F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique numeric ``phrase_id`` and a ``words`` array.

        The result has ``phrase_id``, ``doc_id`` and the ``first`` and ``last`` matched positions. Each word may be
        up to ``slop`` positions from its expected position relative to the phrase's rarest word, but must match a
        distinct position. An empty phrase matches nothing.

        The posting lists of the two rarest words are intersected first. The other lists, which are much longer,
        are read only for the remaining candidate documents.
        """
        with scratch_space(phrases.sparkSession, "phrase-search") as scratch:
            slots = self._slots_by_rarity(phrases, scratch)
            anchor_starts = self._phrase_starts(
                slots.filter(F.col("rarity") == 1), slop=0
            )
            second_starts = self._phrase_starts(
                slots.filter(F.col("rarity") == F.least(F.lit(2), "n_slots")), slop
            )
            candidates = scratch.store(
                anchor_starts.join(second_starts, _CANDIDATE_COLUMNS, "left_semi")
            )
            return materialize(self._complete(candidates, slots, slop))

    def _slots_by_rarity(self, phrases: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Explode phrases into one slot (``offset``, ``term``) per word; ``rarity`` 1 has the shortest posting list."""
        words = phrases.select(
            "phrase_id", F.size("words").alias("n_slots"), F.posexplode("words")
        )
        slots = scratch.store(
            words.select(
                "phrase_id",
                "n_slots",
                F.col("pos").alias("offset"),
                F.xxhash64("col").alias("term"),
            )
        )
        frequencies = (
            bloom_prefilter(self.postings, slots, "term").groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        slots_with_counts = slots.join(
            broadcast_if_small(scratch.store(frequencies)), "term", "left"
        )
        return scratch.store(
            slots_with_counts.withColumn("rarity", F.row_number().over(rarity_window))
        )

    def _phrase_starts(self, slots: DataFrame, slop: int) -> DataFrame:
        """Return candidate start positions from one word per phrase, by subtracting its offset from its postings."""
        hits = bloom_prefilter(self.postings, slots, "term").join(
            broadcast_if_small(slots), "term"
        )
        return hits.select(
            "phrase_id",
            "doc_id",
            _explode_slop_positions(slop, F.col("position") - F.col("offset")).alias(
                "start"
            ),
        )

    def _complete(
        self, candidates: DataFrame, slots: DataFrame, slop: int
    ) -> DataFrame:
        """Return the candidates that have a matching posting for every word of the phrase."""
        expected = candidates.join(broadcast_if_small(slots), "phrase_id").withColumn(
            "position", _explode_slop_positions(slop, F.col("start") + F.col("offset"))
        )
        postings = bloom_prefilter(
            bloom_prefilter(self.postings, candidates, "doc_id"), slots, "term"
        )
        # Without slop, slots and postings match one-to-one, so a row count is enough.
        n_filled = (
            _count_filled_slots(F.collect_list(F.struct("term", "offset", "position")))
            if slop
            else F.count("*")
        )
        return (
            expected.join(postings, ["doc_id", "position", "term"])
            .groupBy(*_CANDIDATE_COLUMNS, "n_slots")
            .agg(
                n_filled.alias("filled"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
            )
            .filter(F.col("filled") == F.col("n_slots"))
            .select("phrase_id", "doc_id", "first", "last")
        )


def _count_filled_slots(matches: Column) -> Column:
    """Count the slots that can be assigned a distinct position.

    All slots have the same slop, so greedily assigning each the earliest unused position is optimal.
    """

    def assign_slot(acc: Column, match: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        has_conflict = (previous["offset"] == match["offset"]) | (
            previous["position"] >= match["position"]
        )
        return F.when(
            (previous["term"] == match["term"]) & has_conflict, acc
        ).otherwise(F.array_append(acc, match))

    return F.size(
        F.aggregate(F.sort_array(matches), F.slice(matches, 1, 0), assign_slot)
    )


def _explode_slop_positions(slop: int, position: Column) -> Column:
    """Generate one row for each position within ``slop`` of ``position``."""
    return F.explode(F.sequence(position - slop, position + slop)) if slop else position

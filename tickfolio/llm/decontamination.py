"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfolio.llm.corpus import deduplicate_by_id, tokenize_words, exclude_doc_ids
from tickfolio.llm.phrase_index import PhraseIndex
from tickfolio.llm.staging import broadcast_if_small, scratch_space
from tickfolio.workspace import materialize


def compute_benchmark_overlap(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for every indexed document.

    Each n-gram of ``window`` words in a benchmark item (``item_id``, ``text``) is searched as a phrase; shorter items
    are searched whole. ``slop`` is passed to ``PhraseIndex.search``. ``n_hit`` counts the document's words covered by
    any match, and ``items`` lists the matched item ids, sorted as strings. A document is contaminated if matches cover
    at least one word and at least ``min_percent`` percent of its words.

    Null or empty texts have no words, in both documents and items. Items with a null id count toward ``n_hit`` but are
    not listed, and duplicate items are listed once. If the benchmark is empty, no document is contaminated.
    """
    with scratch_space(benchmark.sparkSession, "decontamination") as scratch:
        ngrams = scratch.store(_build_benchmark_windows(benchmark, window))
        distinct_ngrams = ngrams.select("words").distinct()
        phrases = scratch.store(
            distinct_ngrams.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrase_items = scratch.store(
            ngrams.join(phrases, "words").select("phrase_id", "item_id")
        )
        matches = index.search(phrases, slop)
        matched_items = (
            matches.select("phrase_id", "doc_id")
            .join(broadcast_if_small(phrase_items), "phrase_id")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        )
        doc_lengths = index.document_lengths()
        n_hit = F.coalesce("n_hit", F.lit(0))
        return materialize(
            doc_lengths.join(_count_covered_words(matches), "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("items", F.array()).alias("items"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, **rule: int
) -> DataFrame:
    """Build a temporary phrase index and run ``compute_benchmark_overlap`` against it.

    Null and duplicate ids are handled by ``deduplicate_by_id``. If ``documents`` is empty, the report is empty.
    """
    with scratch_space(documents.sparkSession, "phrase-index") as scratch:
        return compute_benchmark_overlap(
            PhraseIndex.build(documents, scratch.new_path()), benchmark, **rule
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **rule: int
) -> DataFrame:
    """Deduplicate by id and drop documents flagged by ``build_contamination_report``, preserving all columns."""
    contaminated = build_contamination_report(documents, benchmark, **rule).filter(
        "contaminated"
    )
    return exclude_doc_ids(deduplicate_by_id(documents), contaminated)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``words`` for each distinct n-gram of each benchmark item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize_words("text").alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return items.filter(F.size("words") > 0).select(
        "item_id", F.explode(F.array_distinct(ngrams)).alias("words")
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words in the union of each document's matched spans, as ``n_hit``."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_up_to = F.greatest(F.max("last").over(preceding_rows), F.col("first") - 1)
    newly_covered = F.greatest(F.col("last") - covered_up_to, F.lit(0))
    return (
        matches.withColumn("n_hit", newly_covered)
        .groupBy("doc_id")
        .agg(F.sum("n_hit").alias("n_hit"))
    )

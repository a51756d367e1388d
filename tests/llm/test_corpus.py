from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, get_texts_by_id
from tests.support import values
from tickfolio.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    tokenize_words,
)
from tickfolio.llm.staging import bloom_prefilter, scratch_space


def test_drops_null_ids_and_keeps_max_text_per_id(corpus):
    assert dict(
        values(select_document_texts(corpus(EDGE_CASE_ROWS)))
    ) == get_texts_by_id(EDGE_CASE_ROWS)


def test_deduplicate_by_id_breaks_text_ties_on_other_columns(frame):
    documents = frame(
        "source string, doc_id bigint, text string",
        ("a", 1, "same"),
        ("b", 1, "same"),
        ("z", 1, "less"),
    )
    deduplicated_df = deduplicate_by_id(
        documents.withColumn("tags", F.create_map("source", "text"))
    )
    assert values(deduplicated_df, "source", "doc_id", "text") == [("b", 1, "same")]
    assert deduplicated_df.columns == ["source", "doc_id", "text", "tags"]


def test_tokenize_words_lowercases_only_ascii_and_splits_on_ascii_punctuation(frame):
    tokenized_df = frame("text string", ("ÉTÉ_Day-2, don't GO",)).select(
        tokenize_words("text")
    )
    assert tokenized_df.first()[0] == ["ÉtÉ", "day", "2", "don", "t go"]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(200_000), spark.range(0, 200_000, 2), "id"
    )
    assert filtered_df.filter("id % 2 = 0").count() == 100_000
    assert filtered_df.count() < 101_000


def test_scratch_tables_are_removed_even_after_a_failure(spark):
    with pytest.raises(KeyError), scratch_space(spark, "test") as scratch:
        scratch_dir = Path(scratch.new_path().removeprefix("file:")).parent
        assert scratch.store(spark.range(3)).count() == 3 and scratch_dir.is_dir()
        raise KeyError
    assert not scratch_dir.exists()

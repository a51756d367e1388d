import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, replace_random_words, random_text
from tests.support import values

BENCHMARK_QUESTION = random_text(500, 30)
CLEAN_ROWS = [(doc_id, random_text(doc_id, 200)) for doc_id in range(1, 101)]
REJECTED_ROWS = [
    (201, "12 34"),
    (202, random_text(1, 200)),
    (203, replace_random_words(random_text(2, 200), 1, 2)),
    (204, f"{BENCHMARK_QUESTION} {random_text(501, 9)}"),
]


@pytest.fixture
def data_dir(corpus, frame, tmp_path):
    def write_inputs(rows):
        source = F.when(F.col("doc_id") > 20, "hot").otherwise(
            (F.col("doc_id") % 5).cast("string")
        )
        documents = corpus(rows).withColumns(
            {"lang": F.when(F.col("doc_id") != 3, "xx"), "source": source}
        )
        documents.write.parquet(str(tmp_path / "documents.parquet"))
        frame("item_id bigint, text string", (1, BENCHMARK_QUESTION)).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    base_dir = data_dir([*CLEAN_ROWS, *REJECTED_ROWS, *EDGE_CASE_ROWS])
    stage_input = spark.read.parquet(f"{base_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_input, base_dir).write.parquet(f"{base_dir}/{name}")
        stage_output = spark.read.parquet(f"{base_dir}/{name}")
        assert stage_output.columns == stage_input.columns or name == "token_files"
        dropped_ids[name] = set(values(stage_input, "doc_id")) - set(
            values(stage_output, "doc_id")
        )
        stage_input = stage_output

    dropped_by_mix = dropped_ids.pop("source_mix")
    assert dropped_by_mix and min(dropped_by_mix) > 20
    assert dropped_ids == {
        "language_id": {201, -9001, -9002, -9003},
        "near_duplicates": {202, 203, None},
        "decontamination": {204},
        "token_files": set(),
    }


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir([]))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )

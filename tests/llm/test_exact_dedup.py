from pyspark.sql import functions as F

from tests.llm.texts import random_text
from tests.support import values
from tickfolio.llm.exact_dedup import StreamingDeduplicator


def collect_decisions(deduplicator):
    return values(deduplicator.decisions(), "doc_id", "keep_id", "group_size", "kept")


def test_state_persists_across_runs_in_rocksdb(spark, corpus, tmp_path):
    source_dir = str(tmp_path / "doc uments")
    state_dir = tmp_path / "state"
    corpus(
        [(1, "Same"), (2, "É"), (3, None), (None, "same"), (4, random_text(1, 50_000))]
    ).write.parquet(source_dir)
    StreamingDeduplicator(spark, source_dir, str(state_dir)).update(files_per_batch=2)
    new_rows = [
        (9, "sAME"),
        (9, "sAME"),
        (5, "é"),
        (0, ""),
        (6, random_text(1, 50_000) + " "),
    ]
    corpus(new_rows).write.mode("append").parquet(source_dir)

    resumed = StreamingDeduplicator(spark, source_dir, str(state_dir))
    resumed.update()
    resumed.update()
    assert collect_decisions(resumed) == [
        (None, 9, 4, False),
        (0, 3, 2, False),
        (1, 9, 4, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (9, 9, 4, False),
        (9, 9, 4, True),
    ]
    assert list(state_dir.rglob("*.sst"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_distinct_documents(
    spark, corpus, tmp_path, no_broadcasts
):
    def first_char_digest(content):
        return F.substring(content, 1, 1).cast("binary")

    source_dir = str(tmp_path / "documents")
    corpus([(1, "ab"), (2, "AB"), (3, "ac"), (4, "b"), (5, "b")]).write.parquet(
        source_dir
    )
    deduplicator = StreamingDeduplicator(
        spark, source_dir, str(tmp_path / "state"), digest=first_char_digest
    )
    deduplicator.update()
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]
    assert collect_decisions(deduplicator) == expected


def test_empty_input_returns_no_decisions(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents"))
    deduplicator = StreamingDeduplicator(
        spark, str(tmp_path / "documents"), str(tmp_path / "state")
    )
    deduplicator.update()
    assert collect_decisions(deduplicator) == []

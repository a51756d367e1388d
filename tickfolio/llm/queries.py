"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table, replacing long texts with hashes."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfolio.llm.decontamination import build_contamination_report
from tickfolio.llm.encoding import Encoder
from tickfolio.llm.exact_dedup import StreamingDeduplicator
from tickfolio.llm.language import predict_language, train_language_model
from tickfolio.llm.licenses import scan_licenses
from tickfolio.llm.line_dedup import LineIndex, drop_common_lines
from tickfolio.llm.mixing import Mix, schedule_sources
from tickfolio.llm.near_duplicates import near_duplicate_classes
from tickfolio.llm.passage_dedup import remove_repeated_passages
from tickfolio.llm.staging import scratch_space
from tickfolio.llm.token_files import read_token_files, write_token_files
from tickfolio.sources.filesystem import literal_path
from tickfolio.workspace import new_work_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked ``held_out`` from model training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out))
    prediction = predict_language(spark, model, "text").alias("prediction")
    return documents.select("doc_id", prediction).select(
        "doc_id", is_held_out.alias("held_out"), "prediction.*"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    return write_and_verify_tokens(
        read_table(spark, data_dir, "documents"), new_work_path(spark, "tokens")
    )


def write_and_verify_tokens(
    documents: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the standard vocabulary; return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    write_token_files(
        documents,
        folder,
        Encoder.from_file(vocabulary_path, END_TOKEN_ID, by_word=True),
    )
    tokenized = read_token_files(documents.sparkSession, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication from empty state and report which copy of each document is kept."""
    with scratch_space(spark, "digests") as scratch:
        deduplicator = StreamingDeduplicator(
            spark, f"{data_dir}/documents.parquet", scratch.new_path()
        )
        deduplicator.update()
        return (
            deduplicator.decisions()
            .withColumn("text_sha256", F.lower(F.hex("digest")))
            .drop("digest")
        )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram shared with a benchmark item."""
    report = build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = drop_common_lines(documents, LineIndex.build(documents))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also appears in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents using a mix that caps each source at twice the mean document count per source."""
    documents = read_table(spark, data_dir, "documents")
    return schedule_sources(documents, Mix.balanced(documents))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, along with the match with the highest containment."""
    best_match = F.get("matches", 0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_licenses"),
        F.concat_ws(",", F.sort_array("matches.license")).alias("licenses"),
        best_match["license"].alias("best_license"),
        best_match["containment"].alias("containment"),
    )

"""Convert raw documents to token files: language filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last returns a subset of its input rows with all columns preserved. From the second stage on, ``doc_id`` is non-null
and unique. Every stage accepts an empty DataFrame.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from tickfolio.llm.decontamination import drop_contaminated
from tickfolio.llm.language import filter_by_language_confidence, train_language_model
from tickfolio.llm.mixing import Mix, select_mix
from tickfolio.llm.near_duplicates import drop_near_duplicates
from tickfolio.llm.queries import read_table, write_and_verify_tokens
from tickfolio.session import build_session
from tickfolio.sources.filesystem import literal_path
from tickfolio.workspace import new_work_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents; drop null, letterless and unknown-language texts."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cap each source at twice the mean document count per source, and save the reading order."""
    return select_mix(
        docs, Mix.balanced(docs), order_folder=new_work_path(spark, "reading-order")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new work subdirectory, then read them back and return a summary of each document."""
    return write_and_verify_tokens(docs, new_work_path(spark, "tokens"))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the work directory."""
    output_dir = new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(literal_path(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tickfolio").setLevel(logging.INFO)
    run(build_session(), sys.argv[1]).show()

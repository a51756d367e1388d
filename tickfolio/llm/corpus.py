"""Document id handling and text expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.llm.staging import broadcast_if_small
from tickfolio.workspace import materialize


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``. Only that column is scanned unless there are duplicate ids.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one with the greatest
    ``text`` is kept, with ties broken by the greatest JSON representation of the row.
    """
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = materialize(
        valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return valid_docs

    row = F.struct("*")
    sort_key = F.struct(
        *(["text"] if "text" in valid_docs.columns else []), F.to_json(row)
    )
    ranked = valid_docs.select("doc_id", row.alias("row"), sort_key.alias("rank"))
    duplicates = ranked.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return exclude_doc_ids(valid_docs, duplicate_ids).unionByName(deduplicated)


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, preserving column order. ``excluded`` is read twice."""
    excluded_ids = broadcast_if_small(
        excluded.select(F.col("doc_id").alias("unwanted_id"))
    )
    return documents.join(
        excluded_ids, F.col("doc_id") == excluded_ids["unwanted_id"], "left_anti"
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select each unique ``doc_id`` (see ``deduplicate_by_id``) and its ``text``, treating null text as empty."""
    return deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def tokenize_words(text: Column | str) -> Column:
    """Lowercase ASCII letters and split the text into words on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))

"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts are escaped by doubling
backslashes and inserting one after the first character of each control string, so no text can open or close a turn.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickfolio.llm.batches import iter_chunks
from tickfolio.llm.corpus import integer_divide

ROLE_START = "<|"
ROLE_END = "|>"
TURN_END = "</s>"

# This template's delimiters, plus strings that tokenizers for other common templates treat as special tokens.
CONTROL_STRINGS = (
    ROLE_START,
    ROLE_END,
    TURN_END,
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_ESCAPE_PATTERN = rf"(?=\\|{'|'.join(map(re.escape, CONTROL_STRINGS))})(.)"
_TURN_PATTERN = rf"(?s){re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)}\n(.*?){re.escape(TURN_END)}\n"

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SUMMARIES_PER_BATCH = 4096


def escape(text: Column) -> Column:
    """Reversibly escape backslashes and control strings."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    normalized: DataFrame, trained_role: str = "assistant", part_size: int = 256
) -> DataFrame:
    """Render the output of ``normalize_turns`` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of one escaped ``trained_role`` text.
    Every ``part_size`` positions form one row, so long conversations are distributed across tasks; concatenating the
    parts in order gives the full text. Null positions sort last, and ties on position are broken by ``turns``.
    Duplicate rows are all rendered, null ids form one conversation, and records without turns produce no output.
    """
    part_window = Window.partitionBy("conv_id", "part")
    records = normalized.select(
        "conv_id",
        integer_divide(F.col("position"), part_size).alias("part"),
        "position",
        "turns",
    )
    numbered = records.withColumn(
        "record_no", F.row_number().over(part_window.orderBy("position", "turns"))
    )
    turns = numbered.select(
        "conv_id", "part", "record_no", F.posexplode("turns").alias("turn_no", "turn")
    )

    suffix = f"{TURN_END}\n"
    rendered = F.concat(
        F.lit(ROLE_START),
        escape(F.col("turn.role")),
        F.lit(f"{ROLE_END}\n"),
        "text",
        F.lit(suffix),
    )
    span = F.struct(
        (F.col("end") - len(suffix) - F.length("text")).alias("start"),
        F.length("text").alias("length"),
    )
    turn_with_offsets = F.struct(
        "end",
        "rendered",
        F.when(F.col("turn.role") == trained_role, span).alias("span"),
    )
    return (
        turns.withColumn("text", escape(F.col("turn.text")))
        .withColumn("rendered", rendered)
        .withColumn(
            "end",
            F.sum(F.length("rendered")).over(
                part_window.orderBy("record_no", "turn_no")
            ),
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_with_offsets)).alias("placed"))
        .select(
            "conv_id",
            "part",
            F.array_join("placed.rendered", "").alias("formatted"),
            F.array_compact("placed.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only its formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the masked
    texts with no separator. Hashing is sequential, so all parts of a conversation stream through a single task.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = formatted.withColumn("turns", turns).select(
        F.col("conv_id").cast("bigint"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_parts.mapInArrow(
        _summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "transcript")
    )
    summaries = (
        _summarize_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while summary_batch := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(summary_batch, _SUMMARY_SCHEMA)


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    summary = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["masked"].encode())
        summary["n_turns"] += part["n_turns"]
        summary["loss_chars"] += len(part["masked"])
        summary["formatted_chars"] += part["formatted_chars"]
    return summary | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

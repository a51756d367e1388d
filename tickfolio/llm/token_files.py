"""Token ids stored in seekable zstandard files, so readers decompress only the requested documents.

A folder holds ``tokens-<number>.zst`` files and a Parquet ``manifest``. Each document is one frame. Sorted by name,
the files hold all documents in ascending id order, so ``zstd -dc tokens-*.zst`` outputs the raw token stream. Each
file's metadata frame lists its document ids. The manifest is written last, and a folder without it is incomplete.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfolio.llm.batches import CHUNK_BYTES, iter_chunks, find_run_starts
from tickfolio.llm.corpus import select_document_texts
from tickfolio.llm.encoding import Encoder
from tickfolio.llm.seekable import SeekableReader, SeekableWriter
from tickfolio.llm.sharing import broadcast_value, use_small_batches
from tickfolio.llm.staging import scratch_space
from tickfolio.sources.filesystem import (
    exists,
    literal_path,
    qualify_path,
    get_task_filesystem,
)

_FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, id_bytes bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    files: int | None = None,
    level: int = 3,
) -> None:
    """Tokenize each text in full and write the ids to ``folder``, which must be new and accessible to all executors.

    Writes up to ``files`` files, by default one per shuffle partition. A null or empty text produces only the end
    token, and an empty table produces an empty manifest. Null and duplicate document ids are handled by
    ``deduplicate_by_id``. Task retries are idempotent: a retry overwrites its file with identical bytes.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    use_small_batches(spark)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = (
        select_document_texts(documents)
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_fn = partial(
        _write_file, qualify_path(spark, folder), broadcast_value(spark, encoder), level
    )
    with scratch_space(spark, "token-files") as scratch:
        file_stats = scratch.store(sorted_docs.mapInArrow(write_fn, _FILE_SCHEMA))
        # There is only one row per file, so an unpartitioned window is safe.
        cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
        file_stats.withColumn(
            "start", cumulative_tokens - F.col("n_tokens")
        ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    Files and frames without a requested document are skipped. A checksum mismatch fails the read.
    """
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    manifest = spark.read.parquet(literal_path(f"{folder}/manifest"))
    read_fn = partial(_read_files, qualify_path(spark, folder), requested_ids)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_fn, _DOCUMENT_SCHEMA
    )


def fetch_documents(requests: DataFrame, folder: str) -> DataFrame:
    """Like ``read_token_files``, but for a DataFrame's ``doc_id`` column, such as a slice of a mix's schedule.

    The ids are never collected: each task handles one id range and opens only the files that overlap it. Null and
    unknown ids are dropped, and duplicate ids produce a single row.
    """
    spark = requests.sparkSession
    # Safe to collect: there is one row per file, and the file count was fixed at write time.
    manifest = (
        spark.read.parquet(literal_path(f"{folder}/manifest"))
        .toArrow()
        .sort_by("first_doc_id")
    )
    requested_ids = requests.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    read_fn = partial(
        _read_range, qualify_path(spark, folder), broadcast_value(spark, manifest)
    )
    return requested_ids.repartitionByRange(max(len(manifest), 1), "doc_id").mapInArrow(
        read_fn, _DOCUMENT_SCHEMA
    )


def _write_file(
    folder: str, encoder: Broadcast, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    task = TaskContext.get()
    filesystem, path = get_task_filesystem(folder)
    filename = f"tokens-{task.partitionId():010d}.zst"
    temp_path = f"{path}/_{filename}.{task.taskAttemptId()}"
    filesystem.create_dir(path)

    doc_ids, content_bytes = [], 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        writer = SeekableWriter(stream, level)
        for chunk in chain([first_chunk], chunks):
            doc_ids.append(chunk["doc_id"].to_numpy().astype("<i8"))
            for ids in encoder.value.encode(chunk["text"]):
                writer.add(ids)
                content_bytes += len(ids)
        writer.finish(np.concatenate(doc_ids).tobytes())
    filesystem.move(temp_path, f"{path}/{filename}")

    id_bytes = encoder.value.id_type.itemsize
    yield pa.record_batch(
        {
            "file": [filename],
            "first_doc_id": doc_ids[0][:1],
            "last_doc_id": doc_ids[-1][-1:],
            "n_tokens": [content_bytes // id_bytes],
            "id_bytes": [id_bytes],
        }
    )


def _read_range(
    folder: str, manifest: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requested_ids = pa.chunked_array(
        [batch["doc_id"] for batch in batches], pa.int64()
    ).to_numpy()
    if len(requested_ids):
        start = np.searchsorted(
            manifest.value["last_doc_id"].to_numpy(), requested_ids.min()
        )
        end = np.searchsorted(
            manifest.value["first_doc_id"].to_numpy(), requested_ids.max(), "right"
        )
        yield from _read_files(
            folder, requested_ids, iter(manifest.value[start:end].to_batches())
        )


def _read_files(
    folder: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = get_task_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if (
            wanted is None
            or (
                (entry["first_doc_id"] <= wanted) & (wanted <= entry["last_doc_id"])
            ).any()
        ):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _read_frames(
                    SeekableReader(stream), entry["start"], entry["id_bytes"], wanted
                )


def _read_frames(
    reader: SeekableReader, token_offset: int, id_bytes: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = np.frombuffer(reader.note(), "<i8")
    frames = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    )
    for batch_frames in np.split(
        frames, find_run_starts(reader.content_offsets[frames] // CHUNK_BYTES)
    )[1:]:
        token_arrays = [
            np.frombuffer(reader.frame(index), f"<u{id_bytes}")
            for index in batch_frames
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_frames],
                "start": token_offset
                + reader.content_offsets[batch_frames] // id_bytes,
                "n_tokens": [len(tokens) for tokens in token_arrays],
                "ids": [tokens.astype("<u4").tobytes() for tokens in token_arrays],
            }
        )

"""NumPy and Arrow helpers for executor-side batch processing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of bytes per byte of text, so the chunk size bounds per-task memory.
CHUNK_BYTES = 2 * 2**20

# 2 ** 64 divided by the golden ratio.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of roughly CHUNK_BYTES each, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(
        [*find_run_starts(byte_offsets // CHUNK_BYTES).tolist(), len(texts)]
    ):
        yield slice(start, end)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with roughly CHUNK_BYTES of ``column`` data each."""
    for batch in batches:
        for chunk_slice in iter_text_slices(batch[column]):
            yield batch[chunk_slice]
    # Python workers are reused across tasks, so release unused memory for the JVM's later stages.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def combine_hashes(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix unsigned ``values`` into the 64-bit hash ``state``, element-wise."""
    mixed = (state ^ values) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, dictionary-encoded so that expensive operations run once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        return cls.select(tokens, pc.greater(pc.binary_length(tokens.flatten()), 0))

    @classmethod
    def select(cls, tokens: pa.ListArray, is_word: pa.BooleanArray) -> "Words":
        """Filter each text's tokens by the ``is_word`` mask and dictionary-encode the result."""
        mask = is_word.to_numpy(zero_copy_only=False)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(mask)[tokens.offsets.to_numpy()],
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

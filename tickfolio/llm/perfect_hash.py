"""A static map from 128-bit keys to counts that uses a minimal perfect hash and two arrays instead of storing keys.

The hash is built from levels of bit arrays, as in Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets" (2017). A key with no collision sets its bit, and colliding keys are retried at the next level. A
key's slot is its bit's rank: the number of set bits before it. A fingerprint per slot detects keys never inserted.
"""

from dataclasses import dataclass

import numpy as np

from tickfolio.llm.batches import combine_hashes, lengths_to_offsets

_BITS_PER_KEY = 2
_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
}

HASH_TABLE_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_TYPES)
MAX_COUNT = 2**32 - 1
BYTES_PER_KEY = 13


@dataclass(frozen=True)
class CountTable:
    """A count table keyed by two unsigned 64-bit halves. Both determine the slot, and ``low`` is the fingerprint."""

    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray
    ) -> "CountTable":
        """Build a table from one or more distinct keys. Counts are capped at ``MAX_COUNT``."""
        levels, pending = [], np.arange(len(high))
        while len(pending):
            level_size = -(-_BITS_PER_KEY * len(pending) // 64) * 64
            positions = _compute_bit_positions(
                high[pending], low[pending], len(levels), level_size
            )
            levels.append(np.bincount(positions, minlength=level_size) == 1)
            pending = pending[~levels[-1][positions]]

        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        table = cls(
            np.array([len(level) for level in levels]),
            bits,
            np.empty_like(low),
            np.empty(len(low), np.uint32),
        )
        slots = table.slots(high, low)
        table.fingerprints[slots] = low
        table.counts[slots] = np.minimum(counts, MAX_COUNT)
        return table

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "CountTable":
        """Deserialize a table from a row produced by ``to_row``."""
        return cls(
            **{
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _ARRAY_TYPES.items()
            }
        )

    def to_row(self) -> dict[str, bytes]:
        """Serialize the arrays to the binary columns of ``HASH_TABLE_SCHEMA``."""
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in _ARRAY_TYPES.items()
        }

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a unique slot for each inserted key. Any other key maps to an arbitrary slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (level_offset, level_size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            positions = level_offset + _compute_bit_positions(
                high[pending], low[pending], level, level_size
            )
            words = self.bits[positions // 64]
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = words & bit_mask != 0
            slots[pending[found]] = (
                word_ranks[positions // 64] + np.bitwise_count(words & bit_mask - 1)
            )[found]
            pending = pending[~found]
        return slots

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if the key is not in the table."""
        slots = self.slots(high, low)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == low), self.counts[slots], 0
        )


def _compute_bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, level_size: int
) -> np.ndarray:
    return (
        combine_hashes(combine_hashes(level, high), low) % np.uint64(level_size)
    ).astype(np.int64)

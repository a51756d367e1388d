"""Encode texts as token ids using the ``tokenizers`` library."""

from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickfolio.llm.batches import Words, to_list_array

# Each worker caches token ids for the first words it sees, with no eviction. A full cache uses about 100 MB.
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Uncached words are encoded in batches of this size, joined into one string with a separator word.
_WORDS_PER_CALL = 128
_SEPARATOR = " ^ "


@dataclass
class Encoder:
    """Tokenizer wrapper that appends an end-of-document token id to each text.

    ``by_word`` encodes each distinct word once, which is many times faster. Enable it only if the tokenizer discards
    whitespace and never uses context across it; the token ids are then identical.
    """

    tokenizer: Tokenizer
    end_id: int
    by_word: bool = False
    _remembered: dict[str, bytes] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        max_id = max(self.end_id, *self.tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        separator_ids = self._ids(_SEPARATOR).tolist()
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else None

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Encoder":
        """Load a tokenizer from a local file and disable truncation and padding. Executors do not need the file."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, end_id, by_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, packed as ``id_type`` integers."""
        end_bytes = np.array(self.end_id, self.id_type).tobytes()
        if not self.by_word:
            return [self._ids(text).tobytes() + end_bytes for text in texts.to_pylist()]
        words = Words.split(texts)
        encoded = self._encode_words(
            words.distinct.to_numpy(zero_copy_only=False).tolist()
        ).take(words.codes)
        return [
            ids + end_bytes
            for ids in pc.binary_join(
                to_list_array(words.offsets, encoded), b""
            ).to_pylist()
        ]

    def _encode_words(self, words: list[str]) -> pa.BinaryArray:
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._encode_together([words[index] for index in batch_indices]),
            ):
                encoded[index] = ids
                if (
                    len(self._remembered) < _WORD_CACHE_SIZE
                    and len(words[index]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._remembered[words[index]] = ids
        return pa.array(encoded, pa.binary())

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words in one tokenizer call, falling back to one call per word if any produces the separator id."""
        ids = self._ids(_SEPARATOR.join(words))
        offsets = (np.flatnonzero(ids == self._separator_id) * ids.itemsize).tolist()
        if len(offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        return [
            packed[start + ids.itemsize : end]
            for start, end in pairwise([-ids.itemsize, *offsets, len(packed)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        # encode_batch_fast skips offset tracking, and a single-item batch uses only the task's own core.
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)

"""Zstandard's seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tickfolio.llm.batches import lengths_to_offsets

# Magic numbers, flag and record layouts from the format specification. All integers are little-endian.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = "<II"  # magic, content size
_ENTRY = "<III"  # compressed size, decompressed size, checksum
_FOOTER = "<IBI"  # number of frames, flags, magic


class CorruptFileError(ValueError):
    """Raised when a file's seek table is invalid or does not match its contents."""


class SeekableWriter:
    """Appends frames to a stream, keeping only a 12-byte seek table entry per frame in memory."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and append it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing ``metadata`` in a skippable frame, followed by the seek table."""
        compressed_metadata = zstandard.ZstdCompressor(write_checksum=True).compress(
            metadata
        )
        self._append(_pack_skippable_frame(_SKIPPABLE_MAGIC, compressed_metadata), b"")
        n_frames = len(self._entries) // struct.calcsize(_ENTRY)
        footer = struct.pack(_FOOTER, n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        if footer_pos < 0:
            raise CorruptFileError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_pos, footer_pos + struct.calcsize(_FOOTER))
        )
        table_pos = footer_pos - n_frames * struct.calcsize(_ENTRY)
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_pos < 0:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        frame_sizes, content_sizes, self._checksums = np.frombuffer(
            self._read(table_pos, footer_pos), "<3u4"
        ).T
        self._file_offsets = lengths_to_offsets(frame_sizes)
        self.content_offsets = lengths_to_offsets(content_sizes)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verified against its checksum."""
        content = self._decompress(*self._file_offsets[index : index + 2])
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} fails its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata that was passed to ``SeekableWriter.finish``."""
        return self._decompress(
            self._file_offsets[-2] + struct.calcsize(_SKIPPABLE_HEADER),
            self._file_offsets[-1],
        )

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {start} cannot be decompressed"
            ) from error

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

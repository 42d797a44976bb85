"""Read and write the Zstandard seekable format: independent frames, then a seek table with per-frame checksums.

The seek table is a skippable frame, so any zstd tool can also decompress the file sequentially.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallycast.llm.words import sizes_to_offsets

# The format's magic numbers and struct layouts.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(
    struct.calcsize, (SKIPPABLE_HEADER_FORMAT, ENTRY_FORMAT, FOOTER_FORMAT)
)


class CorruptFileError(ValueError):
    """Raised when a file is truncated or its content does not match its seek table."""


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self.stream, self.entries = stream, bytearray()
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        self._write_frame(self.compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing `metadata` in its own skippable frame, followed by the seek table."""
        self._write_frame(
            _build_skippable_frame(
                METADATA_MAGIC, metadata + xxhash.xxh32_digest(metadata)
            ),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT,
            len(self.entries) // ENTRY_BYTES,
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        )
        self.stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self.entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self.stream.write(frame)
        self.entries += struct.pack(
            ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reader that loads the seek table eagerly and frames on demand. `sizes` holds the decompressed frame sizes."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._read(table_end, FOOTER_BYTES)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        seek_table = self._read(
            table_end - n_frames * ENTRY_BYTES, n_frames * ENTRY_BYTES
        )
        compressed_sizes, decompressed_sizes, self.checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self.offsets = sizes_to_offsets(compressed_sizes)
        self.sizes = decompressed_sizes[:-1].astype(np.int64)
        if self.offsets[-1] + HEADER_BYTES + len(seek_table) != table_end:
            raise CorruptFileError("the seek table does not add up to the file's size")

    def note(self) -> bytes:
        payload = self._frames(len(self.sizes), len(self.sizes) + 1)[HEADER_BYTES:]
        if xxhash.xxh32_digest(payload[:-4]) != payload[-4:]:
            raise CorruptFileError("the note does not match its checksum")
        return payload[:-4]

    def contents(self, frame_indices: np.ndarray) -> Iterator[bytes]:
        """Yield the given frames, decompressed. Adjacent reads are coalesced to reduce object store requests."""
        for run in filter(
            len,
            np.split(frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1),
        ):
            compressed = memoryview(self._frames(run[0], run[-1] + 1))
            frame_offsets = (
                self.offsets[run[0] : run[-1] + 2] - self.offsets[run[0]]
            ).tolist()
            for index, (start, end) in zip(run.tolist(), pairwise(frame_offsets)):
                yield self._decompress(index, compressed[start:end])

    def _decompress(self, index: int, frame: memoryview) -> bytes:
        try:
            content = self.decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self.checksums[index],
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _frames(self, start: int, end: int) -> bytes:
        return self._read(
            int(self.offsets[start]), int(self.offsets[end] - self.offsets[start])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self.stream.seek(offset)
        return self.stream.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

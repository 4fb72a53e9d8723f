"""Files of independent zstandard frames with a seek table at the end.

Layout: one frame per part of a document, then a skippable frame listing the
documents, then a skippable frame with the seek table.  Any zstandard reader
can decompress the whole file; a reader that knows the tables fetches and
decompresses single documents.  All numbers are little-endian.

* Document table: for each document its key (signed 64 bits), 1 if it has a
  key or 0 (8 bits), and its number of frames (32 bits).
* Seek table: for each frame, the document table included, its compressed
  size, content size and checksum (the low 32 bits of the content's XXH64),
  32 bits each; then the number of frames (32 bits), a descriptor byte whose
  top bit says that checksums are present, and the magic number 0x8F92EAB1.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
DOCUMENT = np.dtype([("key", "<i8"), ("keyed", "u1"), ("frames", "<u4")])
FRAME = np.dtype([("packed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
# Content of one frame at most; longer documents span several.
FRAME_BYTES = 1 << 26


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary file; ``close`` writes both tables."""

    def __init__(self, sink: BinaryIO, level: int = 3):
        self.sink = sink
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.documents: list[tuple[int, int, int]] = []
        self.frames: list[tuple[int, int, int]] = []

    def add(self, key: int | None, content: bytes) -> None:
        cuts = range(0, max(1, len(content)), FRAME_BYTES)
        for at in cuts:
            part = content[at : at + FRAME_BYTES]
            packed = self.compress(part)
            self.sink.write(packed)
            self.frames.append((len(packed), len(part), checksum(part)))
        self.documents.append((key or 0, key is not None, len(cuts)))

    def close(self) -> None:
        table = np.array(self.documents, DOCUMENT).tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.frames.append((len(table) + 8, 0, checksum(b"")))
        seek = np.array(self.frames, FRAME).tobytes() + FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(seek)) + seek)


class FrameReader:
    """Reads documents by position from a file that supports seeking."""

    def __init__(self, source: BinaryIO):
        self.source = source
        self.source.seek(0, 2)
        size = self.source.tell()
        frames, flags, magic = FOOTER.unpack(self._bytes(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = size - FOOTER.size - frames * FRAME.itemsize
        self.frames = np.frombuffer(self._bytes(table, frames * FRAME.itemsize), FRAME)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        listed = self._bytes(int(self.offsets[-2]) + 8, int(self.frames["packed"][-1]) - 8)
        self.documents = np.frombuffer(listed, DOCUMENT)
        self.first_frame = np.concatenate([[0], np.cumsum(self.documents["frames"], dtype=np.int64)])

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def __len__(self) -> int:
        return len(self.documents)

    def key(self, position: int) -> int | None:
        found = self.documents[position]
        return int(found["key"]) if found["keyed"] else None

    def content(self, position: int) -> bytes:
        """Content of one document; only its own frames are read and checked."""
        parts = []
        for frame in range(self.first_frame[position], self.first_frame[position + 1]):
            packed, size, expected = (int(x) for x in self.frames[frame])
            part = zstandard.ZstdDecompressor().decompress(self._bytes(int(self.offsets[frame]), packed), size)
            if len(part) != size or checksum(part) != expected:
                raise ValueError(f"frame {frame} is damaged")
            parts.append(part)
        return b"".join(parts)

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        for position in range(len(self)):
            yield self.key(position), self.content(position)

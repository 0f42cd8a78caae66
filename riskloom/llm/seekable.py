"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

Any zstd tool can decompress the whole file. The seek table lets a reader decompress only the frames that cover
a requested byte range. An extra skippable frame just before the seek table stores the caller's index.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and binary layouts defined by the format specification.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

INDEX_MAGIC = 0x184D2A50
INDEX_HEADER_FORMAT = "<III"


class CorruptFileError(ValueError):
    """Raised when a file's contents do not match its seek table or checksums."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Compresses a byte stream into frames of ``frame_bytes`` uncompressed bytes each."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = bytearray()
        self._entries = []

    def write(self, content: bytes) -> None:
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._flush_frame()

    def _flush_frame(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._add(self._compressor.compress(content), content)

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self, index: bytes) -> None:
        """Flush the last frame, then write ``index`` and the seek table."""
        if self._pending:
            self._flush_frame()
        self._add(
            struct.pack(
                INDEX_HEADER_FORMAT, INDEX_MAGIC, len(index) + 4, _checksum(index)
            )
            + index,
            b"",
        )
        seek_table = np.array(self._entries, SEEK_ENTRY_DTYPE).tobytes()
        seek_table += struct.pack(
            FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(SKIPPABLE_HEADER_FORMAT, SEEK_TABLE_MAGIC, len(seek_table))
            + seek_table
        )


class FrameReader:
    """Provides random access to the uncompressed stream, verifying the checksum of every frame it reads."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_bytes = struct.calcsize(FOOTER_FORMAT)
        footer_offset = file.size() - footer_bytes
        n_frames, flags, magic = (
            struct.unpack(FOOTER_FORMAT, file.read_at(footer_bytes, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        table_bytes = n_frames * SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (
            CHECKSUM_FLAG,
            SEEKABLE_MAGIC,
        ) or not 0 < table_bytes <= footer_offset:
            raise CorruptFileError("The file does not end in a seek table")
        self._entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), SEEK_ENTRY_DTYPE
        )
        self._stored_at = np.r_[
            0, np.cumsum(self._entries["stored"], dtype=np.int64)
        ].tolist()
        self._content_at = np.r_[0, np.cumsum(self._entries["size"], dtype=np.int64)]
        if (
            self._stored_at[-1] + struct.calcsize(SKIPPABLE_HEADER_FORMAT) + table_bytes
            != footer_offset
        ):
            raise CorruptFileError("The seek table does not add up to the file's size")
        self._decompressor = zstandard.ZstdDecompressor()
        self._held_at, self._held = 0, b""
        self.frames_read = 0

    def index(self) -> bytes:
        frame = self._stored(len(self._entries) - 1)
        magic, _, checksum = struct.unpack_from(INDEX_HEADER_FORMAT, frame)
        index = frame[struct.calcsize(INDEX_HEADER_FORMAT) :]
        if (magic, checksum) != (INDEX_MAGIC, _checksum(index)):
            raise CorruptFileError("The index does not match its checksum")
        return index

    def read(self, start: int, stop: int) -> bytes:
        """Return the bytes in ``[start, stop)``. Reads in ascending order decompress each frame at most once."""
        chunks = []
        while start < stop:
            if not self._held_at <= start < self._held_at + len(self._held):
                self._load(int(np.searchsorted(self._content_at, start, "right")) - 1)
            chunks.append(self._held[start - self._held_at : stop - self._held_at])
            start += len(chunks[-1])
        return b"".join(chunks)

    def _stored(self, frame_id: int) -> bytes:
        return self._file.read_at(
            self._stored_at[frame_id + 1] - self._stored_at[frame_id],
            self._stored_at[frame_id],
        )

    def _load(self, frame_id: int) -> None:
        try:
            content = self._decompressor.decompress(self._stored(frame_id))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_id} cannot be decompressed"
            ) from error
        entry = self._entries[frame_id]
        if (len(content), _checksum(content)) != (entry["size"], entry["checksum"]):
            raise CorruptFileError(f"Frame {frame_id} does not match its checksum")
        self._held_at, self._held = int(self._content_at[frame_id]), content
        self.frames_read += 1

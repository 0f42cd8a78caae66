"""Encode WARC 1.1 records as gzip members, and scan any byte range of a file for the records that start in it."""

import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
HEADER_TERMINATOR = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when no valid record starts at an expected offset."""


class WarcRecord(NamedTuple):
    """A WARC record with the byte offsets of its gzip member. Header fields are keyed by lowercase name."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return zlib.compress(
        VERSIONS[-1]
        + "\r\n".join(lines).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    head, _, body = message.partition(HEADER_TERMINATOR)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}, body


class ArchiveScanner:
    """Reads records from an open WARC file by byte range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._buffer_at, self._buffer = 0, b""

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, stop)``, including any that extend past ``stop``.

        Ranges that partition a file therefore yield each record exactly once, with no coordination between readers.
        """
        candidate = start if start == 0 else self._next_magic(start, stop)
        while candidate < min(stop, self._size):
            confirmed = False
            try:
                for record in self._chain(candidate):
                    confirmed = True
                    if record.offset >= stop:
                        break
                    yield record
                return
            except CorruptArchiveError:
                # Actual corruption is reported by the range that reaches it from a confirmed record.
                if confirmed or candidate == 0:
                    raise
            candidate = self._next_magic(candidate + 1, stop)

    def _chain(self, offset: int) -> Iterator[WarcRecord]:
        """Yield consecutive records from ``offset``, buffering each until it is confirmed to be top-level.

        A payload can itself be a gzipped archive, which deflate stores verbatim, so its nested members decode
        like top-level ones. However, their sequence breaks at the end of the stored block and never reaches EOF.
        """
        pending = deque()
        while offset < self._size:
            pending.append(self._decode(offset))
            offset = pending[-1].end
            while pending and offset - pending[0].offset > STORED_BLOCK_BYTES:
                yield pending.popleft()
        yield from pending

    def _decode(self, offset: int) -> WarcRecord:
        """Decode the gzip member at ``offset``, failing fast if it does not start with a WARC version line."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof and (chunk := self._read(position)):
                content += decompressor.decompress(chunk)
                position += len(chunk)
                if len(content) >= len(VERSIONS[0]) and not content.startswith(
                    VERSIONS
                ):
                    break
        except zlib.error as error:
            raise CorruptArchiveError(
                f"No valid gzip member starts at byte {offset}"
            ) from error
        fields, body = split_message(bytes(content))
        length = fields.get("content-length", "")
        has_valid_framing = (
            length.isdecimal() and body[int(length) :] == HEADER_TERMINATOR
        )
        if not (
            decompressor.eof
            and content.startswith(VERSIONS)
            and "warc-type" in fields
            and has_valid_framing
        ):
            raise CorruptArchiveError(
                f"The gzip member at byte {offset} is not one whole record"
            )
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            fields,
            body[: int(length)],
        )

    def _next_magic(self, position: int, stop: int) -> int:
        """Return the offset of the next gzip magic number, or an offset >= ``stop`` if the range has none."""
        while position < stop and len(chunk := self._read(position)) >= len(GZIP_MAGIC):
            if (match_index := chunk.find(GZIP_MAGIC)) >= 0:
                return position + match_index
            position += len(chunk) - len(GZIP_MAGIC) + 1
        return stop

    def _read(self, position: int) -> bytes:
        buffer_end = self._buffer_at + len(self._buffer)
        if (
            position < self._buffer_at
            or min(position + _CHUNK_BYTES, self._size) > buffer_end
        ):
            self._buffer_at, self._buffer = position, self._file.read_at(
                _BUFFER_BYTES, position
            )
        return self._buffer[
            position - self._buffer_at : position - self._buffer_at + _CHUNK_BYTES
        ]

"""Split a WARC file into records. The file may be uncompressed, gzipped as a whole, or gzipped per record.

The file is streamed, so memory use is bounded by its largest record. Corruption is isolated: the corrupt bytes
are emitted as a malformed record, and reading resumes at the next record or gzip member.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from tillhouse.llm.warc_records import RECORD_END

_READ_BYTES = 1 << 14
_DECOMPRESS_CHUNK_BYTES = 1 << 20
# Headers must end within this many bytes. Longer corrupt regions are emitted as multiple malformed records.
_SEARCH_BYTES = 1 << 20
# Spark's size limit for a single value.
_MAX_RECORD_BYTES = 2**31 - 1

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_HEADER_END = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length[ \t]*:[ \t]*([0-9]{1,10})[ \t]*\r?\n", re.IGNORECASE
)
_AFTER_BLOCK = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/|\Z)")
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]+\r?\n")
_NON_NEWLINE = re.compile(rb"[^\r\n]")


def split_archive(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(offset, record)`` pairs, excluding the blank lines that terminate each record.

    The offset is None if reading cannot start at that record. ``start`` and ``stop`` must be valid start offsets.
    """
    for offset, record in _iter_records(file, start):
        if stop is not None and offset is not None and offset >= stop:
            return
        yield offset, record


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record + RECORD_END, 1, wbits=31)


def _iter_records(file: BinaryIO, start: int) -> Iterator[tuple[int | None, bytes]]:
    file.seek(0)
    head = file.read(_SEARCH_BYTES)
    if _GZIP_MAGIC in head.partition(_VERSION_PREFIX)[0]:
        for offset, chunks in groupby(_decompress_members(file, start), itemgetter(0)):
            for index, (_, record) in enumerate(
                _RecordScanner(map(itemgetter(1), chunks)).records()
            ):
                yield None if index else offset, record
    else:
        file.seek(start)
        for position, record in _RecordScanner(
            iter(partial(file.read, _DECOMPRESS_CHUNK_BYTES), b"")
        ).records():
            yield start + position, record


def _decompress_members(
    file: BinaryIO, member_offset: int
) -> Iterator[tuple[int, bytes]]:
    """Yield decompressed chunks, each with the offset of the last member that started with a record or was corrupt."""
    file.seek(member_offset)
    data = b""
    split_offset = member_offset
    is_resyncing = False
    while data := data or file.read(_READ_BYTES):
        # Buffer output in large chunks, so a typical member passes its checksum before any of it is emitted.
        decompressor = zlib.decompressobj(31)
        buffer = b""
        is_first_chunk = True
        try:
            while not decompressor.eof:
                data = data or file.read(_READ_BYTES)
                chunk = decompressor.decompress(data, _DECOMPRESS_CHUNK_BYTES)
                if not (chunk or data or decompressor.eof):
                    raise zlib.error("the member is cut short")
                buffer, data = buffer + chunk, (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                if decompressor.eof or len(buffer) >= _DECOMPRESS_CHUNK_BYTES:
                    split_offset = (
                        member_offset
                        if is_first_chunk and buffer.startswith(_VERSION_PREFIX)
                        else split_offset
                    )
                    yield split_offset, buffer
                    buffer, is_first_chunk, is_resyncing = b"", False, False
            member_offset = file.tell() - len(data)
        except zlib.error:
            if not is_resyncing:
                split_offset = member_offset if is_first_chunk else split_offset
                # If the file is gzipped as a whole, the buffered records before the last one are still valid.
                yield split_offset, buffer[
                    : max(buffer.rfind(RECORD_END + _VERSION_PREFIX), 0)
                ] + RECORD_END + b"damaged gzip member"
            member_offset, data, is_resyncing = (
                _find_next_member(file, member_offset + 1),
                b"",
                True,
            )
            file.seek(member_offset)


def _find_next_member(file: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip header, or the end of the file if there is none."""
    while True:
        file.seek(offset)
        data = file.read(_READ_BYTES)
        if _GZIP_MAGIC in data or len(data) < _READ_BYTES:
            return offset + len(data.partition(_GZIP_MAGIC)[0])
        offset += len(data) - len(_GZIP_MAGIC)


class _RecordScanner:
    """Split a stream of uncompressed WARC chunks into records."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._buffer = bytearray()
        self._position = 0

    def records(self) -> Iterator[tuple[int, bytes]]:
        while self._skip_line_ends():
            position = self._position
            if size := self._record_size():
                yield position, self._take(size)
            else:
                next_record = self._search(_VERSION_LINE, 1)
                # The "?" prefix prevents a record with an incorrect length from being parsed as valid.
                yield position, b"?" + self._take(
                    next_record.start() if next_record else _SEARCH_BYTES // 2
                )

    def _record_size(self) -> int | None:
        """Return the size of the next record, or None if it is oversized or has no valid ``Content-Length``."""
        header_end = self._search(_HEADER_END, 0)
        length_match = (
            header_end
            and self._buffer.startswith(_VERSION_PREFIX)
            and _CONTENT_LENGTH.search(self._buffer, 0, header_end.end())
        )
        if (
            not length_match
            or (size := header_end.end() + int(length_match[1])) > _MAX_RECORD_BYTES
        ):
            return None
        self._fill(size + len(RECORD_END + _VERSION_PREFIX))
        return (
            size
            if len(self._buffer) >= size and _AFTER_BLOCK.match(self._buffer, size)
            else None
        )

    def _skip_line_ends(self) -> bool:
        """Skip leading line endings and return whether any data remains."""
        while self._fill(1):
            non_newline = _NON_NEWLINE.search(self._buffer)
            self._take(non_newline.start() if non_newline else len(self._buffer))
            if non_newline:
                return True
        return False

    def _search(self, pattern: re.Pattern, start: int) -> re.Match | None:
        while not (match := pattern.search(self._buffer, start, _SEARCH_BYTES)):
            if len(self._buffer) >= _SEARCH_BYTES or not self._fill(
                len(self._buffer) + 1
            ):
                break
        return match

    def _fill(self, size: int) -> bool:
        while (
            len(self._buffer) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._buffer += chunk
        return len(self._buffer) >= size

    def _take(self, size: int) -> bytes:
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        self._position += len(data)
        return data

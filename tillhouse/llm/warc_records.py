"""Parse and serialize WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class Unreadable(ValueError):
    """Raised when a WARC record or HTTP response is malformed."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response: a start line, headers (order and duplicates preserved) and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        head, *body = _BLANK_LINE.split(content, 1)
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", head.decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            b"".join(body),
        )

    def header(self, name: str) -> str | None:
        name = name.lower()
        return next(
            (value for field, value in self.headers if field.lower() == name), None
        )

    def to_bytes(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.headers),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def parse_record(content: bytes | None) -> Message:
    """Parse a single WARC record, with or without its terminating blank lines."""
    record = Message.parse(content or b"")
    length = _parse_block_length(record)
    if len(record.body) < length:
        raise Unreadable("the record is cut short")
    return Message(record.first_line, record.headers, record.body[:length])


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check ``content`` against a hex or base32 digest. Return None for a missing digest or unsupported algorithm."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def iter_body_text(response: Message, chunk_bytes: int) -> Iterator[tuple[str, bool]]:
    """Decode the body's transfer encoding, content encoding and declared charset, yielding ``(text, is_last)``.

    Each chunk is decoded from at most ``chunk_bytes`` bytes, regardless of the body's decompressed size.
    """
    decoder = None
    for chunk, next_chunk in pairwise(
        chain(_decode_body(response, chunk_bytes), [None])
    ):
        decoder = decoder or _get_charset_decoder(response, chunk)
        try:
            text = decoder.decode(chunk, next_chunk is None)
        except UnicodeError:
            text = chunk.decode(errors="replace")
        yield text, next_chunk is None


def _decode_body(response: Message, chunk_bytes: int) -> Iterator[bytes]:
    body = response.body
    try:
        if "chunked" in (response.header("Transfer-Encoding") or "").lower():
            body = _decode_chunked(body)
        if (response.header("Content-Encoding") or "identity").lower() == "identity":
            yield from (
                body[start : start + chunk_bytes]
                for start in range(0, len(body) or 1, chunk_bytes)
            )
            return
        # wbits=47 auto-detects gzip and zlib headers.
        decompressor = zlib.decompressobj(47)
        while not decompressor.eof:
            chunk, body = (
                decompressor.decompress(body, chunk_bytes),
                decompressor.unconsumed_tail,
            )
            if len(chunk) < chunk_bytes and not decompressor.eof:
                raise ValueError("it is cut short")
            yield chunk
    except (ValueError, zlib.error) as error:
        raise Unreadable(f"the body cannot be decoded: {str(error)[:80]}") from error


def _get_charset_decoder(
    response: Message, first_chunk: bytes
) -> codecs.IncrementalDecoder:
    match = _CHARSET.search(
        (response.header("Content-Type") or "").encode()
    ) or _CHARSET.search(first_chunk, 0, 1024)
    try:
        # A trial decode rejects non-text codecs such as base64.
        b"    ".decode(charset := match[1].decode() if match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        charset = "utf-8"
    return codecs.getincrementaldecoder(charset)("replace")


def _parse_block_length(record: Message) -> int:
    length = record.header("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,10}", length
    ):
        raise Unreadable("there is no WARC header with a length")
    return int(length)


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().split(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)

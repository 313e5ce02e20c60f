"""Derive metadata and plain-text records from the responses in a web crawl.

Each response produces a ``metadata`` record: JSON with all its WARC and HTTP headers, its digests and their
validation results, and the page's title and links. A successful HTML or plain-text response also produces a
``conversion`` record with the text. Both reference the response in ``WARC-Refers-To``, and the conversion references
its metadata in ``WARC-Concurrent-To``. Record ids are derived from the response's id and content, so a retried
task writes identical bytes, and duplicate responses produce duplicate records. No shuffle is required.

Very large bodies are converted in chunks, with the remaining text written to ``continuation`` records.

Other record types are skipped. A null or corrupt record produces a metadata record with a ``problem`` field,
as does a record over Spark's 2 GB value limit. An empty page produces an empty conversion. Only the ``record``
column is read.
"""

import gzip
import io
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.html_text import StreamingPageParser
from tillhouse.llm.warc_archives import gzip_member, split_archive
from tillhouse.llm.warc_records import (
    Message,
    Unreadable,
    iter_body_text,
    digest,
    digest_matches,
    parse_record,
)
from tillhouse.llm.workers import ship_library
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

# Larger archives are read in byte ranges of about this size.
RANGE_BYTES = 64 << 20
# Larger bodies are converted in chunks of this size.
PIECE_BYTES = 16 << 20

# Placeholder for responses without a date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HEADER_COLUMNS = {
    "kind": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Refers-To-Payload-Digest",
}
_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all WARC files under ``path``, of any size, into a ``record`` column.

    Files of up to ``range_bytes`` are read whole by a single task. Larger files are scanned for record offsets
    and then read in parallel by byte range, which requires a file system that PyArrow supports.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    small_df = files_df.where(col("length") <= range_bytes)
    large_df = files_df.where(col("length") > range_bytes)
    records_df = _flat_map(
        small_df.select("content"), _split_records, {"record": "binary"}
    )
    if large_df.isEmpty():
        return records_df
    columns = {"start": "long", "stop": "long", "path": "string"}
    ranges_df = materialize(
        _flat_map(
            large_df.select("_metadata.file_path"),
            partial(_plan_byte_ranges, range_bytes),
            columns,
        )
    )
    return records_df.union(
        _flat_map(
            ranges_df.repartition(ranges_df.count()),
            _read_byte_range,
            {"record": "binary"},
        )
    )


def derive_records(records_df: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Return one row per derived record, with its ``kind`` (metadata or conversion) and serialized ``record``."""
    return _flat_map(
        _select_record_column(records_df),
        partial(_derive_from_record, piece_bytes),
        {"kind": "string", "record": "binary"},
    )


def write_archives(derived_df: DataFrame, path: str) -> None:
    """Write ``.warc.gz`` files to the new directory ``path``, partitioned by ``kind``.

    Each record is a separate gzip member, so readers can seek to it.
    """
    members_df = _flat_map(
        derived_df.select("kind", "record"),
        _encode_for_text_writer,
        {"kind": "string", "line": "binary"},
    )
    members_df.select("kind", col("line").cast("string")).write.partitionBy(
        "kind"
    ).text(path, lineSep="\0")
    output_dir = Location(derived_df.sparkSession, path)
    for partition_dir in (
        output_dir / name for name in output_dir.names() if name.startswith("kind=")
    ):
        for name in partition_dir.names():
            (partition_dir / name).move_to(
                partition_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return each parseable record's main headers, its ``content`` as text, and whether its block digest matches."""

    def describe_record(content: bytes | None) -> Iterator[tuple]:
        try:
            record = parse_record(content)
        except Unreadable:
            return
        headers = {name.lower(): value for name, value in reversed(record.headers)}
        is_digest_valid = digest_matches(headers.get("warc-block-digest"), record.body)
        yield *(
            headers.get(name.lower()) for name in _HEADER_COLUMNS.values()
        ), is_digest_valid, record.body

    columns = {
        **dict.fromkeys(_HEADER_COLUMNS, "string"),
        "digest_matches": "boolean",
        "content": "binary",
    }
    parsed_df = _flat_map(_select_record_column(records_df), describe_record, columns)
    return parsed_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def _select_record_column(df: DataFrame) -> DataFrame:
    return df.select(col("record").cast("binary"))


def _split_records(content: bytes) -> Iterator[tuple[bytes]]:
    return ((record,) for _, record in split_archive(io.BytesIO(content)))


def _plan_byte_ranges(size: int, uri: str) -> Iterator[tuple[int, int | None, str]]:
    start = 0
    with _open(uri) as file:
        for offset, _ in split_archive(file):
            if offset is not None and offset - start >= size:
                yield start, offset, uri
                start = offset
    yield start, None, uri


def _read_byte_range(start: int, stop: int | None, uri: str) -> Iterator[tuple[bytes]]:
    with _open(uri) as file:
        yield from ((record,) for _, record in split_archive(file, start, stop))


def _open(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _encode_for_text_writer(kind: str, record: bytes) -> list[tuple[str, bytes]]:
    """Gzip a record and drop the trailing NUL byte, which Spark's text writer restores as the line separator.

    The writer passes all other bytes through unchanged. A gzip member ends with the most significant byte of
    its uncompressed size; if that byte is nonzero, an empty member is appended so the data still ends in NUL.
    """
    member = gzip_member(record)
    return [
        (kind, (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1])
    ]


def _derive_from_record(
    piece_bytes: int, content: bytes | None
) -> Iterator[tuple[str, bytes]]:
    try:
        source, metadata = parse_record(content), {}
        if source.header("WARC-Type") != "response":
            return
    except Unreadable as error:
        source, metadata = Message("", [], content or b""), {"problem": str(error)}

    metadata["block_digest"] = digest(source.body)
    source_key = f"{source.header('WARC-Record-ID')} {metadata['block_digest']}"
    metadata_id = _make_record_id("metadata", source_key)
    common_headers = [
        ("WARC-Refers-To", source.header("WARC-Record-ID")),
        ("WARC-Target-URI", source.header("WARC-Target-URI")),
        ("WARC-Date", source.header("WARC-Date") or UNKNOWN_DATE),
        ("WARC-Refers-To-Payload-Digest", source.header("WARC-Payload-Digest")),
    ]
    if "problem" not in metadata:
        try:
            text_chunks = _extract_page_text(source, piece_bytes, metadata)
            yield from _build_conversion_records(
                text_chunks,
                source_key,
                [*common_headers, ("WARC-Concurrent-To", metadata_id)],
            )
        except Unreadable as error:
            metadata["problem"] = str(error)
    yield "metadata", _build_record(
        "metadata",
        metadata_id,
        common_headers,
        "application/json",
        json.dumps(metadata).encode(),
    )


def _extract_page_text(
    source: Message, piece_bytes: int, metadata: dict
) -> Iterator[tuple[str, bool]]:
    """Yield ``(text, is_last)`` chunks of the response's text, if any, and populate ``metadata`` in place."""
    metadata["warc_headers"] = source.headers
    metadata["block_digest_matches"] = digest_matches(
        source.header("WARC-Block-Digest"), source.body
    )
    response = Message.parse(source.body)
    if not response.first_line.startswith("HTTP/"):
        raise Unreadable("the record holds no HTTP response")
    metadata |= {
        "status_line": response.first_line,
        "http_headers": response.headers,
        "payload_bytes": len(response.body),
    }
    metadata["payload_digest_matches"] = digest_matches(
        source.header("WARC-Payload-Digest"), response.body
    )

    media_type = (
        (response.header("Content-Type") or "text/html")
        .partition(";")[0]
        .strip()
        .lower()
    )
    if not response.first_line.partition(" ")[2].startswith("2"):
        return
    if media_type == "text/plain":
        yield from iter_body_text(response, piece_bytes)
    elif media_type in ("text/html", "application/xhtml+xml"):
        parser = StreamingPageParser()
        yield from (
            (parser.read(chunk, is_last), is_last)
            for chunk, is_last in iter_body_text(response, piece_bytes)
        )
        metadata |= {"title": parser.title, "links": parser.links}


def _build_conversion_records(
    text_chunks: Iterable[tuple[str, bool]],
    source_key: str,
    common_headers: list[tuple],
) -> Iterator[tuple[str, bytes]]:
    first_id = _make_record_id("conversion", source_key)
    total_length = 0
    for segment_number, (text, is_last) in enumerate(text_chunks, 1):
        block = text.encode(errors="replace")
        total_length += len(block)
        if segment_number == 1:
            kind, record_id, segment_fields = (
                "conversion",
                first_id,
                {"Number": None if is_last else 1},
            )
        else:
            kind = "continuation"
            record_id = _make_record_id(f"continuation {segment_number}", source_key)
            segment_fields = {
                "Number": segment_number,
                "Origin-ID": first_id,
                "Total-Length": total_length if is_last else None,
            }
        headers = [
            *common_headers,
            *(
                (f"WARC-Segment-{name}", value)
                for name, value in segment_fields.items()
            ),
        ]
        yield "conversion", _build_record(
            kind, record_id, headers, "text/plain; charset=utf-8", block
        )


def _make_record_id(kind: str, source_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_key}').urn}>"


def _build_record(
    kind: str, record_id: str, extra_headers: list[tuple], media_type: str, block: bytes
) -> bytes:
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        *((name, value) for name, value in extra_headers if value is not None),
        ("WARC-Block-Digest", digest(block)),
        ("Content-Type", media_type),
        ("Content-Length", str(len(block))),
    ]
    return Message("WARC/1.1", headers, block).to_bytes()


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], columns: dict[str, str]
) -> DataFrame:
    """Flat-map ``func`` over the rows in small output batches. Batches are sized by the last column, so put the largest last."""
    ship_library(df.sparkSession)
    arrow_types = {
        "string": pa.string(),
        "binary": pa.binary(),
        "boolean": pa.bool_(),
        "long": pa.int64(),
    }
    schema = pa.schema(
        {name: arrow_types[type_name] for name, type_name in columns.items()}
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        input_rows = (
            values for batch in batches for values in zip(*batch.columns, strict=True)
        )
        for row in (
            row
            for values in input_rows
            for row in func(*(value.as_py() for value in values))
        ):
            buffer.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)

    return df.mapInArrow(
        process_batches,
        ", ".join(f"{name} {type_name}" for name, type_name in columns.items()),
    )

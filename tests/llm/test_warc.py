"""The crawl records in here, sound and damaged, are made up for the tests."""

import base64
import email
import gzip
import hashlib
import io
import json
import time
import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_multiset
from tillhouse.llm import queries, warc
from tillhouse.llm.html_text import StreamingPageParser
from tillhouse.llm.warc_archives import split_archive
from tillhouse.llm.warc_records import (
    RECORD_END,
    Message,
    Unreadable,
    digest,
    parse_record,
)

PAGE = (
    b"<title>A &amp; B</title><script>'</p>'</script>"
    b"<p>One <b>bold</b>\nline<br>Two<!-- <p>no --><a href='/x?a&amp;b'>!</a>"
)
FRAGMENTS = [
    *"a <>/&;\n'",
    *"<p> <b> &amp; &nbsp; &#10; <!-- --> <title> </title> <a href='".split(),
]


def make_response_record(
    name: str,
    body: bytes,
    *headers: tuple[str, str],
    status: str = "200 OK",
    kind: str = "response",
) -> bytes:
    http_message = Message(
        f"HTTP/1.1 {status}", [*headers, ("Set-Cookie", "a"), ("Set-Cookie", "b")], body
    ).to_bytes()
    warc_headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Payload-Digest": digest(body if name != "altered" else b"the original"),
        "Content-Length": str(len(http_message)),
    }
    return Message("WARC/1.0", list(warc_headers.items()), http_message).to_bytes()


def collect_derived_records(spark, records) -> dict[tuple[str, str], dict]:
    records_df = with_conflicting_columns(
        documents(spark, [(record,) for record in records], "record binary")
    )
    return {
        (row["kind"], row["refers_to"]): row
        for row in warc.describe_records(warc.derive_records(records_df))
        .toArrow()
        .to_pylist()
    }


def split_records(archive: bytes) -> list[bytes]:
    return [record for _, record in split_archive(io.BytesIO(archive))]


def parse_with_stdlib(folder: Path) -> list[tuple[email.message.Message, bytes]]:
    """Parse each record's headers and block with the standard library. Each gzip member must hold one full record."""
    records = []
    for file in sorted(folder.glob("*/*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            member = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if member:
                header_bytes, _, block = member.removeprefix(b"WARC/1.1\r\n").partition(
                    b"\r\n\r\n"
                )
                headers = email.message_from_bytes(header_bytes)
                block = block.removesuffix(b"\r\n\r\n")
                assert (
                    int(headers["Content-Length"])
                    == len(block)
                    == len(member) - len(header_bytes) - 18
                )
                assert (
                    base64.b32decode(headers["WARC-Block-Digest"][5:])
                    == hashlib.sha1(block).digest()
                )
                records.append((headers, block))
    return records


def test_response_yields_linked_metadata_and_conversion_records(spark):
    derived = collect_derived_records(
        spark,
        [
            make_response_record("a", PAGE),
            make_response_record("asked", PAGE, kind="request"),
        ],
    )
    metadata = derived.pop(("metadata", "<urn:a>"))
    conversion = derived.pop(("conversion", "<urn:a>"))
    assert not derived
    assert conversion["content"] == "One bold line\nTwo!"
    assert (
        conversion["concurrent_to"] == metadata["record_id"] != conversion["record_id"]
    )
    for record in (metadata, conversion):
        assert (record["target_uri"], record["date"]) == (
            "http://example.org/a",
            "2024-05-06T07:08:09Z",
        )
        assert record["source_payload_digest"] == digest(PAGE)
        assert record["block_digest"] == digest(record["content"].encode())
    fields = json.loads(metadata["content"])
    assert (fields["title"], fields["links"], fields["payload_digest_matches"]) == (
        "A & B",
        ["/x?a&b"],
        True,
    )
    assert fields["http_headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert (
        list(map(tuple, fields["warc_headers"]))
        == parse_record(make_response_record("a", PAGE)).headers
    )


def test_decodes_http_bodies_and_reports_corruption(spark):
    compressed = gzip.compress("<p>café".encode("latin-1"))
    long_text = generate_text(200_000, 1)
    chunked = b"3\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    encoding_headers = [
        ("Transfer-Encoding", "chunked"),
        ("Content-Encoding", "gzip"),
        ("Content-Type", "text/html; charset=latin-1"),
    ]
    derived = collect_derived_records(
        spark,
        [
            make_response_record("coded", chunked, *encoding_headers),
            make_response_record("broken", b"not in chunks", *encoding_headers),
            make_response_record(
                "plain", b"<p>\xff", ("Content-Type", "text/plain; charset=nonsense")
            ),
            make_response_record("image", b"\x89PNG", ("Content-Type", "image/png")),
            make_response_record("missing", PAGE, status="404 Not Found"),
            make_response_record("altered", b""),
            make_response_record("long", long_text.encode()),
            None,
        ],
    )
    texts = {
        record_id[5:-1]: row["content"]
        for (kind, record_id), row in derived.items()
        if kind == "conversion"
    }
    assert texts == {"coded": "café", "plain": "<p>�", "altered": "", "long": long_text}
    metadata = {
        record_id: json.loads(row["content"])
        for (kind, record_id), row in derived.items()
        if kind == "metadata"
    }
    assert len(metadata) == 8
    assert {
        record_id for record_id in metadata if "problem" in metadata[record_id]
    } == {"<urn:broken>", None}
    assert metadata["<urn:altered>"]["payload_digest_matches"] is False


def test_reads_plain_and_gzip_archives_and_writes_losslessly(spark, tmp_path):
    records = [
        make_response_record(f"page{n}", PAGE + RECORD_END + b"WARC/1.0\r\n" * n)
        + RECORD_END
        for n in range(4)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    derived_df = warc.derive_records(warc.read_archives(spark, str(tmp_path / "in")))
    warc.write_archives(derived_df, str(tmp_path / "out"))
    assert set(collect_multiset(derived_df).values()) == {2}
    assert collect_multiset(
        warc.read_archives(spark, str(tmp_path / "out"))
    ) == collect_multiset(derived_df.select("record"))
    assert derived_df.count() == 16
    written = parse_with_stdlib(tmp_path / "out")
    assert Counter(
        (headers["WARC-Type"], headers["WARC-Refers-To"]) for headers, _ in written
    ) == {
        (kind, f"<urn:page{n}>"): 2
        for kind in ("metadata", "conversion")
        for n in range(4)
    }


def test_large_decompressed_body_is_split_into_continuation_records(spark, tmp_path):
    words = "né &amp; " + "x" * 90 + " "
    body = gzip.compress(f"<title>Big</title><p>{words * 440_000}<p>end".encode())
    records_df = documents(
        spark,
        [(make_response_record("big", body, ("Content-Encoding", "gzip")),)],
        "record binary",
    )
    warc.write_archives(
        warc.derive_records(records_df, piece_bytes=18 << 20), str(tmp_path / "out")
    )
    *segments, (_, metadata) = parse_with_stdlib(tmp_path / "out")
    text = b"".join(block for _, block in segments)
    assert text == (words * 440_000).replace("&amp;", "&").rstrip().encode() + b"\nend"
    header_names = (
        "WARC-Type",
        "WARC-Segment-Number",
        "WARC-Segment-Origin-ID",
        "WARC-Segment-Total-Length",
    )
    assert [tuple(map(headers.get, header_names)) for headers, _ in segments] == [
        ("conversion", "1", None, None),
        ("continuation", "2", segments[0][0]["WARC-Record-ID"], None),
        ("continuation", "3", segments[0][0]["WARC-Record-ID"], str(len(text))),
    ]
    assert json.loads(metadata)["title"] == "Big"


@pytest.mark.parametrize(
    "pack", [bytes, lambda record: gzip.compress(record, 0)], ids=["plain", "members"]
)
def test_reads_large_archive_in_byte_ranges_without_splitting_nested_archives(
    spark, tmp_path, pack
):
    nested_archive = pack(make_response_record("inner", PAGE) + RECORD_END)
    records = [
        make_response_record(f"page{n}", nested_archive * (n % 7)) for n in range(100)
    ]
    (tmp_path / "a large 100%.warc").write_bytes(
        b"".join(pack(record + RECORD_END) for record in records)
    )
    records_df = warc.read_archives(spark, str(tmp_path), range_bytes=20_000)
    assert collect_multiset(records_df) == Counter((record,) for record in records)
    assert len(collect_multiset(records_df.selectExpr("spark_partition_id()"))) > 4


@pytest.mark.parametrize("packing", ["plain", "members", "whole"])
@pytest.mark.parametrize(
    ("sound", "damaged"),
    [
        (b"WARC/1.0", b"W?RC"),
        (b"Length", b"L?ngth"),
        (b"Length: ", b"Length: 7"),
        (b"Length: 1", b"Length: "),
    ],
)
def test_corrupt_header_does_not_affect_other_records(packing, sound, damaged):
    records = [make_response_record(f"page{n}", PAGE) for n in range(100)]
    serialized = [
        record + RECORD_END
        for record in (records[0], records[1].replace(sound, damaged), *records[2:])
    ]
    members = {
        "plain": serialized,
        "members": map(gzip.compress, serialized),
        "whole": [gzip.compress(b"".join(serialized))],
    }
    first, corrupt, *remaining = split_records(b"".join(members[packing]))
    assert [first, *remaining] == [records[0], *records[2:]]
    with pytest.raises(Unreadable):
        parse_record(corrupt)


@pytest.mark.parametrize("number", [0, 1])
@pytest.mark.parametrize("place", [0, 15, 100, -6])
def test_corrupt_gzip_member_does_not_affect_other_records(number, place):
    records = [make_response_record(f"page{n}", PAGE) for n in range(100)]
    members = [bytearray(gzip.compress(record + RECORD_END)) for record in records]
    members[number][place] ^= 0xFF
    actual = split_records(b"".join(members))
    with pytest.raises(Unreadable):
        parse_record(actual.pop(number))
    assert actual == records[:number] + records[number + 1 :]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;", "a\N{REPLACEMENT CHARACTER}bA"),
        ("<p>a</p><title-bar>x</title-bar><p>main text</p>", "a\nx\nmain text"),
        (
            "<svg><title/></svg><script src='a.js' />main<title>not this</title> text",
            "main text",
        ),
    ],
    ids=["long references", "custom element", "self-closing"],
)
def test_extracts_text_from_unusual_markup(markup, text):
    assert StreamingPageParser().read(markup) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)), st.integers(1, 9))
def test_parser_output_is_independent_of_chunk_size(fragments, chunk_size):
    markup = "".join(fragments)
    one_shot_parser = StreamingPageParser()
    chunked_parser = StreamingPageParser()
    texts = [
        chunked_parser.read(markup[start : start + chunk_size], False)
        for start in range(0, len(markup), chunk_size)
    ]
    assert "".join(texts) + chunked_parser.read("") == one_shot_parser.read(markup)
    assert (chunked_parser.title, chunked_parser.links) == (
        one_shot_parser.title,
        one_shot_parser.links,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.stored_derivatives(documents(spark, [], "record binary")).count() == 0
    )


@pytest.mark.parametrize(
    "cut",
    [
        lambda data: data[:-30],
        lambda data: gzip.compress(data)[:-30],
        lambda data: data + b"junk",
    ],
)
def test_corrupt_file_tail_yields_unparseable_last_record(cut):
    valid_record = make_response_record("a", PAGE)
    *preceding, last = split_records(
        cut(
            valid_record
            + RECORD_END
            + make_response_record("b", generate_text(9_000, 1).encode())
            + RECORD_END
        )
    )
    assert preceding[0] == valid_record
    with pytest.raises(ValueError):
        parse_record(last)


@pytest.mark.parametrize(
    "fragment",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<title",
        "</script ",
        "= ",
        "&a",
        "&#0",
    ],
)
def test_parses_unclosed_markup_in_linear_time(fragment):
    start_time = time.process_time()
    StreamingPageParser().read("<p " + fragment * 200_000)
    StreamingPageParser().read(fragment * 200_000)
    StreamingPageParser().read(fragment * 200_000, is_last=False)
    assert time.process_time() - start_time < 5

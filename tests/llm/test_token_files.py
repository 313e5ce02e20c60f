import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import collect_rows, new_session
from tillhouse.llm import queries, simple8b, token_files, tokenizing
from tillhouse.llm.token_files import END_ID, FRAME_END, Frame, default_tokenizer_path

TOKENIZER = Tokenizer.from_file(default_tokenizer_path())
ENCODER = tokenizing.CachingEncoder(
    Path(default_tokenizer_path()).read_text(encoding="utf-8")
)
FRAGMENTS = [*"ab sdt'  \n\t.,1×é÷ßΩ \u0085 ́中😀\x00", "'ll", " the", "<|endoftext|>"]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=5),
    st.integers(0, 2_000),
    st.integers(0, 900),
)
def test_simple8b_round_trips_any_slice(runs, start, length):
    rng = np.random.default_rng(start)
    ids = np.concatenate(
        [[2**32 - 1], *(rng.integers(0, 1 << bits, count) for bits, count in runs)]
    )[start % 2 :]
    packed = simple8b.encode(ids)
    assert len(packed) % 8 == 0
    assert simple8b.decode(packed).tolist() == ids.tolist()
    assert (
        simple8b.decode(packed, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_simple8b_packs_smaller_ids_in_fewer_bits_and_escapes_outliers():
    small_ids = np.random.default_rng(0).integers(0, 31, 51_200)
    with_outliers = np.where(np.arange(len(small_ids)) % 100, small_ids, 1_000_000)
    bits_per_id = [
        8 * len(simple8b.encode(ids)) / len(ids)
        for ids in (small_ids * 0, small_ids, with_outliers, small_ids * 1_000)
    ]
    assert bits_per_id == pytest.approx([0.75, 5.5, 5.85, 16], abs=0.3)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=9),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_caching_encoder_matches_other_tokenizers_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_PIECES", 10)
    for filename in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        encoder, text = (
            tokenizing.CachingEncoder(tokenizer_json),
            f"It's {generate_text(300, 1)}.",
        )
        expected = (
            Tokenizer.from_str(tokenizer_json)
            .encode(text, add_special_tokens=False)
            .ids
        )
        assert [encoder.encode(pa.array([text]))[0].tolist() for _ in range(2)] == [
            expected
        ] * 2


def test_cache_stays_bounded_and_correct_across_many_small_batches(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_PIECES", 500)
    encoder = tokenizing.CachingEncoder(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    for seed in range(200):
        text = f"{generate_text(5, seed)} {generate_text(5, seed // 2)}, {'long' * 20}"
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
        assert len(encoder._remembered) <= 500


def test_edge_case_rows_are_written_in_order_and_readable_without_spark(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        path,
        default_tokenizer_path(),
    )
    stored_rows = collect_rows(
        token_files.read_tokens(spark, path)
        .orderBy("shard", "offset")
        .select("doc_id", "ids")
    )
    assert [doc_id for doc_id, _ in stored_rows] == [
        None,
        None,
        -(2**63),
        900,
        901,
        902,
        903,
        903,
        903,
        2**63 - 1,
    ]
    assert sorted(ids for _, ids in stored_rows) == sorted(
        [*ids_of(text), END_ID] for _, text in make_edge_case_rows()
    )
    content = b"".join(file.read_bytes() for file in sorted(Path(path).glob("part-*")))
    frames = map(Frame.from_bytes, content.split(FRAME_END.encode())[:-1])
    assert [token for frame in frames for token in frame.ids.tolist()] == [
        token for _, ids in stored_rows for token in ids
    ]


def test_index_preserves_write_order_across_input_splits(spark, tmp_path):
    session = new_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    path = str(tmp_path / "tokens")
    docs_df = (
        create_docs_with_ids(session, [generate_text(30, seed) for seed in range(60)])
        .coalesce(1)
        .sortWithinPartitions("text")
    )
    token_files.write_tokens(docs_df, path, default_tokenizer_path(), by_id=False)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1001")
    index_df = token_files.index_tokens(session, path)
    assert collect_rows(index_df.orderBy("start").select("doc_id")) == collect_rows(
        docs_df.select("doc_id")
    )


def test_token_index_matches_reference_tokenizer(spark, data_root):
    texts = dict(sorted(read_texts_by_id(data_root / "sf0.01").items()))
    ids = [np.array([*ids_of(text), END_ID], "<u4") for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
        strict=False,
    )
    assert sorted(
        collect_rows(queries.token_index(spark, str(data_root / "sf0.01")))
    ) == list(expected)


def test_rejects_frame_containing_end_marker(monkeypatch):
    monkeypatch.setattr(
        token_files.simple8b, "encode", lambda _: token_files.FRAME_END.encode()
    )
    with pytest.raises(ValueError, match="end marker"):
        token_files.Frame(0, 0, np.zeros(0), np.zeros(0)).to_bytes()

"""Token counts against the tokenizers on whole texts. The texts and the tiny vocabulary are made up for the tests."""

import os
import struct
from collections import Counter
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillhouse.llm import queries
from tillhouse.llm.pre_tokens import pre_tokenizer_for
from tillhouse.llm.token_counts import count_tokens

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "▁",
        "\x00",
        "\N{NO-BREAK SPACE}",
        "\N{BYTE ORDER MARK}",
    ),
    *(
        "the",
        "The",
        "ing",
        "a",
        "b",
        "'s",
        "12",
        ".",
        ");",
        "...",
        "”",
        "é",
        "é",
        "ﬁ",
        "привет",
        "漢字",
        "😀",
    ),
    *(
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "<|EndOfText|>",
        "<|startoftext|>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def whole_text_counter(model: bytes) -> Callable[[str], int]:
    if model.startswith(b"{"):
        tokenizer = Tokenizer.from_buffer(model)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    processor = SentencePieceProcessor(model_proto=model)
    return lambda text: len(processor.encode(text))


def expected_token_counts(rows, tokenizer_name: str) -> Counter:
    count = whole_text_counter(get_tokenizer_path(tokenizer_name).read_bytes())
    return Counter(
        (doc_id, len((text or "").encode()), count(text or "")) for doc_id, text in rows
    )


def assert_pre_token_counts_match(model: bytes, texts: list[str]) -> None:
    pre_tokenizer = pre_tokenizer_for(model)
    pre_tokens = pre_tokenizer.split(pa.array(texts))
    piece_counts = list(
        map(pre_tokenizer.count_pieces, pre_tokens.distinct.to_pylist())
    )
    totals = [0] * len(texts)
    for text_index, code in zip(pre_tokens.owners, pre_tokens.codes, strict=True):
        totals[text_index] += piece_counts[code]
    assert totals == list(map(whole_text_counter(model), texts))


def build_tiny_model(model_type: int) -> bytes:
    """Serialize a minimal SentencePiece model. It has no byte fallback, removes extra whitespace, and has one piece that spans a space."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    vocabulary = ["<unk>", "▁the▁a", "▁the", "the", "th", "▁a", "ab", "▁", *"abehint.é"]
    pieces = (
        encode_field(1, token.encode())
        + b"\x15"
        + struct.pack("<f", -token_id)
        + bytes([0x18, 1 if token_id else 2])
        for token_id, token in enumerate(vocabulary)
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + encode_field(
        2, bytes([0x18, model_type])
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_pre_token_piece_counts_sum_to_whole_text_count(name, texts):
    assert_pre_token_counts_match(get_tokenizer_path(name).read_bytes(), texts)


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "merges"])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_unknown_character_runs_and_pieces_spanning_spaces_are_not_split(kind, texts):
    assert_pre_token_counts_match(build_tiny_model(kind), [*texts, "the a  漢字qq the"])


def test_pre_tokenizer_splits_words_from_punctuation():
    pre_tokens = pre_tokenizer_for(
        get_tokenizer_path(TOKENIZER_FILES[0]).read_bytes()
    ).split(pa.array(["one two, one\none."]))
    assert pre_tokens.distinct.take(pre_tokens.codes).to_pylist() == [
        b" one",
        b" two",
        b",",
        b" one",
        b"\n",
        b"one",
        b".",
    ]


def test_corpus_token_counts_match_reference_tokenizer(spark, data_root):
    result_df = queries.document_lengths(spark, str(data_root / "sf0.01"))
    expected = expected_token_counts(
        read_texts_by_id(data_root / "sf0.01").items(), TOKENIZER_FILES[0]
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_multiset(result_df) == Counter(
        (*row, row[2] > 4096) for row in expected.elements()
    )
    assert any(row[2] > 4096 for row in expected)


@pytest.mark.parametrize(
    ("name", "max_common"),
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 3),
        (TOKENIZER_FILES[1], 100),
        (TOKENIZER_FILES[2], 100),
    ],
)
def test_edge_case_rows_and_hot_key_are_counted_correctly_on_both_join_paths(
    strained_spark, name, max_common
):
    rows = [
        *make_edge_case_rows(),
        (1, "the" * 30_000),
        (2, "a <|endoftext|> <s>"),
        *((3, f"hot word {n}") for n in range(200)),
    ]
    docs_df = with_conflicting_columns(documents(strained_spark, rows))
    assert collect_multiset(
        count_tokens(docs_df, str(get_tokenizer_path(name)), max_common).drop(
            "text_hash"
        )
    ) == expected_token_counts(rows, name)


@pytest.mark.parametrize("rows", [[], [(1, None)] * 40])
def test_empty_or_all_null_corpus_has_no_tokens(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), str(get_tokenizer_path(TOKENIZER_FILES[0]))
    )
    assert collect_multiset(counts_df.drop("text_hash")) == expected_token_counts(
        rows, TOKENIZER_FILES[0]
    )

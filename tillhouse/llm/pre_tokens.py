"""Split texts into pre-tokens: substrings whose token counts sum to the token count of the whole text."""

import os
from functools import lru_cache
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import Runs, split_at_offsets, get_utf8_buffers

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A SentencePiece normalizer_spec with no character map, no dummy prefix and no whitespace removal.
# Protobuf merges fields appended to a serialized message, so this overrides the model's own spec.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Invalid in UTF-8, so no regular pre-token starts with it.
_UNSPLIT_TEXT_MARKER = b"\xff"


class PreTokenizer(Protocol):
    def split(self, texts: pa.Array) -> Runs:
        """Split non-null texts into pre-tokens."""

    def count_pieces(self, pre_token: bytes) -> int:
        """Return the number of tokens in a pre-token, which is independent of its context."""


@lru_cache(maxsize=1)
def pre_tokenizer_for(model: bytes) -> PreTokenizer:
    """Build a pre-tokenizer from the bytes of a ``tokenizers`` JSON file or SentencePiece model. Cached per worker."""
    return (
        _JsonModel(model)
        if model.lstrip().startswith(b"{")
        else _SentencePieceModel(model)
    )


class _SentencePieceModel:
    """Pre-tokenizer for SentencePiece, which has no splitting step and whose pieces may span spaces, digits or newlines.

    Every token is a vocabulary piece, so a normalized text can be split between any two characters whose
    boundary bytes are never adjacent within a piece. The two sides then tokenize independently.
    """

    def __init__(self, model: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._encoder = encoder = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        piece_ids = [
            i
            for i in range(len(encoder))
            if not (encoder.is_byte(i) or encoder.is_control(i))
        ]
        pieces = [
            encoder.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in piece_ids
            if i != encoder.unk_id()
        ]
        vocab_bytes = np.frombuffer(_UNSPLIT_TEXT_MARKER.join(pieces), np.uint8)
        can_split = np.ones((256, 256), bool)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        can_split[:, 0x80:0xC0] = False
        if not any(map(encoder.is_byte, range(len(encoder)))):
            # Without byte fallback, consecutive unknown characters become a single token.
            can_split[
                :,
                np.setdiff1d(
                    np.arange(256), [piece[0] for piece in pieces if len(piece) == 1]
                ),
            ] = False
        self._may_cut = can_split.ravel()

    def split(self, texts: pa.Array) -> Runs:
        normalized = [
            self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = get_utf8_buffers(pa.array(normalized, pa.large_string()))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        return _encode_pre_tokens(
            split_at_offsets(data, starts), np.searchsorted(starts, offsets)
        )

    def count_pieces(self, pre_token: bytes) -> int:
        return len(self._encoder.encode(pre_token.decode()))


class _JsonModel:
    """Uses the tokenizer's own normalizer and pre-tokenizer. Texts that contain an added token are not split."""

    def __init__(self, model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added += list(map(self._normalized, self._added))

    def split(self, texts: pa.Array) -> Runs:
        pre_tokens_per_text = list(map(self._pre_tokens, texts.to_pylist()))
        return _encode_pre_tokens(
            pa.array(chain.from_iterable(pre_tokens_per_text), pa.large_binary()),
            np.cumsum([0, *map(len, pre_tokens_per_text)]),
        )

    def count_pieces(self, pre_token: bytes) -> int:
        if pre_token.startswith(_UNSPLIT_TEXT_MARKER):
            return len(
                self._tokenizer.encode(pre_token[1:].decode(), add_special_tokens=False)
            )
        return len(self._tokenizer.model.tokenize(pre_token.decode()))

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokens(self, text: str) -> list[bytes]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = self._normalized(text)
        if pre_tokenizer is None or any(
            token in text or token in normalized for token in self._added
        ):
            return [_UNSPLIT_TEXT_MARKER + text.encode()]
        return [
            pre_token.encode()
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _encode_pre_tokens(pre_tokens: pa.Array, offsets: np.ndarray) -> Runs:
    encoded = pc.dictionary_encode(pre_tokens)
    return Runs(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
    )

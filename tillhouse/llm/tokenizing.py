"""Encode batches of text as token ids using a ``tokenizers`` file."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import split_at_offsets, get_utf8_buffers

# Per-worker cache limits on entry count and piece length. A full cache takes about 25 MB.
MAX_REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 32

_PIECES_PER_CALL = 200
_MAX_CHUNKS = 64
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 256 + np.arange(len(_UNPRINTABLE_BYTES))


class CachingEncoder:
    """Tokenizer wrapper that uses a cache to produce the same ids faster, without adding special tokens.

    A byte-level tokenizer pre-tokenizes text into words and never merges across them. Texts can therefore be
    split at guaranteed word boundaries, and each distinct piece encoded only once. Texts are left unsplit for
    other tokenizers, or when they contain one of the tokenizer's added tokens.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_into_words(json.loads(definition))
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._model = Tokenizer(self._tokenizer.model)
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        # The cache is an Arrow table because a Python dict would use four times the memory.
        self._remembered = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the final end offset."""
        data, offsets = get_utf8_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_start[2:-1] = _find_safe_splits(data)
            for token in self._added:
                for text_idx in np.flatnonzero(
                    pc.match_substring(texts, token).fill_null(False)
                ):
                    is_start[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        pieces = pc.dictionary_encode(split_at_offsets(data, starts))
        ids, piece_offsets = get_utf8_buffers(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids.view(np.uint32), piece_offsets[np.searchsorted(starts, offsets)] // 4

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed uint32 bytes, encoding only the cache misses."""
        positions = pc.index_in(self._remembered["piece"], unique_pieces)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(unique_pieces)), hit_idx)
        is_word = pc.match_substring_regex(
            unique_pieces.take(miss_idx).cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._may_cut
        word_idx = miss_idx[is_word]
        non_word_idx = miss_idx[~is_word]
        ids = []
        for indices, encode in (
            (word_idx, self._encode_words),
            (non_word_idx, self._encode_texts),
        ):
            pieces = unique_pieces.take(indices)
            for start in range(0, len(indices), _PIECES_PER_CALL):
                ids += encode(pieces[start : start + _PIECES_PER_CALL].to_pylist())

        new_idx = np.append(word_idx, non_word_idx)
        new_ids = pa.array(ids, pa.large_binary())
        self._remember(
            pa.table([unique_pieces.take(new_idx), new_ids], schema=_CACHE_SCHEMA)
        )
        order = np.empty(len(unique_pieces), np.int64)
        order[np.append(hit_idx, new_idx)] = np.arange(len(unique_pieces))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _remember(self, new_entries: pa.Table) -> None:
        cacheable = new_entries.filter(
            pc.less_equal(
                pc.binary_length(new_entries["piece"]), MAX_CACHED_PIECE_BYTES
            )
        )
        cache = pa.concat_tables([self._remembered, cacheable])
        if len(cache) > MAX_REMEMBERED_PIECES:
            # Frequent pieces tend to appear early, so evict the newest entries.
            cache = cache.slice(0, int(0.9 * MAX_REMEMBERED_PIECES))
        self._remembered = (
            cache.combine_chunks() if cache["piece"].num_chunks > _MAX_CHUNKS else cache
        )

    def _encode_texts(self, pieces: Sequence[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [piece.decode() for piece in pieces], add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings]

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode single words directly with the tokenizer's model, since they need no pre-tokenization."""
        mapped_text = (
            _BYTE_TO_UNICODE[np.frombuffer(b"".join(words), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        word_ends = np.cumsum(list(map(len, words))).tolist()
        mapped_words = [
            mapped_text[start:end] for start, end in pairwise(chain([0], word_ends))
        ]
        ids = np.array(
            self._model.encode_batch_fast([mapped_words], is_pretokenized=True)[0].ids,
            np.uint32,
        )
        stops = 4 * np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, "right"
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:stop] for start, stop in pairwise(chain([0], stops.tolist()))
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return one encoder per worker, so its cache is shared across the worker's tasks."""
    return CachingEncoder(definition)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking spaces after a visible character and ASCII non-letters after a letter."""
    lead, prev, curr = data[:-2], data[1:-1], data[2:]
    after_visible = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead < 0xE0)
    # Two-byte UTF-8 characters with lead byte C3 are letters, except the multiplication and division signs.
    after_letter = _is_ascii_letter(prev) | (lead == 0xC3) & (prev != 0x97) & (
        prev != 0xB7
    )
    return (curr == 0x20) & after_visible | (curr < 0x80) & ~_is_ascii_letter(
        curr
    ) & after_letter


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _splits_into_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return bool(
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["content"].strip().isalpha()
            for token in definition.get("added_tokens", [])
        )
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_TO_UNICODE)
    )

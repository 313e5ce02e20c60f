"""Text quality measures, computed lazily for a batch of texts when a rule requests them.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    Runs,
    build_byte_class_table,
    count_per_segment,
    factorize,
    match_byte_class,
    get_utf8_buffers,
)

_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_LETTER_BYTES = build_byte_class_table(rb"[A-Za-z\x80-\xFF]")
# Exclude UTF-8 continuation bytes (0x80 to 0xBF) so that each character is counted once.
_WORD_CHARACTERS = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")


class Texts:
    """A batch of texts. ``texts[name]`` computes and caches one of :data:`MEASURES`, with one value per text."""

    def __init__(self, strings: pa.Array, known: dict[str, np.ndarray] | None = None):
        self.strings = strings
        self.data, self.offsets = get_utf8_buffers(strings)
        self._known = known or {}

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = MEASURES[measure](self).astype(np.int64)
        return self._known[measure]

    @property
    def measured(self) -> list[str]:
        """The names of the measures computed so far."""
        return list(self._known)

    def only(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by ``mask``, keeping their cached measures."""
        cached = {measure: values[mask] for measure, values in self._known.items()}
        return Texts(self.strings.filter(pa.array(mask)), cached)

    def count_listed(self, word_list: pa.Array) -> np.ndarray:
        """Count the runs of letters in each text whose lowercase form is in ``word_list``."""
        words = Runs.of(
            self.data, self.offsets, match_byte_class(self.data, _LETTER_BYTES)
        )
        is_listed = pc.is_in(
            pc.utf8_lower(words.distinct.view(pa.large_string())), word_list
        )
        return count_per_segment(
            is_listed.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )


def _count_words(texts: Texts) -> np.ndarray:
    is_word_byte = match_byte_class(texts.data, _WORD_BYTES)
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[texts.offsets] = False
    return count_per_segment(is_word_byte & ~follows_word_byte[:-1], texts.offsets)


def _count_word_characters(texts: Texts) -> np.ndarray:
    return np.diff(texts.offsets) - count_per_segment(
        ~match_byte_class(texts.data, _WORD_CHARACTERS), texts.offsets
    )


def _make_character_counter(pattern: bytes) -> Callable[[Texts], np.ndarray]:
    table = build_byte_class_table(pattern)
    return lambda texts: count_per_segment(
        match_byte_class(texts.data, table), texts.offsets
    )


def _encode_nonblank_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each non-blank line and a code shared by identical lines within that text."""
    lines = Runs.of(texts.data, texts.offsets, texts.data != ord("\n"))
    is_nonblank = pc.match_substring_regex(
        lines.distinct, r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)[lines.codes]
    text_indices = lines.owners[is_nonblank]
    return text_indices, text_indices * len(lines.distinct) + lines.codes[is_nonblank]


def _count_lines(texts: Texts) -> np.ndarray:
    return np.bincount(_encode_nonblank_lines(texts)[0], minlength=len(texts.strings))


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    text_indices, codes = _encode_nonblank_lines(texts)
    duplicate_text_indices = np.delete(
        text_indices, np.unique(codes, return_index=True)[1]
    )
    return np.bincount(duplicate_text_indices, minlength=len(texts.strings))


def _count_repeated_words(texts: Texts) -> np.ndarray:
    words = Runs.of(
        texts.data, texts.offsets, match_byte_class(texts.data, _WORD_BYTES)
    )
    text_indices = words.owners
    codes = words.codes
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams = factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigrams = factorize(bigrams * vocab_size + codes[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return count_per_segment(is_repeated, words.offsets)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": _count_words,
    # Code points in words.
    "word_chars": _count_word_characters,
    "n_symbols": _make_character_counter(rb"[#*$%&|<>]"),
    "n_digits": _make_character_counter(rb"[0-9]"),
    "n_capitals": _make_character_counter(rb"[A-Z]"),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a trigram that occurs more than once in the text.
    "n_repeat_words": _count_repeated_words,
}

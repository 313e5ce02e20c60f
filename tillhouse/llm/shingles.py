"""Word shingling, MinHash labels and exact Jaccard similarity for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    Runs,
    build_byte_class_table,
    factorize,
    match_byte_class,
    get_utf8_buffers,
)

# A label is a 64-bit integer made of eight one-byte digits, each derived from one MinHash value.
DIGITS = 8
DIGIT_BITS = 8

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shared shingles are counted in strips of this many columns to bound the incidence matrix's memory use.
_STRIP_SIZE = 4_096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text. The set for text i starts at ``offsets[i]``; none is empty."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build shingles of ``shingle_size`` consecutive words, ignoring case and ASCII punctuation.

        A text with fewer words yields a single shingle. A text with no words is hashed verbatim as a single shingle.
        """
        data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
        words = Runs.of(data, offsets, match_byte_class(data, _WORD_BYTES))
        word_counts = np.diff(words.offsets)
        # Zero-pad after each text so that no shingle spans two texts.
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * shingle_size, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * shingle_size] = (
            _hash_strings(words.distinct)[words.codes]
        )
        text_starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
        padded[text_starts[word_counts == 0]] = _hash_strings(
            texts.filter(pa.array(word_counts == 0)).cast(pa.large_binary())
        )
        rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for shift in range(shingle_size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        bounds = np.append(0, np.cumsum(shingle_counts))
        hashes = _mix_bits(
            rolling_hashes[
                np.arange(bounds[-1])
                + np.repeat(text_starts - bounds[:-1], shingle_counts)
            ]
        )
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[bounds[:-1]] = True
        return cls(hashes[is_first], np.searchsorted(np.flatnonzero(is_first), bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit fingerprints per text. Identical shingle sets have identical fingerprints."""
        sums = [
            np.add.reduceat(values, self.offsets[:-1])
            for values in (self.hashes, _mix_bits(self.hashes))
        ]
        return np.array(sums).view(np.int64)

    def labels(self, num_trees: int, seed: int) -> np.ndarray:
        """Return one MinHash label per text and tree.

        Two texts match on each digit with probability equal to their Jaccard similarity.
        """
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        multipliers = np.random.default_rng(seed).integers(
            0, 2**32, num_trees * DIGITS, np.uint32
        ) | np.uint32(1)
        minhashes = np.empty((len(multipliers), len(self.sizes)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minhashes, multipliers, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted),
                self.offsets[:-1],
                out=row,
            )
        digits = (
            _mix_bits(minhashes.T.astype(np.uint64)) >> np.uint64(64 - DIGIT_BITS)
        ).astype(np.uint8)
        return np.ascontiguousarray(digits).view(">u8").astype(np.uint64)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each text in ``left`` with each other text in ``right``."""
        codes = factorize(self.hashes)
        text_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        is_shared = np.bincount(codes) > 1
        columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        text_indices = text_indices[is_shared[codes]]
        num_shared = int(is_shared.sum())
        order = np.argsort(columns // _STRIP_SIZE, kind="stable")
        strip_bounds = np.searchsorted(
            columns[order] // _STRIP_SIZE, np.arange(num_shared // _STRIP_SIZE + 2)
        )
        intersection = np.zeros((len(left), len(right)))
        for entries in np.split(order, strip_bounds[1:-1]):
            incidence = np.zeros(
                (len(self.sizes), min(num_shared, _STRIP_SIZE)), np.float32
            )
            incidence[text_indices[entries], columns[entries] % _STRIP_SIZE] = 1
            intersection += incidence[left] @ incidence[right].T
        return intersection / (
            self.sizes[left, None] + self.sizes[right] - intersection
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))

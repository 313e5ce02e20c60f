"""Vectorized tokenization of Arrow string batches, operating on their UTF-8 bytes."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match ``pattern``, for use with :func:`match_byte_class`."""
    return bytes(
        bool(re.fullmatch(pattern, bytes([value]), re.DOTALL)) for value in range(256)
    )


def match_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each holding at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` into segments that begin at ``starts``, without copying it."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Runs:
    """Dictionary-encoded words or lines. ``codes`` index into ``distinct``; those of text i start at ``offsets[i]``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> "Runs":
        """Extract the maximal runs of bytes selected by ``mask``, splitting at text boundaries."""
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        is_selected = mask[starts]
        encoded = pc.dictionary_encode(
            split_at_offsets(data, starts).filter(pa.array(is_selected))
        )
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            codes, encoded.dictionary, np.searchsorted(starts[is_selected], offsets)
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each run belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

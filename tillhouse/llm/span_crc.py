"""Vectorized CRC-32 over many spans of one buffer.

A CRC is linear over XOR, so it is the XOR of per-byte contributions and a constant for the span's length. Each
contribution depends only on the byte and its distance from the end of the span. Both terms come from lookup tables,
and ``bitwise_xor.reduceat`` reduces all spans in one call. The tables cover one block. A longer span is processed
block by block, and each block's checksum is then advanced past the blocks that follow it.
"""

from functools import cache

import numpy as np

# Small enough that the lookup table, with one row per distance, fits in the CPU cache.
BLOCK_BYTES = 64

# The CRC-32 polynomial of IEEE 802.3, least significant bit first.
_POLYNOMIAL = np.uint32(0xEDB88320)


def _build_zero_byte_table(registers: np.ndarray) -> np.ndarray:
    """Build a table whose row n holds ``registers`` after n zero bytes, for n up to ``BLOCK_BYTES``."""
    rows = [registers]
    for _ in range(BLOCK_BYTES):
        for _ in range(8):
            registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
        rows.append(registers)
    return np.stack(rows)


_CONTRIBUTIONS = _build_zero_byte_table(np.arange(256, dtype=np.uint32))[1:]
_LENGTH_CONSTANTS = _build_zero_byte_table(np.array([0xFFFFFFFF], np.uint32)).ravel()


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the equivalent of ``zlib.crc32`` for each ``data[start:end]``. Spans may overlap but must be non-empty."""
    full_blocks, head_lengths = np.divmod(ends - starts - 1, BLOCK_BYTES)
    head_lengths += 1
    registers = (
        _compute_block_checksums(data, starts + head_lengths, head_lengths)
        ^ _LENGTH_CONSTANTS[head_lengths]
    )
    if len(long_spans := np.flatnonzero(full_blocks)):
        block_counts = full_blocks[long_spans]
        trailing_blocks, offsets = _concat_ranges(block_counts)
        block_ends = (
            np.repeat(ends[long_spans], block_counts) - trailing_blocks * BLOCK_BYTES
        )
        checksums = _compute_block_checksums(
            data, block_ends, np.full(len(block_ends), BLOCK_BYTES)
        )
        combined = np.bitwise_xor.reduceat(
            _advance_by_zero_blocks(checksums, trailing_blocks), offsets
        )
        registers[long_spans] = (
            _advance_by_zero_blocks(registers[long_spans], block_counts) ^ combined
        )
    return ~registers


def _compute_block_checksums(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    distances, offsets = _concat_ranges(lengths)
    values = data.take(np.repeat(ends - 1, lengths) - distances)
    return np.bitwise_xor.reduceat(
        _CONTRIBUTIONS.take(distances << 8 | values), offsets
    )


def _concat_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenation of ``range(count)`` for each count, and the start offset of each range."""
    offsets = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(offsets, counts), offsets


def _advance_by_zero_blocks(
    registers: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Advance each register by its count of all-zero blocks, using one step per bit of that count."""
    for bit in range(int(block_counts.max()).bit_length()):
        registers = np.where(
            block_counts >> bit & 1,
            _apply_jump_table(registers, _build_jump_table(bit)),
            registers,
        )
    return registers


@cache
def _build_jump_table(digit: int) -> np.ndarray:
    """Build the lookup table that advances each of a register's four bytes by ``2 ** digit`` all-zero blocks."""
    return (
        _apply_jump_table(_build_jump_table(digit - 1), _build_jump_table(digit - 1))
        if digit
        else _CONTRIBUTIONS[:-5:-1]
    )


def _apply_jump_table(registers: np.ndarray, jump_table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            jump_table[byte_index][registers >> 8 * byte_index & 0xFF]
            for byte_index in range(4)
        ]
    )

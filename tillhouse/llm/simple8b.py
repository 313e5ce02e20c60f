"""Simple-8b encoding of 32-bit ids, with escape values and block offsets.

See Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top four bits of a word select
how many ids are packed into its other 60 bits. One large id would force wide slots on its neighbours, so ids
at or above ``escape`` are encoded as ``escape`` and stored separately. No word spans two blocks of ids, and an
offset table records where each block's words and escaped ids start, so any range can be decoded independently.

Layout (little-endian): the number of ids and ``escape`` (u64 each); for each block plus a final end entry, the
offsets of its first word and first escaped id (u32 each); the words (u64); the escaped ids (u32), padded to 8 bytes.
"""

import numpy as np

IDS_PER_BLOCK = 512

# Indexed by selector: the number of ids per word and the bit width of each id.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Appended to each block during word selection. It is too large to share a word, so no word spans two blocks.
_SENTINEL = 2**32 - 1


def encode(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids. The last block is zero-padded."""
    ids = ids.astype(np.uint32, copy=False)
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    escape = _choose_escape_value(ids)
    escaped_indices = np.flatnonzero(ids >= escape)
    codes = np.pad(
        np.minimum(ids, escape), (0, num_blocks * IDS_PER_BLOCK - len(ids))
    ).reshape(num_blocks, IDS_PER_BLOCK)
    codes = np.pad(codes, ((0, 0), (0, 1)), constant_values=_SENTINEL).ravel()
    starts, selectors = _choose_words(codes, num_blocks)

    words = selectors.astype(np.uint64) << np.uint64(60)
    for word_indices, count, bits in _group_by_selector(selectors):
        positions = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= codes[slot:].take(positions).astype(np.uint64) << np.uint64(
                slot * bits
            )
        words[word_indices] |= payload

    bounds = np.arange(num_blocks + 1)
    offsets = [
        np.searchsorted(starts, bounds * (IDS_PER_BLOCK + 1)),
        np.searchsorted(escaped_indices, bounds * IDS_PER_BLOCK),
    ]
    sections = (
        np.array([len(ids), escape], "<u8"),
        np.column_stack(offsets).astype("<u4"),
        words.astype("<u8"),
        np.pad(ids[escaped_indices], (0, len(escaped_indices) % 2)).astype("<u4"),
    )
    return b"".join(section.tobytes() for section in sections)


def decode(
    packed: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids from ``start`` to ``stop`` (exclusive), unpacking only the blocks that contain them."""
    num_ids, escape = np.frombuffer(packed, "<u8", 2).tolist()
    num_blocks = -(-num_ids // IDS_PER_BLOCK)
    stop = num_ids if stop is None else min(stop, num_ids)
    if start >= stop:
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(packed, "<u4", 2 * (num_blocks + 1), 16).reshape(-1, 2)
    all_words = np.frombuffer(packed, "<u8", offsets[-1, 0], 16 + offsets.nbytes)
    all_escaped = np.frombuffer(
        packed, "<u4", offsets[-1, 1], 16 + offsets.nbytes + all_words.nbytes
    )
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = all_words[offsets[start_block, 0] : offsets[stop_block, 0]]

    selectors = (words >> np.uint64(60)).astype(np.uint8)
    starts = np.cumsum(SELECTOR_COUNTS[selectors]) - SELECTOR_COUNTS[selectors]
    ids = np.zeros((stop_block - start_block) * IDS_PER_BLOCK, np.uint32)
    for word_indices, count, bits in _group_by_selector(selectors):
        positions = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            ids[slot:][positions] = (payload >> np.uint64(slot * bits)) & np.uint64(
                (1 << bits) - 1
            )
    ids[ids == escape] = all_escaped[offsets[start_block, 1] : offsets[stop_block, 1]]
    return ids[start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK]


def _choose_escape_value(ids: np.ndarray) -> int:
    """Return the maximum value of the slot width that needs the fewest bits when all larger ids are escaped."""
    candidates = [
        (count, (1 << bits) - 1)
        for count, bits in zip(
            SELECTOR_COUNTS.tolist(), SELECTOR_BITS.tolist(), strict=True
        )
        if 0 < bits < 32
    ]
    return min(
        candidates,
        key=lambda candidate: 64 * len(ids) / candidate[0]
        + 32 * np.count_nonzero(ids >= candidate[1]),
    )[1]


def _choose_words(codes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, packing ids greedily. All blocks are processed in lockstep."""
    selectors = np.full(len(codes), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max, window_size = codes, 1
    for count, bits in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BITS[-2::-1].tolist(), strict=True
    ):
        # Each count is at most twice the previous one, so two of the previous windows cover the next.
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = window_max < 1 << bits
        if not fits.any():
            break
        selectors[: len(fits)] -= fits

    steps = SELECTOR_COUNTS.astype(np.uint8).take(selectors)
    steps[IDS_PER_BLOCK :: IDS_PER_BLOCK + 1] = 0
    is_start = np.zeros(len(codes), bool)
    positions = np.arange(num_blocks) * (IDS_PER_BLOCK + 1)
    while (step := steps[positions]).any():
        is_start[positions] = True
        positions += step
    is_start[IDS_PER_BLOCK :: IDS_PER_BLOCK + 1] = False
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and bit width for each selector in use with a non-zero width."""
    used = np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_COUNTS)) * SELECTOR_BITS
    )
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SELECTOR_COUNTS[selector]),
            int(SELECTOR_BITS[selector]),
        )
        for selector in used
    ]

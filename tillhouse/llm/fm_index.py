"""A bidirectional FM-index over a few thousand words, with vectorized search at edit distance one.

The indexed text is the cyclic concatenation of the words, each preceded by a delimiter. A pattern is represented by
its suffix array interval, and by the interval of the reversed pattern in the reversed text. Extending the
pattern at either end updates both. See Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT"
(2009), and Kucherov et al., "Approximate String Matching Using a Bidirectional Index" (2014).
"""

from collections.abc import Iterator, Sequence

import numpy as np

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1

# Row indices in an array of partial matches: the query index, the start of each interval, and their common size.
_SEARCH, _FORWARD, _MIRRORED, _SIZE = range(4)
# Extending in one direction applies a backward search step to one BWT and narrows the interval in the other.
_INTERVALS = {_LEFT: (_FORWARD, _MIRRORED), _RIGHT: (_MIRRORED, _FORWARD)}


class WordIndex:
    """An index of distinct words, each identified by its position in ``words``."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = np.cumsum(self._lengths + 1) - self._lengths
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        cyclic_text = np.insert(
            symbols, np.cumsum(self._lengths) - self._lengths, _DELIMITER
        )
        self._text = np.append(cyclic_text, np.int32(_DELIMITER))
        forward_sa, reverse_sa = (
            _build_suffix_array(text, self._lengths.max() + 2)
            for text in (cyclic_text, cyclic_text[::-1])
        )
        self._transforms = {
            _LEFT: _WaveletBWT(cyclic_text[forward_sa - 1]),
            _RIGHT: _WaveletBWT(cyclic_text[::-1][reverse_sa - 1]),
        }
        # Suffixes that begin with a delimiter sort first.
        self._word_at = np.searchsorted(self._starts, forward_sa[: len(words)])

    def one_edit_away(
        self, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of ``word_ids`` with the words obtained by substituting or deleting one character in ``[low, high)``.

        Each edit range must lie within one half of its word. The other half is matched exactly, from the middle
        outwards, and the match is then extended in the opposite direction. A character is substituted only by a
        greater one, and only the last in a run of equal characters is deleted. Each pair is therefore found
        exactly once: from one of its words, at one position.
        """
        in_second_half = low >= self._lengths[word_ids] // 2
        pairs = [np.empty((2, 0), np.int64)]
        for direction, mask in ((_RIGHT, in_second_half), (_LEFT, ~in_second_half)):
            starts = self._starts[word_ids[mask]]
            positions = (
                starts + self._lengths[word_ids[mask]] // 2 - (direction == _LEFT)
            )
            half_matches = self._match_half(positions - direction, -direction)
            for full_matches in self._match_rest(
                half_matches,
                positions,
                starts + low[mask],
                starts + high[mask],
                direction,
            ):
                pairs.append(
                    np.stack(
                        [
                            word_ids[mask][full_matches[_SEARCH]],
                            self._word_at[full_matches[_FORWARD]],
                        ]
                    )
                )
        return tuple(np.hstack(pairs))

    def _match_half(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Match exactly from each position to the delimiter, pruning unique matches, which are just the query word."""
        matches = np.zeros((4, len(positions)), np.int32)
        matches[_SEARCH], matches[_SIZE] = (
            np.arange(len(positions)),
            len(self._text) - 1,
        )
        completed, offset = [matches[:, :0]], 0
        while matches.size:
            symbols = self._text[positions[matches[_SEARCH]] + offset]
            matches = self._extend(matches, symbols, direction)
            is_shared = matches[_SIZE] > 1
            at_delimiter = symbols == _DELIMITER
            completed.append(matches.compress(is_shared & at_delimiter, 1))
            matches = matches.compress(is_shared & ~at_delimiter, 1)
            offset = offset + direction
        return np.hstack(completed)

    def _match_rest(
        self,
        exact: np.ndarray,
        positions: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        direction: int,
    ) -> Iterator[np.ndarray]:
        """Extend ``exact`` matches from ``positions`` to the delimiter, yielding those with one edit in their range."""
        edited, offset = exact[:, :0], 0
        while exact.size or edited.size:
            symbols = self._text[positions[edited[_SEARCH]] + offset]
            edited = self._extend(edited, symbols, direction)
            has_match = edited[_SIZE] > 0
            at_delimiter = symbols == _DELIMITER
            yield edited.compress(has_match & at_delimiter, 1)

            query_ids = exact[_SEARCH]
            cursors = positions[query_ids] + offset
            in_range = (low[query_ids] <= cursors) & (cursors < high[query_ids])
            new_edits = self._edit(
                exact.compress(in_range, 1), cursors[in_range], direction
            )
            edited = np.hstack(
                [edited.compress(has_match & ~at_delimiter, 1), new_edits]
            )
            exact = self._extend(exact, self._text[cursors], direction)
            can_still_edit = (
                cursors + 1 < high[query_ids]
                if direction == _RIGHT
                else cursors > low[query_ids]
            )
            exact = exact.compress((exact[_SIZE] > 1) & can_still_edit, 1)
            offset = offset + direction

    def _edit(
        self, matches: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the matches with the character at ``positions`` deleted, or substituted by each greater one that matches."""
        if not matches.size:
            return matches
        search_row, paired_row = _INTERVALS[direction]
        parents, symbols, start, size, n_smaller = self._transforms[direction].branch(
            matches[search_row], matches[_SIZE]
        )
        substitutions = matches.take(parents, 1)
        substitutions[search_row], substitutions[paired_row], substitutions[_SIZE] = (
            start,
            substitutions[paired_row] + n_smaller,
            size,
        )
        query_symbols = self._text[positions]
        deletions = matches.compress(query_symbols != self._text[positions + 1], 1)
        return np.hstack(
            [substitutions.compress(symbols > query_symbols[parents], 1), deletions]
        )

    def _extend(
        self, matches: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        if not matches.size:
            return matches
        search_row, paired_row = _INTERVALS[direction]
        extended = matches.copy()
        extended[search_row], extended[_SIZE], n_smaller = self._transforms[
            direction
        ].step(matches[search_row], matches[_SIZE], symbols)
        extended[paired_row] += n_smaller
        return extended


class _WaveletBWT:
    """A Burrows-Wheeler transform stored as a wavelet matrix, so memory is logarithmic in the alphabet size."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            prefix_ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(is_set, dtype=np.int32, out=prefix_ones[1:])
            self._levels.append((bit, prefix_ones, len(symbols) - prefix_ones[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        # Equal symbols are now contiguous. Map each run to the ranks of the suffixes that begin with its symbol.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        counts = np.bincount(symbols)
        self._to_rank = (np.cumsum(counts) - counts).astype(np.int32)
        self._to_rank[symbols[run_starts]] -= run_starts

    def step(
        self, start: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply one backward search step to each interval, and count its suffixes preceded by a smaller symbol."""
        n_smaller = np.zeros_like(size)
        for bit, prefix_ones, n_zeros in self._levels:
            ones_before = prefix_ones.take(start)
            is_set = symbols >> bit & 1
            n_ones = prefix_ones.take(start + size) - ones_before
            n_smaller += is_set * (size - n_ones)
            start = np.where(is_set, n_zeros + ones_before, start - ones_before)
            size = np.where(is_set, n_ones, size - n_ones)
        return start + self._to_rank[symbols], size, n_smaller

    def branch(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each distinct symbol in each interval, return the interval index, the symbol and its :meth:`step` result."""
        parents = np.arange(len(size), dtype=np.int32)
        symbols = np.zeros_like(size)
        n_smaller = np.zeros_like(size)
        for bit, prefix_ones, n_zeros in self._levels:
            ones_before = prefix_ones.take(start)
            n_ones = prefix_ones.take(start + size) - ones_before
            zero_branch = np.stack(
                [parents, symbols, start - ones_before, size - n_ones, n_smaller]
            )
            one_branch = np.stack(
                [
                    parents,
                    symbols | 1 << bit,
                    n_zeros + ones_before,
                    n_ones,
                    n_smaller + size - n_ones,
                ]
            )
            branches = [
                zero_branch.compress(n_ones < size, 1),
                one_branch.compress(n_ones > 0, 1),
            ]
            parents, symbols, start, size, n_smaller = np.hstack(branches)
        return parents, symbols, start + self._to_rank[symbols], size, n_smaller


def _build_suffix_array(cyclic_text: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of a cyclic text, sorted by their next ``depth`` symbols.

    This generalizes prefix doubling: each pass packs as many block ranks as fit into one integer key, which
    multiplies the sorted prefix length by the number of blocks.
    """
    ranks = cyclic_text.astype(np.int64)
    prefix_length = 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros_like(ranks)
        n_blocks = min(63 // bits, -(-depth // prefix_length))
        for block in range(n_blocks):
            keys <<= bits
            keys |= np.roll(ranks, -block * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * n_blocks
        is_new_key = np.diff(keys[order]) > 0
        if prefix_length >= depth or is_new_key.all():
            return order
        ranks[order] = np.append(0, np.cumsum(is_new_key))

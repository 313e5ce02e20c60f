"""Brute-force reference implementation of spelling variant detection."""

from collections import Counter, defaultdict
from collections.abc import Mapping


def find_word_neighbours(words) -> dict[str, set[str]]:
    """Find words at edit distance 1 by trying every single-character deletion and substitution."""
    words, neighbours = set(words), defaultdict(set)
    alphabet = ["", *{char for word in words for char in word}]
    for word in words:
        edits = {
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in alphabet
        }
        for neighbour in (edits & words) - {word}:
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    return neighbours


def expected_variant_rows(
    counts: Mapping[str, int], min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> Counter:
    counts = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = find_word_neighbours(counts)
    top_neighbours = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    )

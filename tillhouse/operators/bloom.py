"""A runtime Bloom filter that drops non-matching rows at the scan, before they are shuffled for a join.

Spark injects its own runtime filter only for multi-gigabyte scans, and only if the other side has a selective
predicate and the join is not null-safe. This one uses built-in functions and has none of those restrictions. It is
built on the executors in a scalar subquery, so the driver receives a bounded bit array and never collects the keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# 16 MB. The false positive rate is about 0.5% for up to eight million keys, and rises beyond that.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_WORDS_PER_PAGE = 1 << 16


def might_contain(keys: DataFrame, value: Column, expected_keys: int) -> Column:
    """Return a predicate for whether ``value`` is in the single column of ``keys``, with rare false positives.

    There are no false negatives, and null is treated as a regular key. ``value`` and the key column must
    have the same type. ``expected_keys`` is used only to size the filter.
    """
    num_words = min(expected_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).select(
        "id", lit(0).cast("long")
    )
    word_masks = (
        keys.select(*_word_index_and_mask(keys[0], num_words))
        .union(zero_words)
        .toDF("word", "bits")
    )
    chunks = word_masks.groupBy(col("word").alias("place")).agg(
        array(bit_or("bits")).alias("bits")
    )
    bit_array = flatten(
        sort_array(collect_list(struct("place", "bits")))["bits"]
    ).alias("bits")
    if num_words > _WORDS_PER_PAGE:
        # Merge words into pages first: one row per word would use many times the filter's size in the final task.
        chunks = (
            chunks.groupBy(expr(f"place DIV {_WORDS_PER_PAGE}"))
            .agg(bit_array)
            .toDF("place", "bits")
        )
    word_index, mask = _word_index_and_mask(value, num_words)
    return (
        mask.bitwiseAND(
            bitwise_not(get(chunks.agg(bit_array).scalar(), word_index.cast("int")))
        )
        == 0
    )


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Hash a key to a word index and bitmask. All its bits are in one word, so a probe needs one memory access."""
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )

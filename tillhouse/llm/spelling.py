"""Group spelling variants by mapping each rare word to a much more frequent neighbour at edit distance one.

An edit inserts, deletes or substitutes one code point. It falls in one half of the longer word, so the other half is
identical in both. Spark co-partitions the words that share such a half; each task builds a bidirectional FM-index
(:mod:`tillhouse.llm.fm_index`) over one block of them at a time, matches the shared half exactly and extends across
the other with one error. An insertion is detected as a deletion from the longer word.

If too many words share a half, the *zone* (the range of positions that may contain the edit) is bisected again until
the words that match outside a zone fit in a block. No task holds the full vocabulary, and no neighbour is missed.
Neighbours are counted and ranked within each task; pairs are never shuffled.

Null and empty texts have no words, and null and empty words are ignored. Every row is counted, including duplicates.
Word length is unlimited, but search time grows with it. Ties go to the smallest word in code-point order.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from tillhouse.llm.fm_index import WordIndex
from tillhouse.llm.workers import ship_library
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.sources.scratch import materialize

# Word characters: ASCII letters and U+00C0 to U+00FF.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# An index over this many characters fits in the CPU cache.
BLOCK_CHARACTERS = 200_000

# Groups with at most this many words are never split, even if they exceed the block size.
_SMALL_GROUP_WORDS = 4


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z."""
    raw_word = explode(
        regexp_extract_all("text", lit(f"{letters}{{{min_length},}}"), 0)
    ).alias("run")
    is_ascii = octet_length("run") == F.length("run")
    lowercased = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", raw_word).select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is the number of qualifying words at edit distance one. ``form`` is
    the most frequent of those neighbours and ``form_n`` is its frequency; both are null unless that frequency is at
    least ``ratio`` times ``n``. ``root`` is the word reached by following ``form`` links transitively.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and a word needs at least one character"
        )
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(counts.where(col("n") >= min_count))
    partial_stats = _search(
        _assign_zones(vocabulary, block_characters), block_characters
    )
    neighbour_stats = partial_stats.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        expr(
            "min(IF(best IS NULL, NULL, struct(-best_n AS rarity, best AS word))) AS best"
        ),
    )
    neighbour_stats = neighbour_stats.withColumn(
        "best", when(-col("best.rarity") >= col("n") * ratio, col("best"))
    )
    forms = materialize(
        neighbour_stats.selectExpr(
            "word", "best.word AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    # Most words have no form, so fall back to the word itself to avoid skew from null join keys.
    with_roots = forms.withColumn("next", coalesce("form", "word")).join(
        _resolve_roots(forms), "next", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, next) AS root", "n", "n_near", "form_n"
    )


def _assign_zones(vocabulary: DataFrame, block_characters: int) -> DataFrame:
    """Expand each word into zones ``[low, high)`` that cover each possible ``length`` of the longer word in a pair.

    Two neighbours share the same ``group`` key for the zone that contains their edit.
    """
    length = expr("explode(array(length(word), length(word) + 1)) AS length")
    zones = _bisect_zones(
        vocabulary.select("*", length).selectExpr("*", "0 AS low", "length AS high")
    )
    final_zones = []
    while True:
        size = expr(f"IF(count(*) > {_SMALL_GROUP_WORDS}, sum(length), 0) AS size")
        group_sizes = zones.where("high - low > 1").groupBy("group").agg(size)
        oversized_groups = materialize(
            group_sizes.where(col("size") > block_characters)
        )
        if oversized_groups.isEmpty():
            return union_all([*final_zones, zones])
        flagged_zones = materialize(
            salted_join(zones, oversized_groups, ["group"], ["word"], "left")
        )
        final_zones.append(flagged_zones.where("size IS NULL").drop("size"))
        zones = _bisect_zones(flagged_zones.where("size IS NOT NULL"))


def _bisect_zones(zones: DataFrame) -> DataFrame:
    halves = "stack(2, low, int((low + high) DIV 2), int((low + high) DIV 2), high) AS (low, high)"
    group_key = expr(
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    return (
        zones.selectExpr("word", "n", "length", halves)
        .where("low < high")
        .withColumn("group", group_key)
    )


def _search(zones: DataFrame, block_characters: int) -> DataFrame:
    """Return partial aggregates per word: its ``n_near`` neighbours and the ``best`` one, with frequency ``best_n``."""
    ship_library(zones.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_search_block, _rebatch_by_group(batches, block_characters))

    partitioned = zones.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(
        search_partition, "word string, n long, n_near long, best string, best_n long"
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], target_characters: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group, splitting at the next group boundary once ``target_characters`` is reached."""
    pending = None
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if pending else batch
        groups = pending["group"].to_numpy()
        char_offsets = np.append(0, np.cumsum(pending["length"].to_numpy()))
        start = 0
        while (
            min_stop := np.searchsorted(
                char_offsets, char_offsets[start] + target_characters
            )
        ) < len(groups):
            if (stop := np.searchsorted(groups, groups[min_stop - 1], "right")) == len(
                groups
            ):
                break
            yield pending[start:stop]
            start = stop
        pending = pending[start:]
    if pending:
        yield pending


def _search_block(block: pa.RecordBatch) -> pa.RecordBatch:
    word_ids = (
        pc.rank(block["word"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    )
    row_indices = np.empty(word_ids.max() + 1, np.int64)
    row_indices[word_ids] = np.arange(len(block))
    words = block["word"].take(row_indices)
    counts = block["n"].to_numpy()[row_indices]
    is_longer = pc.equal(pc.utf8_length(block["word"]), block["length"]).to_numpy(
        zero_copy_only=False
    )
    low, high = (block[bound].to_numpy()[is_longer] for bound in ("low", "high"))
    longer_ids, neighbour_ids = WordIndex(words.to_pylist()).one_edit_away(
        word_ids[is_longer], low, high
    )

    # Word ids follow code-point order, so a stable sort breaks frequency ties in that order.
    by_frequency = np.argsort(-counts, kind="stable")
    endpoints = np.append(longer_ids, neighbour_ids)
    best = np.full(len(words), len(words) - 1)
    np.minimum.at(
        best, endpoints, np.argsort(by_frequency)[np.append(neighbour_ids, longer_ids)]
    )
    n_near = np.bincount(endpoints, minlength=len(words))
    best = by_frequency[best]
    # A word with no neighbours is emitted only once, from its first zone.
    should_emit = n_near > 0
    should_emit[word_ids[is_longer][low == 0]] = True
    columns = [
        words,
        counts,
        n_near,
        words.take(pa.array(best, mask=n_near == 0)),
        counts[best],
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"]).filter(
        should_emit
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Use pointer jumping to find the ``root`` of each word (``next``) that has a form and is another word's form.

    Frequencies strictly increase along a chain, so there are no cycles. There are no hot keys either, since each
    word has a limited number of neighbours.
    """
    edges = forms.where("form IS NOT NULL")
    roots = edges.selectExpr("word AS next", "form AS root").join(
        edges.selectExpr("form AS next"), "next", "semi"
    )
    roots = materialize(roots)
    while True:
        observation = Observation()
        jumped = roots.join(
            roots.selectExpr("next AS root", "root AS further"), "root", "left"
        )
        jumped = jumped.observe(observation, count("further").alias("moved"))
        roots = materialize(
            jumped.selectExpr("next", "coalesce(further, root) AS root")
        )
        if not observation.get["moved"]:
            return roots

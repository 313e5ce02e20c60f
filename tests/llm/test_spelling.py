"""Spelling variants against brute force. The words, misspelled or not, are made up for the tests."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.llm.near_words import find_word_neighbours, expected_variant_rows
from tests.support import collect_multiset, new_session
from tillhouse.llm import spelling
from tillhouse.llm.fm_index import WordIndex
from tillhouse.llm.queries import read_table


def create_occurrences_df(spark, counts: dict):
    counts_df = documents(spark, counts.items(), "word string, n int")
    return with_conflicting_columns(
        counts_df.withColumn("form", expr("explode(sequence(1, n))"))
    )


def count_words(texts) -> Counter:
    return Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(["a", "ab", "abc", "a\x00é😀漢"]).flatmap(
        lambda alphabet: st.sets(st.text(alphabet, min_size=1, max_size=6))
    )
)
def test_index_finds_each_pair_at_edit_distance_one_exactly_once(words):
    words = ["ab" * 20, "ab" * 19 + "b", *words]
    lengths = np.array(list(map(len, words)))
    word_ids = np.arange(len(words))
    low = np.append(0 * lengths, lengths // 2)
    high = np.append(lengths // 2, lengths)
    matches = WordIndex(words).one_edit_away(
        np.tile(word_ids, 2)[low < high], low[low < high], high[low < high]
    )
    pairs = Counter(
        frozenset((words[left], words[right]))
        for left, right in zip(*matches, strict=True)
    )
    assert pairs == Counter(
        {
            frozenset((word, neighbour))
            for word, neighbours in find_word_neighbours(words).items()
            for neighbour in neighbours
        }
    )


def test_canonical_forms_respect_frequencies_ties_and_chains(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinh": 20,
        "apelinh": 2,
        "spellinq": 201,
    }
    counts |= {
        "variantz": 20,
        "varianté": 20,
        "variant": 2,
        "short": 9,
        "shorts": 90,
        "variants": 1,
        None: 5,
        "": 5,
    }
    assert set(
        collect_multiset(spelling.group_variants(create_occurrences_df(spark, counts)))
    ) == {
        ("spelling", None, "spelling", 2000, 2, None),
        ("spellinq", None, "spellinq", 201, 1, None),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("spelinh", "speling", "spelling", 20, 2, 200),
        ("apelinh", "spelinh", "spelling", 2, 1, 20),
        ("variantz", None, "variantz", 20, 2, None),
        ("varianté", None, "varianté", 20, 2, None),
        ("variant", "variantz", "variantz", 2, 2, 20),
    }


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 12)}
    result_df = spelling.group_variants(
        create_occurrences_df(spark, counts), min_length=1, ratio=2
    )
    assert collect_multiset(result_df) == expected_variant_rows(
        counts, min_length=1, ratio=2
    )


def test_corpus_variants_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = spelling.group_variants(
        spelling.extract_words(read_table(spark, str(data_dir), "documents"))
    )
    assert collect_multiset(result_df) == expected_variant_rows(
        count_words(read_texts_by_id(data_dir).values())
    )


def test_words_with_shared_prefix_are_split_across_blocks_without_losing_neighbours(
    strained_spark,
):
    rng = random.Random(5)
    suffixes = [
        "".join(letters)
        for length in (4, 5, 6)
        for letters in product("abc", repeat=length)
    ]
    counts = {
        "prefixed" + suffix: rng.choice([2, 3, 20, 30])
        for suffix in rng.sample(suffixes, 600)
    }
    small_batch_spark = new_session(
        strained_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    )
    result_df = spelling.group_variants(
        create_occurrences_df(small_batch_spark, counts), block_characters=400
    )
    assert collect_multiset(result_df) == expected_variant_rows(counts)
    zones_df = spelling._assign_zones(
        documents(strained_spark, counts.items(), "word string, n long"), 400
    )
    assert (
        max(
            size
            for _, size in collect_multiset(
                zones_df.groupBy("group").agg(F.sum("length"))
            )
        )
        <= 400
    )


def test_edge_case_rows_and_very_long_words_match_brute_force(spark):
    long_word = "".join(random.Random(1).choices("ab", k=1_500))
    rows = [
        *make_edge_case_rows()[:-1],
        *[
            (
                1,
                f"{long_word} {long_word[:700]}{long_word[701:]} ÉCOLIERS,Écoliers×2 écoliers9écolier",
            )
        ]
        * 2,
    ]
    words_df = spelling.extract_words(with_conflicting_columns(documents(spark, rows)))
    assert collect_multiset(spelling.group_variants(words_df)) == expected_variant_rows(
        count_words(text for _, text in rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too few")]])
def test_input_without_eligible_words_returns_no_rows(spark, rows):
    result_df = spelling.group_variants(spelling.extract_words(documents(spark, rows)))
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result_df.count() == 0

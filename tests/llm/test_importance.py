"""Importance resampling against a plain Python version. The texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import importance, queries
from tillhouse.llm.span_crc import BLOCK_BYTES, span_crc32

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_sample(
    rows, target, max_words=1, num_buckets=10_000, percent=10, min_words=20
) -> Counter:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([text for _, text in rows], target)
    )
    totals = source_counts.total() + num_buckets, target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(features), weight, score, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows, strict=True)
        if len(tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


def run_importance_sampling(docs, target, features=None, **kwargs):
    return importance.sample_top_k(
        importance.compute_importance_weights(
            docs, importance.fit_log_ratios(docs, target, features)
        ),
        **kwargs,
    )


def test_span_crc32_matches_zlib_for_overlapping_spans_of_any_length():
    rng = random.Random(1)
    data = rng.randbytes(300_000) + bytes(500)
    lengths = [
        *range(1, 4 * BLOCK_BYTES + 2),
        *(rng.randrange(1, 9_000) for _ in range(50)),
        len(data),
    ]
    rng.shuffle(lengths)
    starts = np.array([rng.randrange(len(data) - length + 1) for length in lengths])
    ends = starts + lengths
    expected = [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    assert span_crc32(np.frombuffer(data, np.uint8), starts, ends).tolist() == expected


def test_stored_corpus_sample_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    target = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    result = queries.importance_sample(spark, str(data_dir))
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert collect_multiset(result) == brute_force_sample(
        list(read_texts_by_id(data_dir).items()), target
    )


@pytest.mark.parametrize("max_words", [1, 3])
def test_edge_case_rows_and_ngrams_match_brute_force(spark, max_words):
    rows = [
        *make_edge_case_rows(),
        (1, "One,TWO_thrée Ü"),
        (2, "glued"),
        (3, "on " + "x" * 5_000 + " off"),
        (4, "..."),
    ]
    target = [generate_text(70, 903), None, "", "one two", "ü"]
    docs = with_conflicting_columns(documents(spark, rows))
    features = importance.Features(max_words, 97)
    result = run_importance_sampling(
        docs,
        with_conflicting_columns(create_docs_with_ids(spark, target)),
        features,
        percent=80,
        min_words=2,
    )
    assert collect_multiset(result.select(COLUMNS)) == brute_force_sample(
        rows, target, max_words, 97, 80, 2
    )


def test_breaks_ties_by_id_and_ranks_skewed_duplicate_rows(strained_spark):
    rows = (
        [(doc_id, "same") for doc_id in range(400)]
        + [(7, "same")] * 200
        + [(None, "same")] * 30
    )
    docs = documents(strained_spark, rows)
    for percent in (50, 100):
        result = run_importance_sampling(docs, docs, percent=percent, min_words=1)
        assert collect_multiset(result.select(COLUMNS)) == brute_force_sample(
            rows, ["same"] * len(rows), percent=percent, min_words=1
        )


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    target_vocab = generate_text(400, 1).split()
    other_vocab = generate_text(400, 2).split()
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(other_vocab if i % 10 else target_vocab, k=200))
        for i in range(300)
    ]
    docs = with_conflicting_columns(create_docs_with_ids(spark, texts))
    sampled_df = importance.filter_sampled_documents(
        docs,
        run_importance_sampling(
            docs, create_docs_with_ids(spark, [" ".join(target_vocab)] * 300), percent=5
        ),
    )
    assert_columns_preserved(sampled_df)
    ids, ranks = zip(*collect_rows(sampled_df.select("doc_id", "rank")), strict=True)
    assert sorted(ranks) == list(range(1, 16))
    assert all(doc_id % 10 == 0 for doc_id in ids)


def test_empty_corpus_returns_no_rows_and_empty_target_is_uniform(spark):
    empty_df = documents(spark, [])
    rows = [(1, generate_text(30, 1))]
    assert (
        run_importance_sampling(empty_df, documents(spark, rows))
        .select(COLUMNS)
        .count()
        == 0
    )
    assert collect_multiset(
        run_importance_sampling(documents(spark, rows), empty_df).select(COLUMNS)
    ) == brute_force_sample(rows, [])

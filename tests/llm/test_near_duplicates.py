import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.events import recorded
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
    replace_word,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.near_duplicates import (
    LSHForestConfig,
    jaccard_join,
    deduplicate_clusters,
)
from tillhouse.llm.shingles import ShingleSets


def get_shingles(text: str | None) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) or [
        (text or "").lower()
    ]
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and link count by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    links = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        links[doc_id] = [
            other_id
            for other_id, n in overlaps.items()
            if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other_id]) - n)
        ]
    cluster_ids = {}
    for doc_id in sorted(texts):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = doc_id
                stack += links[node]
    return {doc_id: (cluster_ids[doc_id], len(links[doc_id])) for doc_id in texts}


def collect_clusters(clusters_df) -> dict[int, tuple[int, int]]:
    return {
        doc_id: (class_id, n_links)
        for doc_id, class_id, n_links in collect_rows(
            clusters_df.select("doc_id", "class_id", "n_links")
        )
    }


def make_near_duplicate_texts(size: int) -> list[str]:
    rng = random.Random(1)
    texts = [generate_text(150, 1)]
    for i in range(size - 1):
        texts.append(
            replace_word(
                rng.choice(texts[: 1 + i // 8]), rng.randrange(150), f"edit{i}"
            )
        )
    return texts


def test_jaccard_similarity_is_exact():
    texts = [
        *make_near_duplicate_texts(6),
        generate_text(9_000, 2),
        replace_word(generate_text(9_000, 2), 7, "x"),
        "A b",
        "a, B!",
        "",
        "?!",
    ]
    indices = np.arange(len(texts))
    similarity = ShingleSets.of(pa.array(texts), 5).jaccard(indices, indices)
    for left, right in zip(*np.triu_indices(len(texts), 1), strict=True):
        left_shingles = get_shingles(texts[left])
        right_shingles = get_shingles(texts[right])
        assert similarity[left, right] == len(left_shingles & right_shingles) / len(
            left_shingles | right_shingles
        )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    text = generate_text(200, 3)
    edited_text = replace_word(
        replace_word(replace_word(text, 30, "x"), 90, "y"), 150, "z"
    )
    signatures = (
        ShingleSets.of(pa.array([text, edited_text]), 5).labels(500, 0).view(np.uint8)
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(181 / 211, abs=0.02)


def test_large_cluster_with_small_blocks_matches_brute_force(strained_spark):
    # The last two texts share 4 of 5 shingles, which is exactly the similarity threshold.
    texts = [
        *make_near_duplicate_texts(90),
        *[generate_text(100, 5)] * 40,
        generate_text(100, 6),
        generate_text(8, 7),
        generate_text(8, 7) + " more",
    ]
    result = jaccard_join(
        create_docs_with_ids(strained_spark, texts),
        LSHForestConfig(block_nodes=16, target_recall=0.999999),
    )
    assert collect_clusters(result.classes) == brute_force_clusters(
        dict(enumerate(texts))
    )
    assert result.recall >= 0.999999


def test_shuffle_scales_linearly_with_near_duplicates_without_losing_links(spark):
    original = generate_text(120, 9)
    shuffled_rows = []
    for size in (200, 2_000):
        docs_df = create_docs_with_ids(
            spark, [replace_word(original, i % 120, f"edit{i}") for i in range(size)]
        )
        with recorded(spark) as metrics:
            clusters = collect_clusters(
                jaccard_join(docs_df, LSHForestConfig(block_nodes=10)).classes
            )
        assert clusters == dict.fromkeys(range(size), (0, size - 1))
        shuffled_rows.append(sum(metrics.shuffled))
    assert shuffled_rows[1] < 12 * shuffled_rows[0]


def test_prefix_depth_decreases_until_target_recall_is_reached(spark):
    texts = [
        text
        for seed in range(150)
        for text in (
            generate_text(50, seed),
            replace_word(generate_text(50, seed), 25, "x"),
        )
    ]
    result = jaccard_join(
        create_docs_with_ids(spark, texts), LSHForestConfig(trees=4, target_recall=0.9)
    )
    recall = sum(
        n_links for _, n_links in collect_clusters(result.classes).values()
    ) / len(texts)
    assert result.depth < 5
    assert recall >= 0.85
    assert recall == pytest.approx(result.recall, abs=0.07)


def test_edge_case_rows_deduplicate_to_one_document_per_cluster(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    clusters_df = jaccard_join(docs_df).classes
    assert collect_multiset(clusters_df.select("doc_id", "class_id", "n_links")) == {
        **{
            (900, None, 2): 1,
            (901, None, 2): 1,
            (None, None, 2): 1,
            (903, 903, 1): 2,
            (903, 903, 0): 1,
        },
        **{(doc_id, doc_id, 0): 1 for doc_id in (902, None, -(2**63), 2**63 - 1)},
    }
    deduplicated_df = deduplicate_clusters(docs_df, clusters_df)
    assert_columns_preserved(deduplicated_df)
    assert collect_multiset(deduplicated_df.select("doc_id")) == {
        (None,): 2,
        (902,): 1,
        (903,): 2,
        (-(2**63),): 1,
        (2**63 - 1,): 1,
    }


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(trees=1)


def test_corpus_clusters_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert collect_clusters(
        queries.near_duplicate_classes(spark, str(data_dir))
    ) == brute_force_clusters(read_texts_by_id(data_dir))

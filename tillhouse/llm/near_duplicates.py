"""Near-duplicate detection with a Jaccard self-join on word shingles, using a MinHash LSH forest.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005).

1. Documents with identical shingle sets are collapsed into one node, so duplicates add no comparisons.
2. Every node gets a MinHash label in each tree. A tree is stored as its sorted labels, so nodes that
   share a prefix are adjacent.
3. Nodes that share a full label are candidates, verified by exact similarity. The observed similarities
   give an estimate of how many links were missed. While the estimated recall is below the target,
   the prefix is shortened by one digit and the new candidates are verified.
4. Clusters are the connected components of the verified links.

Pairs are never materialized as rows. Candidates are partitioned into blocks of bounded size, and a task
compares two blocks with one matrix product. It emits a link count per node and a spanning forest of the links.
Buckets are not capped: a large group of near-duplicates is spread over as many tasks as it needs.

Large groups usually need few pairwise comparisons. Each member is compared once with a pivot, the shingles that most
members share. Members within half the allowed distance form the group's *core*. All core pairs meet the threshold,
so their links are counted directly. Only pairs with a member outside the core are compared.

Null and empty texts are duplicates of each other. A repeated row counts as another duplicate.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    flatten,
    greatest,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from tillhouse.llm.batches import chunks
from tillhouse.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    pack_columns,
    split_by_bloom_filter,
    stored_doc_key,
    unpack_columns,
)
from tillhouse.llm.shingles import DIGIT_BITS, DIGITS, ShingleSets
from tillhouse.llm.workers import ship_library
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import salted_join_aggregate, salted_join, union_all
from tillhouse.sources.scratch import materialize

_EPSILON = 1e-6
_COMPARISON_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "root": pa.int64(),
        "links": pa.int64(),
        "per_mille": pa.int64(),
        "pairs": pa.int64(),
    }
)


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity and recall settings. ``block_nodes`` and ``block_shingles`` affect only task size, not results."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9995
    seed: int = 0
    block_nodes: int = 500
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.target_recall < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and shingles need a word"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of ``depth`` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The greatest depth at which links exactly at the threshold are found with the target recall."""
        return max(
            d
            for d in range(1, DIGITS + 1)
            if self.chance(self.threshold, d) >= self.target_recall
        )

    def recall(self, similarity_counts: Counter, depth: int) -> float:
        """Estimate recall from ``similarity_counts``, a histogram of the links found by similarity in thousandths.

        Each link is weighted by the inverse of its detection probability. A pseudocount of one at the threshold
        keeps the estimate conservative when few links have been found.
        """
        links = [
            (self.threshold, 1),
            *(
                (max(per_mille / 1000, self.threshold), n)
                for per_mille, n in similarity_counts.items()
            ),
        ]
        return sum(n for _, n in links) / sum(
            n / self.chance(similarity, depth) for similarity, n in links
        )


@dataclass(frozen=True)
class JaccardJoinResult:
    """The cluster assignments, the prefix length at which the join stopped, and the estimated recall at that depth.

    ``classes`` has one row per input row: ``doc_id``, ``text_hash``, ``class_id`` (the smallest id in
    its cluster), ``class_size``, ``n_links`` (the number of other rows that meet the threshold with it, exact
    duplicates included) and ``is_first`` (whether it is the cluster's representative document).
    """

    classes: DataFrame
    depth: int
    recall: float


def jaccard_join(
    docs: DataFrame, config: LSHForestConfig | None = None
) -> JaccardJoinResult:
    """Cluster documents by linking those whose shingle sets meet the configured Jaccard similarity threshold."""
    config = config or LSHForestConfig()
    ship_library(docs.sparkSession)
    signatures = materialize(_compute_signatures(docs, config))
    set_aggregates = [
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        *(first(c).alias(c) for c in ("size", "labels")),
    ]
    nodes = materialize(
        signatures.groupBy("set")
        .agg(*set_aggregates)
        .withColumn("node", monotonically_increasing_id())
    )
    leaves = materialize(_find_colliding_leaves(nodes, config.shortest_prefix))
    members = materialize(
        _assign_candidate_groups(leaves, config).join(nodes.drop("set", "size"), "node")
    )
    texts, _ = split_by_bloom_filter(select_keyed_texts(docs), members)
    members = materialize(
        texts.dropDuplicates(["doc"]).join(members, "doc").drop("doc")
    )
    cores = materialize(_find_core_members(members, config))
    # Re-split core and non-core members separately, since half-empty blocks would each repeat the same comparisons.
    node_blocks = members.select("node", "anchor", "size").join(
        cores.drop("copies"), "node", "left"
    )
    node_blocks = _split_large_groups(
        node_blocks.withColumn("anchor", expr("xxhash64(anchor, core IS NULL)")), config
    )
    node_blocks = node_blocks.selectExpr(
        "node", "core", "xxhash64(anchor, part) AS block"
    )
    leaves = materialize(leaves.join(node_blocks, "node"))
    members = members.select("node", "copies", "labels", "text")

    depth_results, similarity_counts = [], Counter()
    for depth in range(DIGITS, config.shortest_prefix - 1, -1):
        depth_results.append(
            materialize(_verify_candidate_pairs(leaves, members, config, depth))
        )
        similarity_counts.update(
            dict(
                depth_results[-1]
                .where("pairs > 0")
                .groupBy("per_mille")
                .sum("pairs")
                .collect()
            )
        )
        if config.recall(similarity_counts, depth) >= config.target_recall:
            break
    links = union_all([*depth_results, _build_core_links(cores)]).where(
        "node IS NOT NULL"
    )
    return JaccardJoinResult(
        _assign_clusters(signatures, nodes, links),
        depth,
        config.recall(similarity_counts, depth),
    )


def deduplicate_clusters(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's representative unchanged. Among rows with the same id and text, any one is kept."""
    clustered_keys = materialize(
        clusters.where("class_size > 1")
        .select(stored_doc_key().alias("doc"), "is_first")
        .distinct()
    )
    candidates, singletons = split_by_bloom_filter(pack_columns(docs), clustered_keys)
    representatives = (
        candidates.join(clustered_keys, "doc", "left")
        .where("is_first IS NOT FALSE")
        .dropDuplicates(["doc"])
    )
    return unpack_columns(singletons).union(unpack_columns(representatives))


def _compute_signatures(docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            shingle_sets = ShingleSets.of(rows["text"], config.shingle_words)
            labels = (
                shingle_sets.labels(config.trees, config.seed).view(np.int64).ravel()
            )
            label_lists = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * config.trees, labels
            )
            fingerprints = pa.StructArray.from_arrays(
                list(shingle_sets.fingerprints()), ["high", "low"]
            )
            yield pa.record_batch(
                {
                    "doc": rows["doc"],
                    "set": fingerprints,
                    "size": shingle_sets.sizes,
                    "labels": label_lists,
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, set struct<high: long, low: long>, size long, labels array<long>"
    return select_keyed_texts(docs).mapInArrow(minhash_batches, schema)


def _find_colliding_leaves(nodes: DataFrame, depth: int) -> DataFrame:
    """Sort each tree and keep leaves that share ``depth`` digits with an adjacent leaf. The rest cannot match."""

    def filter_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = batch["tree"].to_numpy()
            prefixes = batch["label"].to_numpy() >> (DIGIT_BITS * (DIGITS - depth))
            # Always keep the first and last leaf, since they may collide with a leaf in an adjacent batch.
            same_prefix = np.concatenate(
                [
                    [True],
                    (trees[1:] == trees[:-1]) & (prefixes[1:] == prefixes[:-1]),
                    [True],
                ]
            )
            yield batch.filter(
                pa.array((same_prefix[:-1] | same_prefix[1:])[: len(batch)])
            )

    leaves = nodes.select(posexplode("labels").alias("tree", "label"), "node", "size")
    sorted_leaves = leaves.repartitionByRange(
        "tree", "label", "node"
    ).sortWithinPartitions("tree", "label")
    return sorted_leaves.mapInArrow(filter_collisions, sorted_leaves.schema)


def _prefix(depth: int) -> Column:
    return xxhash64("tree", shiftright("label", DIGIT_BITS * (DIGITS - depth)))


def _assign_candidate_groups(leaves: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Assign each ``node`` a group key (``anchor``) that its matches likely share, and a ``part`` within that group.

    The grouping does not affect which links are found, but co-locating matches shuffles less text.
    """
    leaves = leaves.select(
        _prefix(config.shortest_prefix).alias("prefix"), "node", "size"
    )
    buckets = (
        leaves.groupBy("prefix")
        .agg(F.min("node").alias("near"), count("*").alias("n"))
        .where("n > 1")
    )
    neighbours = salted_join_aggregate(leaves, buckets, ["prefix"], "n", ["node"])
    neighbours = materialize(
        neighbours.groupBy("node", "size").agg(F.min("near").alias("near"))
    )
    anchors = neighbours.select(col("node").alias("near"), col("near").alias("anchor"))
    anchors = anchors.join(neighbours.groupBy("near").count(), "near")
    return _split_large_groups(
        materialize(
            salted_join_aggregate(
                neighbours, anchors, ["near"], "count", ["node"]
            ).drop("near", "count")
        ),
        config,
    )


def _split_large_groups(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    required_parts = greatest(
        count("*") / config.block_nodes, F.sum("size") / config.block_shingles
    )
    part_counts = members.groupBy("anchor").agg(
        ceil(required_parts).alias("parts"), count("*").alias("n")
    )
    part = pmod(xxhash64("node"), "parts").alias("part")
    return salted_join_aggregate(
        members, part_counts, ["anchor"], "n", ["node"]
    ).select(*members.columns, "parts", part)


def _find_core_members(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for the members of large groups that are close to their group's pivot.

    Two sets that lack m and m' of a pivot's p shingles, and have e and e' extra ones, have a similarity of at least
    (p - m - m') / (p + e + e'). The bound holds for any pivot; this uses the majority shingles of the first part.
    """

    def compute_pivot(part: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(
            part["text"].combine_chunks(), config.shingle_words
        )
        shingles, doc_frequencies = np.unique(
            shingle_sets.hashes.view(np.int64), return_counts=True
        )
        return part.drop_columns("text")[:1].append_column(
            "pivot", pa.array([shingles[2 * doc_frequencies > len(part)]])
        )

    def filter_near_pivot(part: pa.Table) -> pa.Table:
        pivot = part["pivot"].combine_chunks().flatten().to_numpy()
        part = part.filter(part["node"].is_valid())
        if len(part):
            shingle_sets = ShingleSets.of(
                part["text"].combine_chunks(), config.shingle_words
            )
            overlap = np.add.reduceat(
                np.isin(shingle_sets.hashes.view(np.int64), pivot),
                shingle_sets.offsets[:-1],
                dtype=np.int64,
            )
            distance = (
                len(pivot) - overlap + config.threshold * (shingle_sets.sizes - overlap)
            )
            part = part.filter(
                2 * distance < (1 - config.threshold) * len(pivot) - _EPSILON
            )
        return pa.table(
            {"node": part["node"], "copies": part["copies"], "core": part["anchor"]}
        )

    large_groups = members.where("parts > 1")
    first_parts = (
        large_groups.where("part = 0")
        .select("anchor", "parts", "text")
        .groupBy("anchor")
    )
    pivots = first_parts.applyInArrow(
        compute_pivot, "anchor long, parts long, pivot array<long>"
    )
    pivots = pivots.selectExpr(
        "anchor", "`pivot`", "explode(sequence(0, parts - 1)) AS part"
    )
    parts = union_all(
        [large_groups.select("anchor", "part", "node", "copies", "text"), pivots]
    ).groupBy("anchor", "part")
    return parts.applyInArrow(filter_near_pivot, "node long, copies long, core long")


def _build_core_links(cores: DataFrame) -> DataFrame:
    core_totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return salted_join_aggregate(
        cores, core_totals, ["core"], "rows", ["node"]
    ).selectExpr("node", "root", "rows - copies AS links")


def _verify_candidate_pairs(
    leaves: DataFrame, members: DataFrame, config: LSHForestConfig, depth: int
) -> DataFrame:
    """Verify the pairs whose longest shared prefix has exactly ``depth`` digits."""
    branch = col("node") if depth == DIGITS else _prefix(depth + 1)
    # Collect a block's leaves with the same prefix into one row. The block size bounds the row size.
    buckets = leaves.groupBy(_prefix(depth).alias("prefix"), "block", "core")
    buckets = materialize(
        buckets.agg(
            F.min(branch).alias("least"),
            F.max(branch).alias("greatest"),
            collect_list("node").alias("nodes"),
        )
    )
    other_columns = (
        f"{name} AS other_{name}" for name in ("core", "least", "greatest")
    )
    other_buckets = buckets.selectExpr("prefix", "block AS other", *other_columns)
    # Pair blocks that have leaves with the same prefix, unless those leaves are all in one core or on one branch.
    bucket_pairs = salted_join(buckets, other_buckets, ["prefix"], ["block"]).where(
        "(core = other_core) IS NOT TRUE"
    )
    bucket_pairs = bucket_pairs.where(
        "least(least, other_least) != greatest(greatest, other_greatest)"
    )
    candidate_nodes = array_distinct(flatten(collect_set("nodes"))).alias("nodes")
    tile_nodes = bucket_pairs.groupBy("block", "other").agg(candidate_nodes)
    tile_keys = "least(block, other) AS low", "greatest(block, other) AS high"
    tile_nodes = tile_nodes.selectExpr("explode(nodes) AS node", "block", *tile_keys)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, config, depth)

    schema = ", ".join(f"{name} long" for name in _COMPARISON_SCHEMA.names)
    return (
        tile_nodes.join(members, "node")
        .groupBy("low", "high")
        .applyInArrow(compare_tile, schema)
    )


def _compare_blocks(tile: pa.Table, config: LSHForestConfig, depth: int) -> pa.Table:
    """Compare two blocks, returning (node, root, links) rows and a (per_mille, pairs) similarity histogram."""
    node, block, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    labels = (
        tile["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), config.trees)
    )
    min_xor = np.array(
        [(label ^ labels[right]).min(axis=1) for label in labels[left]], np.uint64
    )
    suffix_bits = DIGIT_BITS * (DIGITS - depth)
    is_new = (min_xor < 1 << suffix_bits) & (
        min_xor >= (1 << suffix_bits) >> DIGIT_BITS
    )
    if low == high:
        is_new = np.triu(is_new, 1)
    if not is_new.any():
        return _COMPARISON_SCHEMA.empty_table()

    similarity = ShingleSets.of(
        tile["text"].combine_chunks(), config.shingle_words
    ).jaccard(left, right)
    rows, columns = np.nonzero(is_new & (similarity >= config.threshold))
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    link_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    root = node.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
    linked_nodes = pa.table({"node": node, "root": root, "links": link_counts}).filter(
        link_counts > 0
    )
    per_mille, pair_counts = np.unique(
        (1000 * similarity[rows, columns]).astype(np.int64), return_counts=True
    )
    return pa.concat_tables(
        [linked_nodes, pa.table({"per_mille": per_mille, "pairs": pair_counts})],
        promote_options="default",
    )


def _assign_clusters(
    signatures: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    roots = find_connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    nodes = materialize(
        nodes.selectExpr(
            "set",
            "doc",
            "copies",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    clusters = nodes.groupBy("root").agg(
        F.min("doc").alias("first"), F.sum("copies").alias("class_size")
    )
    set_clusters = salted_join_aggregate(
        nodes.drop("doc"), clusters, ["root"], "class_size", ["set"]
    )
    return salted_join_aggregate(
        signatures.select("doc", "set"), set_clusters, ["set"], "copies", ["doc"]
    ).selectExpr(
        "doc.*",
        "first.doc_id AS class_id",
        "class_size",
        "n_links",
        "doc = first AS is_first",
    )

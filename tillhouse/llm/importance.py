"""Sample documents that resemble a target corpus, using importance resampling on hashed word n-grams.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Features of both corpora are
hashed into a fixed number of buckets. Each bucket gets the log ratio of its two smoothed frequencies, and a
document's weight is the mean log ratio of its features. Adding Gumbel noise and taking the top scores then samples
without replacement. Log ratios, weights and noise are fixed-point integers scaled by 1000, so results do not
depend on summation order.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Texts are scanned
twice and never shuffled; only the bucket counts and the score histogram are collected to the driver.

Null, empty and wordless texts have no features and weight 0. An empty target gives a uniform target distribution. A
null id is treated as an empty string when generating noise. Ties in score are broken by ``doc_id`` and then by text
hash, and duplicate rows each get a distinct rank.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    conv,
    expr,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
)

from tillhouse.llm.batches import chunks, count_per_segment, get_utf8_buffers
from tillhouse.llm.documents import (
    select_keyed_texts,
    pack_columns,
    split_by_bloom_filter,
    stored_doc_key,
    text_or_empty,
    unpack_columns,
)
from tillhouse.llm.span_crc import span_crc32
from tillhouse.llm.workers import ship_library
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import OrderedGroups, row_number
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import materialize

# Every task receives the full log ratio array; this caps it at 32 MB.
MAX_BUCKETS = 1 << 22

_FIXED_POINT_SCALE = 1000
_CHUNK_BYTES = 1 << 17
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    value if value > 0x7F or chr(value).isalnum() else _SPACE for value in range(256)
).lower()


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of one to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, starting at one, yield the bucket of every n-gram and the n-gram count per text."""
        word_bytes, counts = _normalize_words(texts)
        ends = np.flatnonzero(word_bytes == _SPACE)
        starts = np.append(0, ends + 1)[:-1]
        yield span_crc32(word_bytes, starts, ends) % self.buckets, counts
        for offset in range(1, self.max_words):
            text_ids = np.repeat(np.arange(len(counts)), counts)
            first_words = np.flatnonzero(text_ids[:-offset] == text_ids[offset:])
            yield span_crc32(
                word_bytes, starts[first_words], ends[first_words + offset]
            ) % self.buckets, np.maximum(counts - offset, 0)


@dataclass(frozen=True)
class LogRatios:
    """Per-bucket log ratios of target probability to corpus probability, scaled by 1000."""

    features: Features
    values: np.ndarray


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, features: Features | None = None
) -> LogRatios:
    """Estimate the log ratios of feature frequencies in ``target`` to those in ``docs``, with add-one smoothing."""
    features = features or Features()
    raw_counts, target_counts = (
        _count_feature_buckets(corpus, features) + 1 for corpus in (docs, target)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    return LogRatios(
        features, np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)
    )


def compute_importance_weights(docs: DataFrame, log_ratios: LogRatios) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per row."""
    ship_library(docs.sparkSession)
    columns = ["doc_id", "text_hash", "n_words", "n_features", "weight"]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], _CHUNK_BYTES)
        ):
            counts, total = [], 0
            for buckets, count in log_ratios.features.hashed(rows["text"]):
                prefix_sums = np.append(0, np.cumsum(log_ratios.values.take(buckets)))
                total += np.diff(prefix_sums[np.cumsum(count)], prepend=0)
                counts.append(count)
            weights = total // np.maximum(sum(counts), 1)
            yield pa.record_batch(
                [rows["doc_id"], rows["text_hash"], counts[0], sum(counts), weights],
                columns,
            )

    return (
        select_keyed_texts(docs)
        .select("doc.*", "text")
        .mapInArrow(compute_weights, ", ".join(f"{name} long" for name in columns))
    )


def sample_top_k(
    weights_df: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a ``score`` to every row and a 1-based ``rank`` to the sampled rows.

    The sample is the top ``percent`` by score of the rows with at least ``min_words`` words, rounded down.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must be from 0 to 100 percent")
    scored_df = weights_df.withColumns(
        {
            "score": col("weight") + _gumbel_noise(seed),
            "tie": monotonically_increasing_id(),
        }
    )
    scored_df = materialize(scored_df)
    is_eligible = col("n_words") >= min_words

    # Log ratios come from 64-bit counts, so any corpus has fewer than 120,000 distinct scores to collect.
    histogram = sorted(
        scored_df.where(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    sample_size = percent * sum(count for _, count in histogram) // 100
    rank_offset = 0
    offset_rows = []
    for score, count in histogram:
        if rank_offset < sample_size:
            offset_rows.append((score, rank_offset, count))
        rank_offset += count
    offsets_df = create_small_df(
        weights_df.sparkSession, offset_rows, "level long, ahead long, ties long"
    )
    joined_df = scored_df.join(
        broadcast(offsets_df), is_eligible & expr("score = level"), "left"
    )

    candidates_df = joined_df.where("ahead IS NOT NULL").withColumn(
        "has_id", isnotnull("doc_id")
    )
    max_ties = max((count for *_, count in offset_rows), default=0)
    tie_groups = OrderedGroups.of(
        candidates_df, ["score"], ["has_id", "doc_id", "text_hash", "tie"], max_ties
    )
    output_columns = [*weights_df.columns, "score"]
    rank_expr = f"IF(ahead + number <= {sample_size}, ahead + number, NULL) AS rank"
    ranked_df = tie_groups.with_columns(number=row_number()).rows.selectExpr(
        *output_columns, rank_expr
    )
    return ranked_df.union(
        joined_df.where("ahead IS NULL").selectExpr(*output_columns, "bigint(NULL)")
    )


def filter_sampled_documents(docs: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Return the sampled documents with their ``rank``. One arbitrary row represents all with the same id and text."""
    ranks_df = materialize(
        ranked_df.where("rank IS NOT NULL").select(
            stored_doc_key().alias("doc"), "rank"
        )
    )
    candidates_df = split_by_bloom_filter(pack_columns(docs), ranks_df)[
        0
    ].dropDuplicates(["doc"])
    return unpack_columns(
        salted_join(ranks_df, candidates_df, ["doc"], ["rank"]), rank=col("rank")
    )


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized bytes of all words, each followed by one space, and the word count per text."""
    data, offsets = get_utf8_buffers(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = normalized != _SPACE
    is_word_end = np.append(False, in_word[:-1]) & ~in_word
    return normalized[in_word | is_word_end], count_per_segment(
        is_word_end, offsets + np.arange(len(offsets))
    )


def _count_feature_buckets(corpus: DataFrame, features: Features) -> np.ndarray:
    ship_library(corpus.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(features.buckets, np.int64)
        for texts in (
            batch[0][chunk]
            for batch in batches
            for chunk in chunks(batch[0], _CHUNK_BYTES)
        ):
            for buckets, _ in features.hashed(texts):
                np.add.at(bucket_counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            [nonzero_buckets, bucket_counts[nonzero_buckets]], ["bucket", "n"]
        )

    partial_counts_df = corpus.select(text_or_empty()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and document id, so task retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))

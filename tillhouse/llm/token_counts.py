"""Count each document's tokens without materializing token ids.

Texts are split into pre-tokens (see :mod:`tillhouse.llm.pre_tokens`). Each distinct pre-token in the corpus is
tokenized once, and only its piece count is kept. Joining those counts to each document's pre-token
frequencies and summing gives exactly the same result as tokenizing the whole text.

Word frequencies are heavily skewed, so the join has two parts. A bounded lookup table of common pre-tokens is sent
to every task for a map-side join, and only the remaining pre-tokens are shuffled. The table is built from a sample,
which affects which join handles a pre-token but never the result.

Null and empty texts have no tokens. Every row is counted regardless of its id, and duplicates are preserved. No BOS
or EOS token is added, nothing is truncated, and special-token strings follow the tokenizer library's default handling.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    inline,
    length,
    monotonically_increasing_id,
)

from tillhouse.llm.batches import Runs, chunks
from tillhouse.llm.documents import select_keyed_texts
from tillhouse.llm.pre_tokens import pre_tokenizer_for
from tillhouse.llm.workers import ship_library
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize

# These limits on entry count and entry length keep the common pre-token lookup table under 14 MB.
MAX_COMMON_PRE_TOKENS = 300_000
MAX_COMMON_BYTES = 32

# Fraction of documents sampled to build the lookup table, and an approximate cap on the sample size.
_SAMPLE_FRACTION = 0.1
_SAMPLE_DOCUMENTS = 50_000

_CHUNK_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_bytes`` and ``n_tokens`` for each row.

    ``tokenizer_path`` points to a SentencePiece model or a ``tokenizers`` JSON file. Only the driver needs the file.
    """
    ship_library(docs.sparkSession)
    model = Path(tokenizer_path).read_bytes()
    texts = select_keyed_texts(docs).selectExpr(
        "doc.*", "bigint(octet_length(text)) AS n_bytes", "text"
    )
    common_lookup = _with_piece_counts(
        _find_common_pre_tokens(texts, model, max_common), model
    ).toArrow()
    partial_counts = materialize(
        _join_common_pre_tokens(texts, model, common_lookup).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_frequencies = partial_counts.select("row", inline("rare"))
    piece_counts = _with_piece_counts(
        rare_frequencies.select("pre_token").distinct(), model
    )
    # The vocabulary grows with the corpus, so use a sort-merge join even when it is small enough to broadcast.
    joined = salted_join(
        rare_frequencies, piece_counts.hint("merge"), ["pre_token"], ["row"]
    )
    rare_totals = joined.groupBy("row").agg(expr("sum(times * pieces) AS rare_tokens"))
    total_expr = "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    return partial_counts.join(rare_totals.hint("merge"), "row", "left").selectExpr(
        "doc_id", "text_hash", "n_bytes", total_expr
    )


def _count_pre_tokens(runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, pre-token code and frequency of each distinct (text, pre-token) pair, sorted by text."""
    pairs, frequencies = np.unique(runs.owners << 32 | runs.codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, frequencies


def _find_common_pre_tokens(texts: DataFrame, model: bytes, limit: int) -> DataFrame:
    """Return up to ``limit`` short pre-tokens with the highest document frequency in a sample."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_chunk in (
            batch[0][chunk_slice]
            for batch in batches
            for chunk_slice in chunks(batch[0], _CHUNK_BYTES)
        ):
            runs = pre_tokenizer_for(model).split(text_chunk)
            doc_frequencies = np.bincount(
                _count_pre_tokens(runs)[1], minlength=len(runs.distinct)
            )
            yield pa.record_batch(
                [runs.distinct.cast(pa.binary()), doc_frequencies],
                ["pre_token", "holders"],
            )

    sample = texts.select("text").sample(
        min(_SAMPLE_FRACTION, _SAMPLE_DOCUMENTS / max(texts.count(), 1)), seed=0
    )
    candidates = sample.mapInArrow(
        count_doc_frequencies, "pre_token binary, holders long"
    ).where(length("pre_token") <= MAX_COMMON_BYTES)
    ranked = (
        candidates.groupBy("pre_token")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"))
    )
    return (
        ranked.limit(limit)
        .select("pre_token")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )


def _with_piece_counts(pre_tokens: DataFrame, model: bytes) -> DataFrame:
    def append_piece_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = map(pre_tokenizer_for(model).count_pieces, batch[0].to_pylist())
            yield batch.append_column(
                "pieces", pa.array(counts, pa.int64(), size=len(batch))
            )

    return pre_tokens.mapInArrow(append_piece_counts, "pre_token binary, pieces long")


def _join_common_pre_tokens(
    texts: DataFrame, model: bytes, common_lookup: pa.Table
) -> DataFrame:
    """Replace each text with its ``common_tokens`` count from the lookup and its ``rare`` pre-token frequencies."""
    lookup_keys = common_lookup["pre_token"].cast(pa.large_binary()).combine_chunks()
    lookup_pieces = common_lookup["pieces"].to_numpy()

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunks(batch["text"], _CHUNK_BYTES)
        ):
            runs = pre_tokenizer_for(model).split(chunk["text"])
            bounds = np.arange(len(chunk) + 1)
            text_indices, codes, frequencies = _count_pre_tokens(runs)
            lookup_codes = (
                pc.index_in(lookup_keys, runs.distinct).fill_null(-1).to_numpy()
            )
            piece_counts = np.full(len(runs.distinct), -1)
            piece_counts[lookup_codes[lookup_codes >= 0]] = lookup_pieces[
                lookup_codes >= 0
            ]

            prefix_sums = np.append(
                0, np.cumsum(frequencies * np.maximum(piece_counts, 0)[codes])
            )
            common_totals = np.diff(prefix_sums[np.searchsorted(text_indices, bounds)])
            rare_indices = np.flatnonzero(piece_counts[codes] < 0)
            rare_fields = [
                runs.distinct.take(codes[rare_indices]).cast(pa.binary()),
                frequencies[rare_indices],
            ]
            rare = pa.ListArray.from_arrays(
                np.searchsorted(text_indices[rare_indices], bounds),
                pa.StructArray.from_arrays(rare_fields, ["pre_token", "times"]),
            )
            yield chunk.drop_columns("text").append_column(
                "common_tokens", pa.array(common_totals)
            ).append_column("rare", rare)

    passthrough_schema = "doc_id long, text_hash long, n_bytes long"
    return texts.mapInArrow(
        join_partition,
        f"{passthrough_schema}, common_tokens long, rare array<struct<pre_token: binary, times: long>>",
    )

"""Queries that apply the corpus operators, with production settings, to whole tables in a source directory."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import (
    decontamination,
    importance,
    line_dedup,
    mixing,
    near_duplicates,
    pii,
    quality,
    secrets,
    sharding,
    spans,
    token_counts,
    token_files,
    warc,
)
from tillhouse.llm.pii_mentions import RULE_KINDS
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.storage import Location

NUM_SHARDS = 8
CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_quality_cascade(
    docs: DataFrame, data_dir: str, known: Sequence[str] = ()
) -> list[quality.CascadeStep]:
    """Plan the quality rule order, learning abusive words from the ``labels`` table if ``data_dir`` has one."""
    spark = docs.sparkSession
    has_labels = (Location(spark, data_dir) / "labels.parquet").exists()
    labels = read_table(spark, data_dir, "labels") if has_labels else None
    return quality.plan_cascade(docs, quality.build_rules(docs, labels), known=known)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.compute_sampling_rates(docs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of their 5-word shingles with it."""
    join_result = near_duplicates.jaccard_join(read_table(spark, data_dir, "documents"))
    return join_result.classes.select("doc_id", "class_id", "n_links", "class_size")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of passwords, keys and other random-looking tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    return spans.summarize_findings(
        docs, secrets.find_secrets(docs), list(secrets.RULES)
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size. Identical texts share a shard."""
    plan_df = sharding.plan_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or with a one-word difference."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(docs, line_dedup.find_duplicate_lines(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails the base checks, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    verdicts_df = quality.evaluate_rules(
        docs, plan_quality_cascade(docs, data_dir, measures), measures
    )
    return verdicts_df.selectExpr(
        "doc_id",
        *measures,
        f"{base_failed} AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def stored_derivatives(responses: DataFrame) -> DataFrame:
    """Write a crawl's metadata and text records to WARC files, then read them back and list them."""
    output_dir = new_scratch_path(responses.sparkSession, "derivatives").path
    warc.write_archives(warc.derive_records(responses), output_dir)
    return warc.describe_records(warc.read_archives(responses.sparkSession, output_dir))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read back each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens").path
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        token_files.default_tokenizer_path(),
    )
    return token_files.index_tokens(spark, output_dir).drop("shard")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of email and IP addresses, card and phone numbers, and person names in each document."""
    docs = read_table(spark, data_dir, "documents")
    return spans.summarize_findings(docs, pii.detect_pii(docs), RULE_KINDS)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its word similarity to the benchmark, and rank those in the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked_df = importance.sample_top_k(
        importance.compute_importance_weights(
            docs, importance.fit_log_ratios(docs, target)
        )
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER
    )
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )

"""Learn a list of abusive words from labeled documents, in whichever languages the corpus contains.

A word is a lowercased sequence of letters. It is selected if its document frequency is much higher in toxic
documents than in non-toxic ones, and the difference is significant after correcting for multiple testing. Each
document counts once, regardless of length. Toxic documents in which a word has the same preceding and following
words count as one for that word, so duplicates of a toxic text do not turn its benign words into false positives.

Null labels, and null IDs in either input, are ignored. An ID with conflicting labels is treated as toxic, and
duplicate labels count once. The result is empty unless there are both toxic and non-toxic documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from tillhouse.llm.documents import text_or_empty
from tillhouse.sources.scratch import materialize, temporary_tables

_WORD_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def learn_abuse_words(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 10_000,
    min_lift: float = 10.0,
    significance: float = 0.05,
) -> list[str]:
    """Return the words that indicate abuse, most significant first.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). At most ``max_labels`` IDs are sampled by hash, which
    also bounds the result size. A word must be at least ``min_lift`` times as frequent in toxic documents.
    ``significance`` bounds the family-wise error rate: the probability of returning any word unrelated to the label.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    labeled_docs = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    with temporary_tables():
        labeled_docs = materialize(labeled_docs)
        n_toxic, n_non_toxic = labeled_docs.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not n_toxic or not n_non_toxic:
            return []
        doc_frequencies = materialize(_count_document_frequencies(labeled_docs))
        score = _neg_log_chernoff_bound(n_toxic / (n_toxic + n_non_toxic))
        meets_min_lift = (
            col("toxic") / n_toxic >= min_lift * col("harmless") / n_non_toxic
        )
        selected_words = doc_frequencies.where(
            meets_min_lift
            & (score >= math.log(max(doc_frequencies.count(), 1) / significance))
        )
        return [
            row.word for row in selected_words.orderBy(score.desc(), "word").collect()
        ]


def _count_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return the ``toxic`` and ``harmless`` document frequencies of each ``word`` found in a toxic document."""
    docs = docs.select(
        "doc_id",
        "toxic",
        regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )
    # With a non-outer explode, Spark would tokenize each text a second time to filter out empty arrays.
    occurrences = docs.where("toxic").selectExpr(
        "*", "posexplode_outer(words) AS (place, word)"
    )
    context_hash = expr(
        "min(xxhash64(get(words, place - 1), get(words, place + 1))) AS around"
    )
    occurrences = (
        occurrences.where("word IS NOT NULL")
        .groupBy("doc_id", "word")
        .agg(context_hash)
    )
    toxic_counts = occurrences.groupBy("word").agg(
        count_distinct("around").alias("toxic")
    )
    non_toxic_words = docs.where("NOT toxic").select(
        explode_outer(array_distinct("words")).alias("word")
    )
    return toxic_counts.join(
        non_toxic_words.groupBy("word").agg(count("*").alias("harmless")),
        "word",
        "left",
    ).fillna(0)


def _neg_log_chernoff_bound(toxic_rate: float) -> Column:
    """Return the negative log Chernoff bound on a word's counts, assuming documents are toxic at ``toxic_rate``."""
    total = col("toxic") + col("harmless")
    toxic_term, non_toxic_term = (
        when(col(name) > 0, col(name) * log(col(name) / (rate * total))).otherwise(0)
        for name, rate in (("toxic", toxic_rate), ("harmless", 1 - toxic_rate))
    )
    return toxic_term + non_toxic_term

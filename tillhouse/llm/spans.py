"""Summarize and redact the findings of a scan.

Findings have the columns ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end`` (code points, exclusive) and
``by_rule``, which is true for fixed-pattern matches and false for findings added by a statistical method.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.documents import (
    compute_doc_key,
    pack_columns,
    split_by_bloom_filter,
    stored_doc_key,
    unpack_columns,
)
from tillhouse.sources.scratch import materialize


def summarize_findings(
    docs: DataFrame, findings: DataFrame, rule_kinds: Sequence[str]
) -> DataFrame:
    """Return one summary row per row of ``docs``, so scans can be compared without exposing the matched text.

    The columns are ``doc_id``, ``n_<kind>`` (the match count for each rule), ``base_sha256`` (a digest of the rule
    matches) and ``spans``, which lists all findings as kind:start:end, sorted by start and then ``rule_kinds`` order.
    """
    kind_position = array_position(lit(list(rule_kinds)), col("kind"))
    rank = (
        when(kind_position > 0, kind_position)
        .otherwise(len(rule_kinds) + 1)
        .alias("rank")
    )
    span = struct("start", rank, "kind", "end", "by_rule")
    spans_by_doc = findings.groupBy(stored_doc_key().alias("doc")).agg(
        array_sort(collect_set(span)).alias("found")
    )
    all_spans = coalesce("found", array())
    rule_spans = F.filter(all_spans, lambda span: span["by_rule"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    joined = docs.select(compute_doc_key().alias("doc")).join(
        spans_by_doc, "doc", "left"
    )
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return joined.select(
        "doc.doc_id",
        *map(count_matches, rule_kinds),
        digest,
        format_spans(all_spans).alias("spans"),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return all documents with each finding replaced by ``[KIND]``. Overlapping findings share the first marker."""
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.withColumn("doc", stored_doc_key()).withColumn(
        "resume", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    redactions = array_sort(
        collect_list(when(expr("start >= resume"), struct("start", "resume", "kind")))
    )
    redactions_by_doc = materialize(
        spans.groupBy("doc").agg(redactions.alias("cuts"), F.max("end").alias("last"))
    )
    candidates, clean_docs = split_by_bloom_filter(
        pack_columns(docs), redactions_by_doc
    )
    candidates = candidates.join(redactions_by_doc, "doc", "left").withColumn(
        "characters", split("row.text", "")
    )
    redacted_text = expr(
        """array_join(transform(cuts, cut ->
            array_join(slice(characters, cut.resume + 1, cut.start - cut.resume), '') || '[' || upper(cut.kind) || ']'
        ), '') || array_join(slice(characters, last + 1, size(characters) - last), '')"""
    )
    return unpack_columns(clean_docs).union(
        unpack_columns(candidates, text=coalesce(redacted_text, "row.text"))
    )

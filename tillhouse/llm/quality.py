"""Document quality filtering with a short-circuit cascade of rules.

A document is dropped if any rule rejects it, so rule order affects only the cost: each rule runs only on
the documents that passed all earlier rules. Rules are profiled on a sample and ordered greedily by
rejections of the remaining sample per second of marginal cost. Measures are shared between rules, so one that
is already computed adds no cost. The verdicts never depend on the sample.

The fixed rules detect low-quality text from count statistics. If labelled documents are available, an
additional rule checks for abusive words learned from them.

A null or empty text has no words and is rejected as too short. Rows are evaluated independently, so
duplicate rows get the same verdict, and only the sample is shuffled.
"""

import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod, xxhash64

from tillhouse.llm.abuse_words import learn_abuse_words
from tillhouse.llm.batches import chunks
from tillhouse.llm.documents import compute_doc_key, text_or_empty
from tillhouse.llm.text_measures import MEASURES, Texts
from tillhouse.llm.workers import ship_library

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class QualityRule:
    """A named filter rule. ``rejects`` returns a boolean mask over a batch of texts."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _is_abusive(abuse_counts: np.ndarray, texts: Texts) -> np.ndarray:
    """Require at least two abusive words and at least one per 500 words, since fewer may be quoted or incidental."""
    return (abuse_counts >= 2) & (500 * abuse_counts >= texts["n_words"])


RULES = (
    QualityRule("too_short", lambda t: t["n_words"] < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda t: 100 * t["n_repeat_words"] > MAX_REPEATED_PERCENT * t["n_words"],
    ),
    QualityRule("repeated_lines", lambda t: 2 * t["n_dup_lines"] > t["n_lines"]),
    QualityRule(
        "word_length",
        lambda t: (t["word_chars"] < 2 * t["n_words"])
        | (t["word_chars"] > 15 * t["n_words"]),
    ),
    QualityRule("symbols", lambda t: 10 * t["n_symbols"] > t["n_words"]),
    QualityRule("digits", lambda t: 2 * t["n_digits"] > t["word_chars"]),
    QualityRule("capitals", lambda t: 2 * t["n_capitals"] > t["word_chars"]),
)


def build_rules(docs: DataFrame, labels: DataFrame | None) -> tuple[QualityRule, ...]:
    """Return the fixed rules, plus ``learned_abuse`` if :func:`learn_abuse_words` learns any words from ``labels``."""
    if labels is None or not (words := learn_abuse_words(docs, labels)):
        return RULES
    blocklist = pa.array(words, pa.large_string())
    return (
        *RULES,
        QualityRule(
            "learned_abuse", lambda t: _is_abusive(t.count_listed(blocklist), t)
        ),
    )


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its marginal cost in seconds per document, and its rejection rate on the sample rows that reach it."""

    rule: QualityRule
    seconds: float
    rejection: float


@dataclass(frozen=True)
class RuleCost:
    """Cost in seconds per document of a rule itself (``own``) and of each measure it requires (``measures``)."""

    own: float
    measures: Mapping[str, float]

    def added_to(self, known: Collection[str]) -> float:
        return self.own + sum(
            seconds
            for measure, seconds in self.measures.items()
            if measure not in known
        )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = 2_000,
    known: Collection[str] = (),
) -> list[CascadeStep]:
    """Order the rules by rejections per marginal cost, profiled on about ``sample_rows`` documents.

    ``known`` lists the measures that the caller already computes for every document.
    """
    measures_per_rule = list(map(_required_measures, rules))
    measures = [
        measure
        for measure in MEASURES
        if any(measure in required for required in measures_per_rule)
    ]

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings in (
            batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            texts, results, seconds = Texts(strings), [], []
            for func in (*map(itemgetter, measures), *(rule.rejects for rule in rules)):
                start_time = time.perf_counter()
                results.append(func(texts))
                seconds.append((time.perf_counter() - start_time) / len(strings))
            verdicts = np.transpose(results[len(measures) :]).tolist()
            yield pa.record_batch(
                {"rejected": verdicts, "seconds": [seconds] * len(strings)}
            )

    if not rules:
        return []
    ship_library(docs.sparkSession)
    stride = max(docs.count() // sample_rows, 1)
    # Hash sampling selects either all duplicates of a row or none, so cap the sample size with a limit.
    sample_df = docs.where(pmod(xxhash64(compute_doc_key()), lit(stride)) == 0).select(
        text_or_empty().alias("text")
    )
    sample_df = sample_df.limit(2 * sample_rows).repartition(_SAMPLE_TASKS)
    profile_df = sample_df.mapInArrow(
        profile_rules, "rejected array<boolean>, seconds array<double>"
    )
    timing_indices = range(len(measures) + len(rules))
    total_seconds = array(*(F.sum(col("seconds")[index]) for index in timing_indices))
    outcomes = (
        profile_df.groupBy("rejected")
        .agg(F.count("*").alias("rows"), total_seconds.alias("seconds"))
        .collect()
    )
    sample_size = max(sum(outcome.rows for outcome in outcomes), 1)
    seconds = [
        sum(outcome.seconds[index] for outcome in outcomes) / sample_size
        for index in timing_indices
    ]
    costs = [
        RuleCost(
            rule_seconds,
            {measure: seconds[measures.index(measure)] for measure in required},
        )
        for rule_seconds, required in zip(
            seconds[len(measures) :], measures_per_rule, strict=True
        )
    ]
    return order_rules(
        rules,
        costs,
        {tuple(outcome.rejected): outcome.rows for outcome in outcomes},
        known,
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[RuleCost],
    outcomes: Mapping[tuple[bool, ...], int],
    known: Collection[str] = (),
) -> list[CascadeStep]:
    """Order rules greedily, keeping input order on ties. ``outcomes`` maps per-rule rejection flags to sample counts."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {
            index: sum(count for verdicts, count in outcomes.items() if verdicts[index])
            for index in remaining
        }
        seconds = {index: costs[index].added_to(known) for index in remaining}
        # Add a pseudocount of 0.5 so that rules with no rejections in the sample are ordered by cost.
        best = max(
            remaining,
            key=lambda index: (rejection_counts[index] + 0.5)
            / max(seconds[index], 1e-12),
        )
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                rejection_counts[best] / max(sum(outcomes.values()), 1),
            )
        )
        outcomes = {
            verdicts: count
            for verdicts, count in outcomes.items()
            if not verdicts[best]
        }
        known = {*known, *costs[best].measures}
        remaining.remove(best)
    return steps


def evaluate_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], measures: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``measures`` and ``rejected_by`` (the first rule to reject it, or null)."""
    ship_library(docs.sparkSession)
    return docs.select(
        "doc_id", _build_verdict_column(cascade, measures).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the documents that pass every rule, unchanged."""
    ship_library(docs.sparkSession)
    return docs.where(_build_verdict_column(cascade, ())["rejected_by"].isNull())


def _required_measures(rule: QualityRule) -> list[str]:
    texts = Texts(pa.array(["Any text will do."]))
    rule.rejects(texts)
    return texts.measured


def _build_verdict_column(
    cascade: Sequence[CascadeStep], measures: Sequence[str]
) -> Column:
    rule_names = pa.array([step.rule.name for step in cascade], pa.string())

    def evaluate_chunk(strings: pa.Array) -> pa.StructArray:
        texts = Texts(strings)
        columns = {measure: pa.array(texts[measure]) for measure in measures}
        remaining_indices = np.arange(len(strings))
        rejected_by = np.full(len(strings), -1)
        for step_index, step in enumerate(cascade):
            rejected = step.rule.rejects(texts)
            if rejected.any():
                rejected_by[remaining_indices[rejected]] = step_index
                remaining_indices, texts = remaining_indices[~rejected], texts.only(
                    ~rejected
                )
            if not len(remaining_indices):
                break
        columns["rejected_by"] = rule_names.take(
            pa.array(rejected_by, mask=rejected_by < 0)
        )
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        ", ".join([*(f"{measure} long" for measure in measures), "rejected_by string"])
    )
    def verdict_udf(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [evaluate_chunk(strings[chunk]) for chunk in chunks(strings)]
        )

    return verdict_udf(text_or_empty())

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillhouse.llm import quality, queries
from tillhouse.llm.quality import RULES, RuleCost, QualityRule, CascadeStep
from tillhouse.llm.text_measures import Texts

BASIC_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in RULES]


def counted_by_hand(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aab  \n\n\r\t#é😀 \x1c", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_text_metrics_match_reference(texts):
    metrics = Texts(pa.array(["skipped", *texts], pa.string())[1:])
    assert list(zip(*(metrics[name] for name in BASIC_METRICS), strict=True)) == list(
        map(counted_by_hand, texts)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(80, 1)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(49, 2),
        "repeated_phrases": " ".join([generate_text(20, 3)] * 4),
        "repeated_lines": "\n".join([clean_text, *["menu"] * 4]),
        "word_length": " ".join(word * 6 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", " | "),
        "digits": " ".join(str(1000 + 7 * i) for i in range(80)),
        "capitals": clean_text.upper(),
    }
    failed_rules = dict(
        collect_rows(
            quality.evaluate_rules(
                create_docs_with_ids(spark, texts_by_rule.values()), DEFAULT_ORDER_STEPS
            )
        )
    )
    assert [failed_rules[doc_id] for doc_id in range(len(texts_by_rule))] == list(
        texts_by_rule
    )


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    cheap, redundant, slow, noop = rules = [
        QualityRule(name, None) for name in ("cheap", "twin", "slow", "idle")
    ]
    outcomes = {
        (True, True, False, False): 50,
        (False, False, True, False): 30,
        (False, False, False, False): 20,
    }
    steps = quality.order_rules(
        rules,
        [RuleCost(base_cost, {}) for base_cost in (1.0, 1.1, 10.0, 0.9)],
        outcomes,
    )
    # The redundant rule only rejects rows that the cheap rule already rejects, so it runs last despite being selective.
    assert [(step.rule, step.rejection) for step in steps] == [
        (cheap, 0.5),
        (slow, 0.6),
        (noop, 0.0),
        (redundant, 0.0),
    ]


def test_shared_metric_cost_is_charged_only_to_first_rule_using_it():
    first, independent, sharing = rules = [
        QualityRule(name, None) for name in ("first", "other", "sharing")
    ]
    costs = [RuleCost(0.5, {"dear": 10}), RuleCost(5, {}), RuleCost(0.5, {"dear": 10})]
    outcomes = {
        (True, False, False): 70,
        (False, True, False): 20,
        (False, False, True): 10,
    }
    steps = quality.order_rules(rules, costs, outcomes)
    assert [(step.rule, step.seconds) for step in steps] == [
        (first, 10.5),
        (sharing, 0.5),
        (independent, 5),
    ]
    assert quality.order_rules(rules, costs, outcomes, known=["dear"])[0].seconds == 0.5


def test_cascade_short_circuits_on_rejected_documents(spark):
    def assert_no_short_texts(texts: Texts) -> np.ndarray:
        assert (texts["n_words"] >= 50).all()
        return np.zeros(len(texts.strings), bool)

    cascade = [
        DEFAULT_ORDER_STEPS[0],
        CascadeStep(QualityRule("later", assert_no_short_texts), 0, 0),
    ]
    assert (
        quality.filter_by_quality(
            create_docs_with_ids(spark, ["short", generate_text(60, 1), None] * 3),
            cascade,
        ).count()
        == 3
    )


def test_filtering_edge_case_rows_is_independent_of_rule_order(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = quality.filter_by_quality(docs_df, quality.plan_cascade(docs_df))
    assert_columns_preserved(filtered_df)
    assert collect_multiset(filtered_df.select("doc_id")) == {
        (903,): 3,
        (None,): 1,
        (2**63 - 1,): 1,
    }
    assert collect_multiset(filtered_df) == collect_multiset(
        quality.filter_by_quality(docs_df, DEFAULT_ORDER_STEPS[::-1])
    )


def test_empty_table_uses_default_rule_order_and_returns_no_rows(spark):
    docs_df = documents(spark, [])
    cascade = quality.plan_cascade(docs_df)
    assert [step.rule for step in cascade] == list(RULES)
    assert quality.filter_by_quality(docs_df, cascade).count() == 0


def test_corpus_verdicts_match_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts = {
        row[0]: row[1:]
        for row in collect_rows(queries.quality_verdicts(spark, str(data_dir)))
    }
    assert {doc_id: row[:5] for doc_id, row in verdicts.items()} == {
        doc_id: counted_by_hand(text)
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    for doc_id, is_good, is_toxic in collect_rows(
        pq.read_table(data_dir / "labels.parquet")
    ):
        n_words, *_, n_repeat_words, base_failed, is_kept = verdicts[doc_id]
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert is_kept == (is_good and not base_failed) or (is_toxic and not is_kept)

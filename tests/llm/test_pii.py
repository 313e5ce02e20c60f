"""Every name, address and number in here is made up for the tests."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.llm.letters import DEVELOPMENT, HELD_OUT, marked
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import pii, queries, spans
from tillhouse.llm.crf import Field, Graph
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.pii_mentions import RULE_KINDS, find_rule_matches


def reference_rule_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                (2 * d - 9 * (d > 4)) if position % 2 else d
                for position, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    matches = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(matches, key=lambda span: span[1])


def extract_entities(text: str, tagger: Field | None = None) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in pii.tag_texts(
            [text], tagger or pii.default_tagger()
        )[0]
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.. -+(_a😀",
                "b.c",
                "0000",
                "00",
                "25",
                "256",
                "1.2.",
                "4242 4242 ",
                "Dr A",
            ]
        ),
        max_size=25,
    )
)
def test_rule_matches_equal_reference_and_are_preserved_by_tagger(fragments):
    text = "".join(fragments)
    assert sorted(
        find_rule_matches(text), key=lambda span: span[1]
    ) == reference_rule_matches(text)
    assert [
        span[:3] for span in pii.tag_texts([text], pii.default_tagger())[0] if span[3]
    ] == reference_rule_matches(text)


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([(0, 1), (1, 2), (1, 3)], 1e-4), ([(0, 1), (1, 2), (2, 3), (0, 3)], 0.02)],
)
def test_marginals_are_exact_on_tree_and_approximate_on_cycle(edges, tolerance):
    rng = np.random.default_rng(1)
    crf = Field(rng.normal(size=(4, 3)), rng.normal(size=(1, 3, 3)))
    exact = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        score = crf.unary[range(4), labels].sum() + sum(
            crf.pairwise[0, labels[a], labels[b]] for a, b in edges
        )
        exact[range(4), labels] += np.exp(score)
    marginals, _ = crf.marginals(
        Graph(np.eye(4), np.array([(*edge, 0) for edge in edges]))
    )
    assert marginals == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_label_propagates_from_unambiguous_mention_to_distant_repeats():
    filler = f" {generate_text(300, 1)}. "
    assert extract_entities(f"Okafor is near.{filler}Okafor is far.") == []
    assert extract_entities(
        f"Okafor is near.{filler}Frau Ada Okafor spoke.{filler}" + "Okafor left. " * 40
    ) == [
        ("person", "Okafor"),
        ("person", "Ada Okafor"),
        *[("person", "Okafor")] * 40,
    ]
    assert extract_entities(f"It is 2079460123.{filler}") == []
    assert extract_entities(f"It is 2079460123.{filler}Ring +44 20 7946 0123") == [
        ("phone", "2079460123"),
        ("phone", "+44 20 7946 0123"),
    ]
    assert extract_entities(
        f"Paid by 4242 4242 4242 4242.{filler}It ends in 4242, as of 2021."
    )[1:] == [("card", "4242")]
    assert extract_entities(f"ada.okafor@example.org{filler}ada.okafor posted")[1:] == [
        ("email", "ada.okafor")
    ]


def test_adjacent_numbers_are_split_into_separate_entities():
    text = "It was +1 (202) 555-0123 4242424242424242 4242424242424241 there"
    assert reference_rule_matches(text) == []
    assert extract_entities(text) == [
        ("phone", "+1 (202) 555-0123"),
        ("card", "4242424242424242"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Dear Customer, Customer care",
        "Invoice 2079460123 of 2024-05-06",
        "4242424242424241 twice 4242424242424241",
        "In 1999",
    ],
)
def test_text_without_pii_has_no_entities(text):
    assert extract_entities(text) == []


def test_trained_tagger_is_accurate_on_held_out_examples_and_pairwise_weights_reduce_errors(
    spark,
):
    texts, gold_spans = zip(*generate_synthetic_examples(600, seed=1), strict=True)

    def count_errors(tagger: Field) -> int:
        predictions = pii.tag_texts(texts, tagger)
        return sum(
            len({span[:3] for span in predicted} ^ set(gold))
            for predicted, gold in zip(predictions, gold_spans, strict=True)
        )

    rows = [
        (
            text,
            [dict(zip(("kind", "start", "end"), span, strict=True)) for span in gold],
        )
        for text, gold in generate_synthetic_examples(500, 2)
    ]
    invalid_spans = [
        None,
        {"kind": "city", "start": 0, "end": 4},
        {"kind": "person", "end": 4},
    ]
    invalid_rows = [(None, None), *((f"Oslo {i}", invalid_spans) for i in range(9))]
    training_df = documents(
        spark,
        [*rows, *invalid_rows],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    tagger = pii.train_tagger(training_df, max_rows=400)
    assert count_errors(tagger) < 0.03 * sum(map(len, gold_spans))
    assert count_errors(replace(tagger, pairwise=0 * tagger.pairwise)) > count_errors(
        tagger
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "Patient Maria Gonzalez was admitted. Gonzalez said so.",
            ["Maria Gonzalez", "Gonzalez"],
        ),
        ("Contact Jane Doe for details", ["Jane Doe"]),
        ("Dear Hiring Manager, Hiring is hard for a Manager.", []),
    ],
)
def test_detects_names_without_titles_and_ignores_generic_greetings(text, names):
    assert extract_entities(text) == [("person", name) for name in names]


@pytest.mark.parametrize(
    "letters", [DEVELOPMENT, HELD_OUT], ids=["development", "held out"]
)
def test_detects_names_in_hand_written_text_and_skip_edges_improve_recall(letters):
    texts, gold_spans = zip(*map(marked, letters), strict=True)

    def compute_precision_recall(tagger: pii.Tagger) -> tuple[float, float]:
        predictions = [
            {span[1:3] for span in doc_spans}
            for doc_spans in pii.tag_texts(texts, tagger)
        ]
        true_positives = sum(
            len(predicted & gold)
            for predicted, gold in zip(predictions, gold_spans, strict=True)
        )
        return true_positives / sum(map(len, predictions)), true_positives / sum(
            map(len, gold_spans)
        )

    precision, recall = compute_precision_recall(pii.default_tagger())
    assert precision >= 0.7 and recall >= 0.6
    assert recall > compute_precision_recall(pii.default_tagger(ties=()))[1]


def test_edge_case_rows_are_summarized_and_redacted(spark):
    pii_rows = [(None, "😀 Dr Okafor: a@b.org")] * 2 + [
        (903, "10.0.0.1 or " * 5_000),
        (5, "7" * 200_000 + "a" * 200_000 + "@"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + pii_rows)
    )
    findings_df = pii.detect_pii(docs_df)
    summary_df = spans.summarize_findings(docs_df, findings_df, RULE_KINDS)
    assert collect_multiset(summary_df.select("n_email", "n_ip")) == {
        (0, 0): len(make_edge_case_rows()) + 1,
        (1, 0): 2,
        (0, 5_000): 1,
    }
    assert collect_multiset(summary_df.where("n_email > 0").select("spans")) == {
        ("person:5:11,email:13:20",): 2
    }
    redacted_df = spans.redact(docs_df, findings_df)
    assert (
        collect_multiset(redacted_df.select("text"))[("😀 Dr [PERSON]: [EMAIL]",)] == 2
    )
    assert_columns_preserved(redacted_df)


def test_corpus_matches_reference_and_clean_documents_have_no_findings(
    spark, data_root
):
    texts = read_texts_by_id(data_root / "sf0.01")
    for doc_id, *counts, digest, serialized_spans in collect_rows(
        queries.personal_data_spans(spark, str(data_root / "sf0.01"))
    ):
        expected = reference_rule_matches(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in RULE_KINDS
        ]
        assert (
            digest
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in expected).encode()
            ).hexdigest()
        )
        assert bool(serialized_spans) == bool(expected)

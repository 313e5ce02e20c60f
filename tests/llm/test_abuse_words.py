import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    replace_word,
)
from tests.support import collect_rows
from tillhouse.llm import quality, queries
from tillhouse.llm.abuse_words import learn_abuse_words
from tillhouse.llm.quality import RULES, CascadeStep
from tillhouse.llm.text_measures import Texts

# Synthetic placeholders for abusive words.
ABUSIVE_WORDS = ["grölk", "zwuff", "ñaxx" * 15]
LABELS_SCHEMA = "doc_id long, toxic int"


def harmless(seed: int) -> str:
    vocabulary = generate_text(300, 0).split()
    return " ".join(random.Random(seed).choices(vocabulary, k=80))


def toxic(seed: int) -> str:
    first, second = random.Random(seed).sample(ABUSIVE_WORDS, 2)
    return replace_word(
        replace_word(harmless(seed), 9, first.upper()), 50, f"{second},"
    )


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return 30 toxic and 200 non-toxic document rows, along with their labels."""
    rows = [
        (doc_id, (toxic if doc_id < 30 else harmless)(doc_id)) for doc_id in range(230)
    ]
    return rows, [(doc_id, int(doc_id < 30)) for doc_id, _ in rows]


def test_learns_only_abusive_words_despite_near_duplicates(spark):
    rows, labels = make_labelled_corpus()
    base_text = f"{toxic(1)} {generate_text(20, 7)}"
    near_duplicates = [
        (1_000 + i, replace_word(base_text, 20 + i % 25, generate_text(1, i)))
        for i in range(80)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    docs = documents(spark, rows + near_duplicates)
    labels = documents(spark, labels, LABELS_SCHEMA)
    learned_words = learn_abuse_words(docs, labels)
    assert sorted(learned_words) == sorted(ABUSIVE_WORDS)
    assert learn_abuse_words(docs, labels, max_labels=3) == []


def test_edge_case_rows_and_labels_do_not_affect_learned_words(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, None),
        (903, 0),
        (903, 1),
        (5, 1),
        (2**63 - 1, 0),
        (777, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    learned_words = learn_abuse_words(
        docs,
        with_conflicting_columns(
            documents(spark, labels + edge_case_labels, LABELS_SCHEMA)
        ),
    )
    assert sorted(learned_words) == sorted(ABUSIVE_WORDS)


def test_falls_back_to_static_rules_without_both_label_classes(spark):
    rows, labels = make_labelled_corpus()
    for doc_rows, label_rows in (
        (rows, labels[:30]),
        (rows, labels[30:]),
        (rows, []),
        ([], labels),
    ):
        assert (
            quality.build_rules(
                documents(spark, doc_rows), documents(spark, label_rows, LABELS_SCHEMA)
            )
            == RULES
        )
    assert quality.build_rules(documents(spark, rows), None) == RULES


def test_learned_rule_requires_two_matches_and_more_for_long_texts(spark):
    rows, labels = make_labelled_corpus()
    rules = quality.build_rules(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA)
    )
    unseen_texts = [
        toxic(500),
        harmless(501),
        f"{harmless(502)} zwuff",
        f"{toxic(503)} {generate_text(2_000, 503)}",
    ]
    result = quality.evaluate_rules(
        create_docs_with_ids(spark, unseen_texts),
        [CascadeStep(rule, 0, 0) for rule in rules],
    )
    assert dict(collect_rows(result)) == {0: "learned_abuse", 1: None, 2: None, 3: None}


def test_count_listed_matches_whole_words_case_insensitively():
    texts = Texts(
        pa.array(["skipped", "Grölk, GRÖLK! grölks", None, "", "zwuff", "zwuff-grölk"])[
            1:
        ]
    )
    assert texts.count_listed(pa.array(ABUSIVE_WORDS, pa.large_string())).tolist() == [
        2,
        0,
        0,
        1,
        2,
    ]


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs, labels = (
        queries.read_table(spark, str(data_dir), name)
        for name in ("documents", "labels")
    )
    rule = quality.build_rules(docs, labels.where(col("doc_id") % 2 == 0))[-1]
    rejected_ids = {
        doc_id
        for doc_id, failed_rule in collect_rows(
            quality.evaluate_rules(docs, [CascadeStep(rule, 0, 0)])
        )
        if failed_rule
    }
    held_out = [
        row
        for row in collect_rows(pq.read_table(data_dir / "labels.parquet"))
        if row[0] % 2
    ]
    toxic_ids, clean_ids = (
        {doc_id for doc_id, _, is_toxic in held_out if is_toxic == label}
        for label in (1, 0)
    )
    assert len(toxic_ids & rejected_ids) >= 0.8 * len(toxic_ids)
    assert len(clean_ids & rejected_ids) <= 0.001 * len(clean_ids)

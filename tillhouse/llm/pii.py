"""PII detection with a skip-chain conditional random field (CRF).

Fixed rules detect e-mail addresses, IP addresses, card numbers and international phone numbers, and their
matches are always reported. The CRF labels what the rules cannot: names, user names, and numbers in other formats.
Adjacent tokens are connected by chain edges. Repeated or similar tokens anywhere in a document are connected by
skip edges and share their evidence, so "Okafor" is detected on page nine because of "Dr Okafor" on page one.
Each token has skip edges only to the first and previous similar tokens, so graph size is linear in text length.

Documents are tagged within their partitions, without a shuffle. Null and empty texts produce no findings, and
duplicate rows produce duplicate findings.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, xxhash64

from tillhouse.llm.batches import chunks
from tillhouse.llm.crf import Field, Graph, Indicators
from tillhouse.llm.documents import DOC_KEY_TYPE, select_keyed_texts, text_or_empty
from tillhouse.llm.pii_examples import Example, generate_synthetic_examples
from tillhouse.llm.pii_mentions import (
    RULE_KINDS,
    SKIP_EDGE_KINDS,
    Mention,
    find_mentions,
)
from tillhouse.llm.workers import ship_library

LABELS = ("none", *RULE_KINDS, "person")
EDGE_KINDS = ("chain", *SKIP_EDGE_KINDS)

# Rarer features are treated as unknown during training to avoid overfitting.
_MIN_DOCUMENT_FREQUENCY = 4
_CHUNK_BYTES = 1 << 18
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


class FeatureIndex(dict):
    """Maps each feature to its weight row. Unknown values of ``name=value`` fall back to the row of ``name=``."""

    def __missing__(self, feature: str) -> int:
        return self.get(feature[: feature.find("=") + 1], -1)


@dataclass(frozen=True)
class Tagger(Field):
    """A trained CRF with its feature index and the kinds of skip edge it uses (``ties``)."""

    features: FeatureIndex
    ties: Sequence[str]


@cache
def default_tagger(
    examples: int = 1_500, ties: Sequence[str] = SKIP_EDGE_KINDS
) -> Tagger:
    """Return a tagger trained on synthetic examples."""
    return _fit(generate_synthetic_examples(examples, with_prose=True), ties)


def train_tagger(labelled_df: DataFrame, max_rows: int = 2_000) -> Tagger:
    """Train on at most ``max_rows`` rows, sampled by hash, with ``text`` and ``spans`` (kind, start, end) columns.

    Spans that are incomplete, or whose kind is not one of ``LABELS``, are ignored.
    """
    rows = (
        labelled_df.select(text_or_empty().alias("text"), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_rows)
        .collect()
    )
    spans = (
        [(s.kind, s.start, s.end) for s in row.spans or () if s and s.kind in LABELS]
        for row in rows
    )
    return _fit(
        (row.text, [s for s in row_spans if None not in s])
        for row, row_spans in zip(rows, spans, strict=True)
    )


def detect_pii(
    docs: DataFrame, tagger: Tagger | None = None, min_probability: float = 0.7
) -> DataFrame:
    """Return PII findings in the :mod:`tillhouse.llm.spans` format. Each kind is a rule kind or ``person``."""
    ship_library(docs.sparkSession)
    tagger = tagger or default_tagger()

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], _CHUNK_BYTES)
        ):
            spans_by_text = tag_texts(rows["text"].to_pylist(), tagger, min_probability)
            yield pa.record_batch(
                {
                    "doc": rows["doc"],
                    "spans": pa.array(spans_by_text, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
    return (
        select_keyed_texts(docs)
        .mapInArrow(tag_batches, schema)
        .select("doc.*", inline("spans"))
    )


def tag_texts(
    texts: Sequence[str], tagger: Tagger, min_probability: float = 0.7
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's spans as (kind, start, end, by_rule). Adjacent name tokens are merged into one span."""
    documents = [find_mentions(text) for text in texts]
    marginals, _ = tagger.marginals(
        _build_graph(*_build_nodes_and_edges(documents, tagger.ties), tagger.features)
    )
    labels = iter(
        np.where(
            1 - marginals[:, 0] >= min_probability,
            1 + marginals[:, 1:].argmax(axis=1),
            0,
        ).tolist()
    )
    spans_by_text = [[] for _ in texts]
    for mentions, spans in zip(documents, spans_by_text, strict=True):
        for mention, label in zip(mentions, labels, strict=False):
            if mention.rule or label:
                kind = mention.rule or LABELS[label]
                start = mention.start
                if (
                    kind == "person"
                    and spans
                    and spans[-1][0] == "person"
                    and spans[-1][2] + 1 == start
                ):
                    start = spans.pop()[1]
                spans.append((kind, start, mention.end, mention.rule is not None))
    return spans_by_text


def _fit(examples: Iterable[Example], ties: Sequence[str] = SKIP_EDGE_KINDS) -> Tagger:
    documents, labels = [], []
    for text, spans in examples:
        documents.append(find_mentions(text))
        for mention in documents[-1]:
            overlapping_kinds = (
                kind
                for kind, start, end in spans
                if start < mention.end and mention.start < end
            )
            labels.append(LABELS.index(mention.rule or next(overlapping_kinds, "none")))
    doc_frequencies = Counter(
        chain.from_iterable(
            set(chain(*_build_nodes_and_edges([mentions], ties)[0]))
            for mentions in documents
        )
    )
    vocabulary = {
        name if n >= _MIN_DOCUMENT_FREQUENCY else name[: name.find("=") + 1]
        for name, n in doc_frequencies.items()
    }
    feature_index = FeatureIndex(
        (feature, row) for row, feature in enumerate(sorted(vocabulary))
    )
    graph = _build_graph(*_build_nodes_and_edges(documents, ties), feature_index)
    crf = Field.fit(graph, np.array(labels, int), len(LABELS), len(EDGE_KINDS))
    return Tagger(crf.unary, crf.pairwise, feature_index, ties)


def _build_nodes_and_edges(
    documents: Sequence[Sequence[Mention]], ties: Sequence[str]
) -> tuple[list[tuple], dict]:
    """Return each node's features and a mapping from node pairs to edge kinds. Edges never cross documents."""
    features, edges = [], {}
    for mentions in documents:
        offset, nodes_by_key, previous_end = len(features), defaultdict(list), None
        for node, mention in enumerate(mentions, offset):
            features.append(mention.features + mention.evidence)
            if previous_end == mention.start - 1:
                edges[node - 1, node] = EDGE_KINDS.index("chain")
            for key in mention.keys:
                nodes_by_key[key].append(node)
            previous_end = mention.end
        skip_groups = [
            (edge_kind, members)
            for (edge_kind, _), members in nodes_by_key.items()
            if len(members) > 1 and edge_kind in ties
        ]
        # If several skip edge kinds apply to a pair of tokens, the closest match is written last and takes precedence.
        for edge_kind, members in sorted(
            skip_groups, key=lambda group: -SKIP_EDGE_KINDS.index(group[0])
        ):
            for evidence in sorted(
                {
                    feature
                    for node in members
                    for feature in mentions[node - offset].evidence
                }
            ):
                for node in members:
                    features[node] += (f"{edge_kind}:{evidence}",)
            pairs = [*pairwise(members), *((members[0], node) for node in members[2:])]
            edges |= dict.fromkeys(pairs, EDGE_KINDS.index(edge_kind))
    return features, edges


def _build_graph(
    features: Sequence[Sequence[str]],
    edges: Mapping[tuple[int, int], int],
    feature_index: FeatureIndex,
) -> Graph:
    columns = np.fromiter(
        map(feature_index.__getitem__, chain.from_iterable(features)), int
    )
    rows = np.repeat(np.arange(len(features)), np.fromiter(map(len, features), int))
    matrix = Indicators(
        rows[columns >= 0], columns[columns >= 0], (len(features), len(feature_index))
    )
    return Graph(
        matrix,
        np.array(
            [(*endpoints, kind) for endpoints, kind in edges.items()], int
        ).reshape(-1, 3),
    )

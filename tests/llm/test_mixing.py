import math
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import mixing

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    sources = ["web"] * 6_000 + ["books"] * 1_500 + [None] * 500
    return documents(
        spark,
        [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def reference_poisson_quantile(probability: float, mean: float) -> int:
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(3_000)
    ]
    return int(np.searchsorted(np.cumsum(pmf), probability))


def hashed(*values: int | str | None) -> int:
    """Return Spark's ``xxhash64(0, *values)`` as an unsigned integer, where 0 is the sampling seed.

    Each non-null value is hashed using the previous digest as its seed.
    """
    digest = xxh64_intdigest(bytes(4), 42)
    for value in (value for value in values if value is not None):
        digest = xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack("<q", value),
            digest,
        )
    return digest


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_mix_matches_python_reference(spark):
    rows = [
        (*row, ("web", "web", "books", None)[i % 4])
        for i, row in enumerate(make_edge_case_rows()[:-1])
    ]
    rows += [
        (doc_id, generate_text(doc_id % 9, doc_id), "web" if doc_id % 5 else "wiki")
        for doc_id in range(200)
    ]
    sizes, expected = Counter(), []
    for _, text, source in rows:
        sizes[source] += len((text or "").encode()) + 1
    for doc_id, text, source in rows:
        rate = (
            math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
            * sizes.total()
            / sizes[source]
        )
        text_hash = to_signed_int64(xxh64_intdigest((text or "").encode(), 42))
        count = reference_poisson_quantile(
            ((hashed(doc_id, text_hash) >> 12) + 0.5) / 2**52, rate
        )
        expected += [
            (
                doc_id,
                text,
                source,
                copy,
                to_signed_int64(hashed(doc_id, text_hash, copy)),
            )
            for copy in range(count)
        ]
    docs = documents(spark, rows, SCHEMA)
    assert collect_rows(
        mixing.mix(docs, mixing.compute_sampling_rates(docs))
    ) == sorted(expected, key=lambda row: row[-1])


def test_upsamples_tiny_source_a_million_times(spark):
    docs = documents(spark, [(1, "", "tiny"), (2, "x" * 999_998, "large")], SCHEMA)
    mixed_df = mixing.mix(docs, mixing.compute_sampling_rates(docs, {"tiny": 1}))
    row_count, distinct_count = mixed_df.selectExpr(
        "count(*)", "count(DISTINCT copy)"
    ).first()
    assert row_count == distinct_count == pytest.approx(1_000_000, abs=5_000)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for mean in (0.01, 1.0, 7.5, 2_000.0)
    ]
    cases_df = documents(spark, [*cases, (0.9, 0.0)], "p double, mean double")
    quantiles = collect_rows(
        cases_df.withColumn("count", mixing.poisson_quantile(col("p"), col("mean")))
    )
    assert all(
        count == (reference_poisson_quantile(p, mean) if mean else 0)
        for p, mean, count in quantiles
    )


def test_sources_match_target_weights_with_poisson_counts(docs):
    rates = mixing.compute_sampling_rates(
        docs, {"web": 3, "books": 6, None: 1, "absent": 5}, epochs=2
    )
    assert dict(collect_rows(rates.select("source", "rate"))) == pytest.approx(
        {"web": 0.8, "books": 6.4, None: 3.2}
    )
    rows = mixing.mix(docs, rates).toArrow().to_pylist()
    assert Counter(row["source"] for row in rows) == pytest.approx(
        {"web": 4_800, "books": 9_600, None: 1_600}, rel=0.07
    )
    counts = np.bincount([row["doc_id"] for row in rows], minlength=8_000)
    assert counts[6_000:7_500].var() == pytest.approx(6.4, rel=0.15)
    assert all(row["copy"] < counts[row["doc_id"]] for row in rows)


def test_global_shuffle_order_depends_only_on_seed(docs, monkeypatch):
    rates = mixing.compute_sampling_rates(docs)
    mixed_rows = collect_rows(mixing.mix(docs, rates))
    assert [row[-1] for row in mixed_rows] == sorted(row[-1] for row in mixed_rows)
    assert (
        abs(np.corrcoef([row[0] for row in mixed_rows], range(len(mixed_rows)))[0, 1])
        < 0.05
    )
    assert collect_rows(mixing.mix(docs, rates, seed=1)) != mixed_rows
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert collect_rows(mixing.mix(docs.repartition(7), rates)) == mixed_rows


def test_excludes_sources_without_weight(docs):
    assert set(
        collect_multiset(
            mixing.mix(docs, mixing.compute_sampling_rates(docs, {"books": 1})).select(
                "source"
            )
        )
    ) == {("books",)}
    with pytest.raises(ValueError, match="None of the sources"):
        mixing.compute_sampling_rates(docs, {"absent": 1})


def test_samples_all_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA)
    )
    rates = mixing.compute_sampling_rates(docs, epochs=20)
    mixed_df = mixing.mix(docs, rates)
    assert set(collect_multiset(mixed_df.select("doc_id", "text"))) == set(
        make_edge_case_rows()
    )
    assert_columns_preserved(mixed_df, replaced=["copy"])
    assert_columns_preserved(mixing.mix(docs, rates, numbered=False))

"""Every credential in here is made up for the tests."""

import hashlib
import random
import re
import sysconfig
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql.functions import lit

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
from tillhouse.llm import queries, secrets, spans
from tillhouse.llm.randomness import ENCODINGS, with_p_values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
WORDS = "get set user name value index file path read write open close item list count buffer stream config".split()


def by_hand(text: str | None) -> tuple:
    text = text or ""
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)
    )
    return (
        *(sum(match[1] == rule_index for match in matches) for rule_index in range(3)),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def generate_random_token(encoding: str, length: int, seed: int) -> str:
    return "".join(
        random.Random(f"{encoding} {seed}").choices(ENCODINGS[encoding], k=length)
    )


def test_rule_matches_equal_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "AKIA",
        "Q7" * 8,
        "0a" * 6,
        "abc",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)
    ] + ["token:token: abcdefgh"]
    docs_df = create_docs_with_ids(spark, texts)
    summary = sorted(
        collect_rows(
            spans.summarize_findings(
                docs_df, secrets.find_secrets(docs_df), list(secrets.RULES)
            )
        )
    )
    assert [row[1:5] for row in summary] == list(map(by_hand, texts))
    assert all(sum(row[column] for row in summary) > 10 for column in (1, 2, 3))


def test_p_values_are_near_uniform_for_random_tokens_and_low_for_patterned_tokens(
    spark,
):
    patterned_tokens = {
        "a7" * 3 + "aaaaaaaaaaaa7777aaa": "p_symbols",
        "a1b2c3d4e5f6g7h8i9j0k1l2m3": "p_runs",
    }
    patterned_tokens |= {
        "0011223344556677889aabbccddeeff": "p_serial",
        "qwhzkxjvbnmdfgplrtycsaeiouQ": "p_classes",
    }
    random_tokens = [
        generate_random_token(encoding, 32, seed)
        for encoding in ENCODINGS
        for seed in range(150)
    ]
    p_values_df = with_p_values(
        documents(
            spark,
            [(token,) for token in [*random_tokens, *patterned_tokens, "a+b_c"]],
            "token string",
        )
    )
    rows_by_token = {row["token"]: row for row in p_values_df.toArrow().to_pylist()}
    p_values = np.array([rows_by_token[token]["p"] for token in random_tokens])
    assert (p_values < 0.01).mean() < 0.03
    assert 0.4 < np.median(p_values) < 0.6
    assert all(
        rows_by_token[token][column] < 0.001
        for token, column in patterned_tokens.items()
    )
    assert "a+b_c" not in rows_by_token


def test_reports_random_tokens_but_not_identifiers_or_paths(spark):
    rng = random.Random(2)
    keys = [
        generate_random_token(encoding, length, length)
        for encoding in list(ENCODINGS)[1:]
        for length in range(24, 64)
    ]
    non_secrets = [
        separator.join(map(convert_case, rng.sample(WORDS, 6)))
        for separator, convert_case in (("", str.title), ("_", str), ("/", str))
        for _ in range(99)
    ]
    docs_df = create_docs_with_ids(
        spark, [f"é {token}, {generate_text(5, 1)}" for token in keys + non_secrets]
    )
    reported = {
        doc_id: (start, end)
        for doc_id, start, end in collect_rows(
            secrets.find_secrets(docs_df).select("doc_id", "start", "end")
        )
    }
    assert sum(
        reported.get(doc_id) == (2, 2 + len(key)) for doc_id, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in reported) <= 0.05 * len(reported)


def test_rejections_match_benjamini_hochberg_per_stratum(spark):
    rng, rows, expected = random.Random(4), [], set()
    for scale, n_signals in ((4, 0), (5, 5), (6, 150)):
        # Place the p-values on bin edges so that binning is lossless.
        bin_indices = [
            rng.randrange(30, 90) if n < n_signals else int(rng.expovariate(0.087))
            for n in range(200)
        ]
        p_values = sorted(2 ** (-(bin_index + 1e-6) / 8) for bin_index in bin_indices)
        threshold = max(
            (p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / 200),
            default=0,
        )
        rows += [("hex", scale, p) for p in p_values]
        expected |= {(scale, p) for p in p_values if p <= threshold}
    p_values_df = documents(spark, rows, "encoding string, scale long, p double")
    rejected_df = secrets._with_rejections(p_values_df, "p", lit(0.05), "out").where(
        "out"
    )
    assert set(collect_multiset(rejected_df.select("scale", "p"))) == expected
    assert expected


def test_detects_keys_in_paths_and_after_prefixes(spark):
    encoding_by_prefix = {
        "https://example.org/api/hook_v2/": "base64url",
        "made_up_live_": "base62",
        "x-sig_": "base64",
    }
    cases = [
        (prefix, generate_random_token(encoding, 40, seed))
        for prefix, encoding in encoding_by_prefix.items()
        for seed in range(20)
    ]
    docs_df = create_docs_with_ids(
        spark, [f"{prefix}{key} ok" for prefix, key in cases]
    )
    findings = collect_rows(
        secrets.find_secrets(docs_df).select("doc_id", "start", "end")
    )
    fully_matched_ids = {
        doc_id
        for doc_id, start, end in findings
        if start <= len(cases[doc_id][0]) and end == len("".join(cases[doc_id]))
    }
    assert len(fully_matched_ids) >= 0.95 * len(cases)


def test_detects_rare_keys_among_identifiers_with_low_false_discovery_rate_at_every_length(
    spark,
):
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    files = (
        file
        for package in ("asyncio", "unittest", "xml")
        for file in stdlib_dir.glob(f"{package}/**/*.py")
    )
    source_texts = [file.read_text("utf-8") for file in files]
    keys = [
        generate_random_token(encoding, length, length)
        for encoding in list(ENCODINGS)[1:]
        for length in range(16, 80, 2)
    ]
    texts = keys + source_texts
    findings = collect_rows(
        secrets.find_secrets(create_docs_with_ids(spark, texts))
        .where("NOT by_rule")
        .select("doc_id", "start", "end")
    )
    reported = {
        (doc_id < len(keys), texts[doc_id][start:end])
        for doc_id, start, end in findings
    }
    totals, false_positives = Counter(), Counter()
    for is_key, token in reported:
        totals[len(token).bit_length()] += 1
        false_positives[len(token).bit_length()] += not is_key
    assert len(
        {doc_id for doc_id, _, _ in findings if doc_id < len(keys)}
    ) >= 0.9 * len(keys)
    assert all(
        false_positives[scale] <= 0.01 * count for scale, count in totals.items()
    )


def test_edge_case_rows_are_summarized_and_redacted(spark):
    key = generate_random_token("hex", 32, 1)
    secret_rows = [
        (None, f"😀 token = {key}; {generate_random_token('base62', 40, 1)}.")
    ] * 2 + [(903, f"{key} " * 5_000)]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + secret_rows)
    )
    findings_df = secrets.find_secrets(docs_df)
    summary_df = spans.summarize_findings(docs_df, findings_df, list(secrets.RULES))
    assert collect_multiset(summary_df.select("n_hex")) == {
        (0,): len(make_edge_case_rows()),
        (1,): 2,
        (5_000,): 1,
    }
    assert collect_multiset(summary_df.where("n_assign > 0").select("spans")) == {
        ("assign:2:42,hex:10:42,random:44:84",): 2
    }
    redacted_df = spans.redact(docs_df, findings_df)
    expected = (
        make_edge_case_rows()
        + [(None, "😀 [ASSIGN]; [RANDOM].")] * 2
        + [(903, "[HEX] " * 5_000)]
    )
    assert collect_multiset(redacted_df.select("doc_id", "text")) == collect_multiset(
        documents(spark, expected)
    )
    assert_columns_preserved(redacted_df)


def test_corpus_matches_reference(spark, data_root):
    summary = collect_rows(queries.secret_spans(spark, str(data_root / "sf0.01")))
    assert {row[0]: row[1:5] for row in summary} == {
        doc_id: by_hand(text)
        for doc_id, text in read_texts_by_id(data_root / "sf0.01").items()
    }
    assert sum("random" in row[5] for row in summary) <= 0.005 * len(summary)

"""Helpers for building small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.frames import create_small_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "doc row words hash key count copy slot shard spans lines rate size n_removed _slot a.b".split()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def create_docs_with_ids(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that each column from :func:`with_conflicting_columns` appears once, unchanged unless in ``replaced``."""
    rows = result.toArrow().to_pylist()
    assert rows
    assert [
        name for name in result.columns if name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS
    assert all(
        row[name] == f"my {name}"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words. Different seeds produce different word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdeiklmnorstuáñ", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_word(text: str, position: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:position], word, *words[position + 1 :]])


def read_texts_by_id(folder: Path) -> dict[int, str | None]:
    table = pq.read_table(folder / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null IDs, an ID with two texts, and a duplicate row."""
    duplicate_text = generate_text(70, 903)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n"),
        (903, duplicate_text),
        (903, duplicate_text),
        (903, generate_text(60, 904)),
        (None, generate_text(60, 905)),
        (None, None),
        (-(2**63), "😀 İß\x00   K"),
        (2**63 - 1, generate_text(60_000, 906)),
    ]

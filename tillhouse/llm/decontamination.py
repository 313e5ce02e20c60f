"""Finding and removing passages of a benchmark in training documents, with built-in functions only.

A-Z are lower-cased, and a word is a run of ASCII letters, digits and characters beyond ASCII. Every run
of ten words of a benchmark item is a window; a shorter item is one window. The windows' hashes are
broadcast, each document is scanned where it lies, and a hit counts only if the words are equal too.

A null or empty text, of a document or an item, has no words and never matches. An item with a null id
marks words like any other but is not listed. Rows that agree in id and text are reported once.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import (
    compute_doc_key,
    pack_columns,
    split_by_bloom_filter,
    stored_doc_key,
    text_or_empty,
    unpack_columns,
)
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

_WORD_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Scan ``docs`` for the items of ``benchmark`` (``item_id``, ``text``).

    Gives ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a window), ``items`` (the sorted ids,
    as strings, of the items found) and ``spans`` (the runs of hit words, from 0, ends exclusive).
    Windows that exceed ``max_broadcast_bytes`` are broadcast in parts, with one scan for each part.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    windows = materialize(_build_ngrams(benchmark, window_words))
    row_bytes = octet_length(concat_ws("", "window", "item")) + 16 * size("window") + 64
    sizes = dict(windows.groupBy(size("window")).agg(F.sum(row_bytes)).collect())
    lengths = sorted(sizes) or [window_words]
    parts = math.ceil(sum(sizes.values()) / max_broadcast_bytes)
    if parts <= 1:
        hits = _scan(docs, windows, lengths)
    else:
        part_of = pmod(xxhash64("hash", "item"), lit(parts))
        hits = union_all(
            materialize(_scan(docs, windows.where(part_of == part), lengths))
            for part in range(parts)
        )

    found = hits.groupBy("doc", "n_words").agg(
        array_sort(array_distinct(flatten(collect_set("hit")))).alias("hit"),
        array_sort(collect_set("item")).alias("items"),
    )
    starts = expr("filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)")
    lasts = expr("filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)")
    spans = zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    return found.select(
        "doc.*",
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        "items",
        spans.alias("spans"),
    )


def remove_contaminated_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents without a hit, unchanged."""
    contaminated = _get_contaminated_spans(found)
    suspects, clean = split_by_bloom_filter(pack_columns(docs), contaminated)
    return unpack_columns(clean).union(
        unpack_columns(suspects.join(contaminated, "doc", "anti"))
    )


def redact_contaminated_spans(
    docs: DataFrame, found: DataFrame, marker: str = "\n"
) -> DataFrame:
    """All documents, with ``marker`` in place of each run of hit words. Only ``text`` changes."""
    contaminated = _get_contaminated_spans(found)
    suspects, clean = split_by_bloom_filter(pack_columns(docs), contaminated)
    # Gaps and words alternate, so word i is piece 2i + 1, counting from 0.
    gaps = split("row.text", f"[^{_WORD_SEPARATORS}]+")
    words = regexp_extract_all("row.text", lit(f"[^{_WORD_SEPARATORS}]+"), 0)
    pieces = flatten(zip_with(gaps, words, lambda gap, word: array(gap, word)))
    suspects = suspects.join(contaminated, "doc", "left").withColumn("pieces", pieces)
    kept = expr("""zip_with(
            array_prepend(transform(spans, span -> 2 * span.end), 0),
            array_append(transform(spans, span -> 2 * span.start + 1), size(pieces)),
            (first, stop) -> array_join(slice(pieces, first + 1, stop - first), ''))""")
    return unpack_columns(clean).union(
        unpack_columns(suspects, text=coalesce(array_join(kept, marker), "row.text"))
    )


def _get_contaminated_spans(found: DataFrame) -> DataFrame:
    return materialize(
        found.where("n_hit > 0").select(stored_doc_key().alias("doc"), "spans")
    )


def _tokenize_words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(f"[^{_WORD_SEPARATORS}]+"), 0).alias("words")


def _starts(length: Column | int) -> Column:
    """One row for each place, from 0, at which a window may begin. A text that is too short gets one all the same."""
    return explode(sequence(lit(0), greatest(size("words") - length, lit(0)))).alias(
        "start"
    )


def _build_ngrams(benchmark: DataFrame, length: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _tokenize_words()
    )
    windows = items.select("*", _starts(length)).select(
        "item", F.slice("words", col("start") + 1, length).alias("window")
    )
    return (
        windows.where("size(window) > 0")
        .distinct()
        .withColumn("hash", xxhash64("window"))
    )


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The verified hits, and at least one row for each document. Nothing else leaves the task that reads it."""
    places = docs.select(compute_doc_key().alias("doc"), _tokenize_words()).select(
        "*", explode(lit(lengths)).alias("length")
    )
    places = places.select("*", _starts(col("length")))
    here = F.slice("words", col("start") + 1, col("length"))
    probed = places.withColumn("hash", xxhash64(here)).join(
        broadcast(windows), "hash", "left"
    )
    verified = col("window").isNotNull() & (col("window") == here)
    return probed.where(verified | (col("start") == 0)).select(
        "doc",
        size("words").cast("long").alias("n_words"),
        when(verified, sequence("start", col("start") + size("window") - 1)).alias(
            "hit"
        ),
        when(verified, col("item")).alias("item"),
    )

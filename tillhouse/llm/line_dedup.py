"""Removing lines that repeat an earlier line with at most one edit, with built-in functions only.

Spacing does not matter. An edit inserts, deletes or replaces one *unit*: a word in a line of many words, and a
character in any other line, such as a heading or a line of a script without spaces. Lines with different units
never match. "Earlier" goes by ``doc_id``, then by place in the document, and the earlier line may itself be removed.

Two lines are one edit apart exactly if deleting a unit from one gives the other, or deleting the unit at the
same place from both gives the same. So each line emits the hashes of its deletions, equal hashes are joined,
and the units are compared. All lines under one key are within an edit of each other, so each needs only the
earliest of them and no pairs are formed. See Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007).

Two exact shortcuts keep this small. Equal lines are handled as one, by a 128-bit hash. And one edit leaves the
start or the end of a line alone, so a line that shares neither with another one emits nothing.

Blank lines always stay, and null and empty texts are unchanged. Rows that agree in id and text count as one
document and get the same result; other ties in ``doc_id`` go by a hash of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import (
    select_keyed_texts,
    pack_columns,
    split_by_bloom_filter,
    stored_doc_key,
    unpack_columns,
)
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize

# In place of a deleted unit's position: the whole line, and a deletion at any position.
_WHOLE, _ANYWHERE = -1, -2


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """The lines to remove, by ``doc_id``, ``text_hash`` and ``line`` (from 0).

    Each has its ``edits`` from the line ``earlier_line`` of the document ``earlier_doc_id``.

    ``max_edits`` is 0 or 1. One word is much of a short line, so the units are words only in lines of at
    least ``min_words`` words.
    """
    if max_edits not in (0, 1) or min_words < 2:
        raise ValueError(
            "The edit bound must be 0 or 1, and words are the units only of lines with two or more"
        )
    texts = select_keyed_texts(docs)
    digest = struct(
        xxhash64("content").alias("high"), xxhash64(lit(1), "content").alias("low")
    )
    n_words = expr("octet_length(content) - octet_length(replace(content, ' ')) + 1")
    counted = _explode_lines(texts).withColumn("n", n_words)
    by_words = col("n") >= min_words
    ends = (
        when(by_words, _word_blocking_keys()).otherwise(_character_blocking_keys())
        if max_edits
        else array(xxhash64("content"))
    )
    lines = materialize(
        counted.select("place", digest.alias("digest"), ends.alias("ends"))
    )

    by_end = lines.select("place", "digest", explode("ends").alias("end"))
    shared = by_end.groupBy("end").agg(
        count("*").alias("n"), expr("min(digest.high) != max(digest.high) AS varies")
    )
    shared = materialize(shared.where("n > 1").drop("n"))
    suspects = (
        split_by_bloom_filter(by_end, shared, "end")[0]
        .groupBy("digest", "end")
        .agg(F.min("place").alias("first"))
    )
    distinct = salted_join(materialize(suspects), shared, ["end"], ["digest"]).groupBy(
        "digest"
    )
    distinct = distinct.agg(
        F.min("first").alias("first"), bool_or("varies").alias("varies")
    )
    distinct = materialize(distinct.withColumn("id", monotonically_increasing_id()))

    varying = distinct.where("varies").select(
        "id", col("first").alias("place"), col("first.doc").alias("doc")
    )
    wanted = split_by_bloom_filter(
        _explode_lines(split_by_bloom_filter(texts, varying)[0]), varying, "place"
    )[0].dropDuplicates(["place"])
    # No word holds a space, so no character is taken for a word.
    characters = expr("transform(split(content, ''), character -> ' ' || character)")
    units = when(n_words >= min_words, F.split("content", " ")).otherwise(characters)
    split = materialize(
        wanted.join(varying, "place").select("id", "place", units.alias("units"))
    )
    verdicts = distinct.join(_find_earliest_neighbours(split), "id", "left").select(
        "digest", "first", "neighbour"
    )

    occurrences = split_by_bloom_filter(
        lines.select("place", "digest"), distinct, "digest"
    )[0]
    judged = salted_join(occurrences, verdicts, ["digest"], ["place"]).where(
        "place != first OR neighbour IS NOT NULL"
    )
    judged = judged.withColumn("earlier", expr("IF(place = first, neighbour, first)"))
    return judged.selectExpr(
        "place.doc.*",
        "place.line",
        "int(place = first) AS edits",
        "earlier.doc.doc_id AS earlier_doc_id",
        "earlier.line AS earlier_line",
    )


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """All documents without their duplicate lines, with the number of those in ``n_removed``."""
    per_doc = materialize(
        duplicates.groupBy(stored_doc_key().alias("doc")).agg(
            collect_set("line").alias("removed")
        )
    )
    suspects, clean = split_by_bloom_filter(pack_columns(docs), per_doc)
    suspects = suspects.join(per_doc, "doc", "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    kept = expr(
        "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')"
    )
    changed = unpack_columns(
        suspects,
        text=coalesce(kept, "row.text"),
        n_removed=coalesce(array_size("removed"), lit(0)),
    )
    return unpack_columns(clean, n_removed=lit(0)).union(changed)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """The ``place`` of every line with a word, and its ``content``: the words with one space between them."""
    lines = texts.select("doc", posexplode(F.split("text", "\n")).alias("line", "raw"))
    content = trim(regexp_replace("raw", r"\s+", " ")).alias("content")
    return lines.where(col("raw").rlike(r"\S")).select(
        struct("doc", "line").alias("place"), content
    )


def _word_blocking_keys() -> Column:
    """Hashes of the first and last words of a line of ``n`` words, one of which any line within an edit has too.

    If the longer line has m words, the two agree on the first or the last m // 2. That is rounded down to a
    power of two, so that it is mostly the same for m = n and m = n + 1.
    """
    widths = "array_distinct(transform(array(n, n + 1), m -> shiftleft(1, length(bin(m div 2)) - 1)))"
    keys = "array(xxhash64(w, substring_index(content, ' ', w)), xxhash64(-w, substring_index(content, ' ', -w)))"
    return expr(f"flatten(transform({widths}, w -> {keys}))")


def _character_blocking_keys() -> Column:
    """The same for characters. Few of those tell lines apart poorly, so the halves are not rounded."""
    keys = "array(xxhash64(m, left(content, int(m div 2))), xxhash64(-m, right(content, int(m div 2))))"
    return expr(
        f"flatten(transform(array(length(content), length(content) + 1), m -> {keys}))"
    )


def _hash_deletion_variants(split: DataFrame) -> DataFrame:
    """The hash of each line, and of the line without the unit at each ``position``.

    A line's hash is the exclusive or of its units' hashes, each taken with its position. A deletion moves the
    later units down by one, so a running exclusive or gives every variant in constant time.
    """
    hashes = [
        expr(
            f"aggregate(transform(units, (w, i) -> xxhash64(i - {down}, w)), 0L, (a, b) -> a ^ b)"
        )
        for down in (0, 1)
    ]
    units = split.select("id", hashes[1].alias("all_moved"), "units").select(
        "id", "all_moved", posexplode("units")
    )
    units = units.selectExpr(
        "id",
        "all_moved",
        "pos AS position",
        "xxhash64(pos, col) AS kept",
        "xxhash64(pos - 1, col) AS moved",
    )
    so_far = expr("bit_xor(kept ^ moved)").over(
        Window.partitionBy("id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    deletions = units.select(
        "id", "position", so_far.bitwiseXOR(expr("all_moved ^ kept")).alias("variant")
    )
    return deletions.union(split.select("id", lit(_WHOLE), hashes[0]))


def _find_earliest_neighbours(split: DataFrame) -> DataFrame:
    """For each line ``id`` that is one edit from an earlier line: the place of the earliest such ``neighbour``."""
    variants = materialize(_hash_deletion_variants(split.repartition("id")))
    shared = materialize(
        variants.groupBy("variant")
        .agg(expr("min(id) != max(id) AS shared"))
        .where("shared")
        .drop("shared")
    )
    variants = materialize(
        split_by_bloom_filter(variants, shared, "variant")[0].join(
            split.select("id", "place"), "id"
        )
    )

    def under(if_whole: int, if_deletion: int) -> DataFrame:
        slots = f"IF(position = {_WHOLE}, array({if_whole}), array(position, {if_deletion}))"
        return variants.select(
            "variant", explode(expr(slots)).alias("slot"), "id", "place"
        )

    earliest = (
        under(_WHOLE, _ANYWHERE)
        .groupBy("variant", "slot")
        .agg(F.min(struct("place", "id")).alias("earliest"))
    )
    pairs = salted_join(
        under(_ANYWHERE, _WHOLE), earliest, ["variant", "slot"], ["id"]
    ).where("earliest.place < place")
    pairs = materialize(pairs.selectExpr("id", "earliest.id AS other").distinct())
    others = split.selectExpr(
        "id AS other", "place AS neighbour", "units AS other_units"
    )
    compared = salted_join(pairs, others, ["other"], ["id"]).join(
        split.select("id", "units"), "id"
    )
    verified = compared.where(within_one_edit(col("units"), col("other_units")))
    return verified.groupBy("id").agg(F.min("neighbour").alias("neighbour"))


def within_one_edit(left: Column, right: Column) -> Column:
    """Whether two arrays differ by at most one insertion, deletion or replacement."""

    def agreeing(first: Column, second: Column) -> Column:
        same = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(same, False), False) - 1

    agreed = least(
        agreeing(left, right) + agreeing(reverse(left), reverse(right)),
        size(left),
        size(right),
    )
    return agreed + 1 >= greatest(size(left), size(right))

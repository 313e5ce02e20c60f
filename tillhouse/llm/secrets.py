"""Finding passwords, keys and tokens, with built-in functions only.

Three fixed rules always report their matches. Beyond those, every token that is not a plain word or number takes
the tests in :mod:`tillhouse.llm.randomness`. So do its segments, since a key may follow a prefix or end a path.

A token is reported as ``random`` if the tests rule out that it is a name, and do not rule out that it is random.
Both bars are set for the whole corpus by the Benjamini-Hochberg procedure, separately for each encoding and each
doubling of length. The first bounds the expected share of names among the tokens reported, and the second that of
random tokens among those let go. Where most tokens of a kind are names or paths, the bar for being reported is
therefore high; where most are keys, it is low.

Null and empty texts have no findings. Rows that agree in id and text are reported once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.documents import select_keyed_texts
from tillhouse.llm.randomness import with_p_values
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize

RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Cutting a token at nothing, or at each set of signs, leaves the segments that fit one of the encodings.
_SEPARATORS = ["(?!)", "[+/]", "[_-]", "[+/_-]"]
_PLAIN_SEGMENT_PATTERN = "(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)"
# P-values are counted in bins, eight to each halving, so that no step has to sort all tokens.
_BINS_PER_HALVING = 8
_MAX_BIN = 400


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """The findings, as :mod:`tillhouse.llm.spans` describes them. A token that overlaps a rule's match is not repeated.

    Short names obey no model well, so below 32 characters the rate is divided by ten with each halving of length.
    """
    candidate = f"(?<!{_TOKEN_CHAR_PATTERN})(?!{_PLAIN_SEGMENT_PATTERN}(?!{_TOKEN_CHAR_PATTERN})){_TOKEN_CHAR_PATTERN}++={{0,2}}"
    matches = _find_matches(docs, {**RULES, "random": candidate})
    assigned = regexp_extract("token", RULES["assign"], 2)
    matches = matches.where(
        (col("kind") != "assign") | (length(assigned) >= MIN_ASSIGNED_LENGTH)
    )
    matches = _with_segments(matches.withColumn("by_rule", col("kind") != "random"))

    # Both frames end at the current row, so each is one pass however many matches a text has.
    forward, backward = (
        Window.partitionBy("doc").orderBy(order)
        for order in (asc("start"), desc("start"))
    )
    reached = F.max(when(col("by_rule"), col("end"))).over(forward) > col("start")
    reaches = F.min(when(col("by_rule"), col("start"))).over(backward) < col("end")
    matches = matches.withColumn("covered", coalesce(reached | reaches, lit(False)))
    matches = materialize(
        matches.withColumn("token", when(~col("by_rule"), rtrim("token", lit("="))))
    )

    candidates = matches.where("NOT by_rule")
    random = _filter_random_tokens(
        candidates.select("token").distinct(), false_discovery_rate
    )
    added = salted_join(
        candidates.where("NOT covered"), random, ["token"], ["doc", "start"], "semi"
    )
    enclosing = (
        Window.partitionBy("doc")
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added = added.withColumn(
        "covered", F.max("end").over(enclosing) >= col("end")
    ).where("covered IS NOT TRUE")
    return (
        matches.where("by_rule")
        .unionByName(added)
        .select("doc.*", "kind", "start", "end", "by_rule")
    )


def _find_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Each pattern's leftmost matches that do not overlap. A match's place is the sum of what comes before it."""

    def with_gaps(kind: str) -> Column:
        def step(token: Column, gap: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), token.alias("token"), length(gap).alias("gap")
            )

        gaps = F.slice(split("text", patterns[kind]), 1, size(kind))
        return when(size(kind) > 0, zip_with(kind, gaps, step)).otherwise(array())

    tokens = (
        regexp_extract_all("text", lit(pattern), 0).alias(kind)
        for kind, pattern in patterns.items()
    )
    rows = select_keyed_texts(docs).select("*", *tokens)
    rows = rows.select(
        "doc", posexplode(concat(*map(with_gaps, patterns))).alias("number", "match")
    )
    rows = rows.select("doc", "number", "match.*").distinct()
    end = (
        F.sum(col("gap") + length("token"))
        .over(Window.partitionBy("doc", "kind").orderBy("number"))
        .cast("int")
    )
    rows = rows.select("doc", "kind", "token", end.alias("end"))
    return rows.withColumn("start", col("end") - length("token"))


def _with_segments(matches: DataFrame) -> DataFrame:
    """The matches, and the segments of each candidate that are no plain words or numbers."""
    has_signs = ~col("by_rule") & col("token").rlike(_SEPARATORS[-1])
    separator = explode(
        when(has_signs, lit(_SEPARATORS)).otherwise(lit(_SEPARATORS[:1]))
    )
    rows = matches.withColumn("separator", separator).selectExpr(
        "*", "posexplode(split(token, separator))"
    )
    so_far = Window.partitionBy("doc", "kind", "start", "separator").orderBy("pos")
    end = (col("start") + F.sum(length("col") + 1).over(so_far) - 1).cast("int")
    rows = rows.select(
        "doc", "kind", "by_rule", col("col").alias("token"), end.alias("end")
    )
    rows = rows.where(
        col("by_rule") | ~col("token").rlike(f"^{_PLAIN_SEGMENT_PATTERN}?=*$")
    )
    return rows.withColumn("start", col("end") - length("token")).distinct()


def _filter_random_tokens(tokens: DataFrame, rate: float) -> DataFrame:
    scale = floor(log2(length("token"))).alias("scale")
    tested = materialize(
        with_p_values(tokens).select("token", "encoding", scale, "p", "p_name")
    )
    tested = _with_rejections(
        tested, "p_name", rate * F.pow(10, least(col("scale") - 5, lit(0))), "no_name"
    )
    return (
        _with_rejections(tested, "p", lit(rate), "patterned")
        .where("no_name AND NOT patterned")
        .select("token")
    )


def _with_rejections(
    tested: DataFrame, p_value: str, rate: Column, name: str
) -> DataFrame:
    """Add the column ``name``: whether the Benjamini-Hochberg procedure rejects what ``p_value`` tests."""
    level = floor(-_BINS_PER_HALVING * log2(greatest(p_value, lit(1e-300))))
    binned = greatest(least(level, lit(_MAX_BIN)), lit(0))
    stratum = Window.partitionBy("encoding", "scale")
    share = F.sum("count").over(stratum.orderBy(desc("bin"))) / F.sum("count").over(
        stratum
    )
    bins = tested.groupBy("encoding", "scale", binned.alias("bin")).count()
    bins = bins.withColumn(
        "rejected", F.pow(2, -col("bin") / _BINS_PER_HALVING) <= rate * share
    )
    # At most one row for each encoding and doubling of length.
    cuts = (
        bins.where("rejected")
        .groupBy("encoding", "scale")
        .agg(F.min("bin").alias("cut"))
    )
    judged = tested.join(broadcast(cuts), ["encoding", "scale"], "left")
    return judged.withColumn(name, coalesce(binned >= col("cut"), lit(False))).drop(
        "cut"
    )

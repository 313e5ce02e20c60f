"""A battery of tests for whether a token was drawn at random from an encoding's alphabet, in built-in functions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    lower,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Alphabets in the order of their values, smallest first. A token is tested against the first that holds it.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# The classes of characters whose counts and runs are tested.
_CHAR_CLASSES = {"d": digits, "U": ascii_uppercase, "l": ascii_lowercase, "s": "+/-_"}

# How names, paths and other identifiers go on: for each class, the chances of the next character's class.
_NAME_TRANSITION_PROBS = {
    "d": {"d": 0.60, "U": 0.07, "l": 0.08, "s": 0.25},
    "U": {"d": 0.03, "U": 0.37, "l": 0.55, "s": 0.05},
    "l": {"d": 0.02, "U": 0.09, "l": 0.82, "s": 0.07},
    "s": {"d": 0.20, "U": 0.20, "l": 0.55, "s": 0.05},
}
# The rough shares of the letters a to z in such names, in thousandths.
_NAME_LETTER_FREQUENCIES = (
    78,
    18,
    40,
    40,
    115,
    22,
    22,
    28,
    70,
    5,
    10,
    45,
    30,
    66,
    68,
    30,
    4,
    68,
    68,
    85,
    31,
    12,
    14,
    9,
    18,
    4,
)


def with_p_values(tokens: DataFrame) -> DataFrame:
    """For distinct values of ``token``: the ``encoding``, each test's p-value and their combination ``p``.

    A small p-value says that the token is not random. ``p_name`` tests the other way round: a small one says that
    the token is no name. Tokens that fit no encoding have no row.
    """
    fitting = [
        when(translate("token", alphabet, "") == "", _encoding_struct(name))
        for name, alphabet in ENCODINGS.items()
    ]
    rows = (
        tokens.select("token", coalesce(*fitting).alias("of"))
        .where("of IS NOT NULL")
        .select("token", "of.*")
    )
    classes = translate(
        "token",
        "".join(_CHAR_CLASSES.values()),
        "".join(k * len(v) for k, v in _CHAR_CLASSES.items()),
    )
    rows = rows.withColumns(
        {
            "n": length("token").cast("double"),
            "k": length("alphabet").cast("double"),
            "classes": classes,
            "symbols": split("token", ""),
        }
    ).withColumn(
        "values",
        expr("transform(symbols, symbol -> instr(alphabet, symbol) - (k + 1) / 2)"),
    )
    tests = {
        "p_symbols": _symbol_uniformity_p_value(),
        "p_classes": _class_uniformity_p_value(),
        "p_runs": _runs_test_p_value(),
        "p_serial": _serial_correlation_p_value(),
    }
    rows = rows.select(
        "token",
        "encoding",
        *(
            p.alias(name)
            for name, p in {**tests, "p_name": _name_likelihood_p_value()}.items()
        ),
    )
    # Fisher's method for four tests.
    x = -sum(log(greatest(col(name), lit(1e-100))) for name in tests)
    return rows.withColumn("p", exp(-x) * (1 + x + x * x / 2 + x * x * x / 6))


def _encoding_struct(encoding: str) -> Column:
    alphabet = ENCODINGS[encoding]
    shares = [
        len(set(members) & set(alphabet)) / len(alphabet)
        for members in _CHAR_CLASSES.values()
    ]
    return struct(
        lit(encoding).alias("encoding"),
        lit(alphabet).alias("alphabet"),
        lit(shares).alias("shares"),
    )


def _symbol_uniformity_p_value() -> Column:
    """Chi-squared over the alphabet. Counts are small, so the distribution is matched to the exact variance."""
    squares = expr(
        "aggregate(array_distinct(symbols), 0D, (sum, s) -> sum + pow(n - length(replace(token, s)), 2))"
    )
    n, k = col("n"), col("k")
    scale = n / greatest(n - 1, lit(1))
    return _chi_squared_tail((k / n * squares - n) * scale, (k - 1) * scale)


def _class_uniformity_p_value() -> Column:
    """Chi-squared over digits, capitals, small letters and signs, which tells more about a short token."""
    n, statistic = col("n"), lit(0.0)
    for number, name in enumerate(_CHAR_CLASSES):
        expected = n * col("shares")[number]
        seen = n - length(replace("classes", lit(name)))
        statistic += when(expected > 0, F.pow(seen - expected, 2) / expected).otherwise(
            0
        )
    return _chi_squared_tail(statistic, expr("size(array_remove(shares, 0D)) - 1"))


def _runs_test_p_value() -> Column:
    """How often the class of character changes, against the mean and variance for independent draws."""
    n = col("n")
    same2, same3 = (
        expr(f"aggregate(shares, 0D, (sum, share) -> sum + pow(share, {power}))")
        for power in (2, 3)
    )
    changes = regexp_count("classes", lit(r"(.)(?!\1)")) - 1
    variance = (n - 1) * same2 * (1 - same2) + 2 * (n - 2) * (same3 - same2 * same2)
    return 2 * _normal_tail(
        F.abs(changes - (n - 1) * (1 - same2)) / sqrt(greatest(variance, lit(1e-9)))
    )


def _serial_correlation_p_value() -> Column:
    """The correlation of each symbol's value with the next one's."""
    products = expr(
        "aggregate(transform(values, (v, i) -> v * coalesce(get(values, i + 1), 0)), 0D, (a, b) -> a + b)"
    )
    spread = (col("k") ** 2 - 1) / 12 * sqrt(greatest(col("n") - 1, lit(1)))
    return 2 * _normal_tail(F.abs(products) / spread)


def _name_likelihood_p_value() -> Column:
    """How much less likely the token's runs and letters are in a name than in random draws.

    By Markov's inequality, such a ratio is at most x for no more than the share x of all names.
    """
    steps = lit(
        [
            math.log(chance)
            for following in _NAME_TRANSITION_PROBS.values()
            for chance in following.values()
        ]
    )
    shares = {
        letter: share / sum(_NAME_LETTER_FREQUENCIES)
        for letter, share in zip(ascii_lowercase, _NAME_LETTER_FREQUENCIES, strict=True)
    }
    shares |= {
        symbol: 1 / len(_CHAR_CLASSES[name])
        for name in "ds"
        for symbol in _CHAR_CLASSES[name]
    }
    listed = lit("".join(shares))
    within_class = lit(list(map(math.log, shares.values())))
    # A name in capitals runs like one in small letters, and begins as after a sign.
    classes = expr(
        "'s' || IF(contains(classes, 'l'), classes, replace(classes, 'U', 'l'))"
    )
    numbers = split(
        translate(classes, "".join(_NAME_TRANSITION_PROBS), "0123"), ""
    ).cast("array<int>")
    runs = zip_with(
        F.slice(numbers, 1, length("token")),
        F.slice(numbers, 2, length("token")),
        _transition_index,
    )
    terms = zip_with(
        runs,
        "symbols",
        lambda step, s: steps[step] + within_class[instr(listed, lower(s)) - 1],
    )
    return exp(
        least(aggregate(terms, col("n") * log("k"), lambda a, b: a + b), lit(0.0))
    )


def _transition_index(before: Column, after: Column) -> Column:
    return len(_NAME_TRANSITION_PROBS) * before + after


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By the cube-root transform of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """By the logistic approximation of Page (1977), which is within 0.0002."""
    return 1 / (
        1 + exp(transform(array(z), lambda x: 1.5976 * x + 0.070566 * x * x * x)[0])
    )

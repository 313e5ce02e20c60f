"""Exact numeric parsing and monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tillhouse.schemas import TOTAL

_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_SCIENTIFIC_PATTERN = rf"\A *+({_MANTISSA_PATTERN})[eE]([+-]?\d++) *+\z"

# Exceeds the maximum precision and scale of any decimal type.
_MAX_DECIMAL_DIGITS = 40


def try_parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a string as an int or decimal, rounding half away from zero. Return null if it is invalid or overflows.

    The value is never converted to a float, so ``1.005`` rounds to ``1.01``.
    """
    numeric_text = when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), _clamp_exponent(text)
    )
    if isinstance(data_type, DecimalType):
        return numeric_text.try_cast(data_type)
    return numeric_text.try_cast("decimal(18,0)").try_cast(data_type)


def _clamp_exponent(text: Column) -> Column:
    """Clamp the exponent so that the cast cannot expand to billions of digits. The rounded result is unchanged.

    This rare case is wrapped in a higher-order function, which Spark interprets. Inlined by codegen for several
    columns, it makes the generated method too large for the JIT compiler and more than doubles the load time.
    """

    def clamp(number: Column) -> Column:
        mantissa = regexp_extract(number, _SCIENTIFIC_PATTERN, 1)
        exponent = regexp_extract(number, _SCIENTIFIC_PATTERN, 2).cast("double")
        max_exponent = length(number) + _MAX_DECIMAL_DIGITS
        clamped_exponent = (
            greatest(least(exponent, max_exponent), -max_exponent)
            .cast("int")
            .cast("string")
        )
        return when(
            mantissa.rlike("[1-9]"), concat(mantissa, lit("e"), clamped_exponent)
        ).otherwise("0")

    return get(transform(array(text), clamp), 0)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, treating null as zero."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if there are no non-null values."""
    return to_money(F.sum(amount))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this is exact for any bigint."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is null or zero."""
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )

"""Column expressions for strict CSV parsing.

Spark's CSV parser tolerates stray quotes and applies a schema by position. The loader must reject
malformed files instead, so records are validated and split with built-in string functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    transform,
    translate,
    when,
)

from tillhouse.functions.numbers import try_parse_number
from tillhouse.schemas import Field

# Tokens treated as null in a source file, whether quoted or not.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def is_blank(text: Column) -> Column:
    """Check whether a record is empty or contains only spaces."""
    return ltrim(text) == ""


def has_valid_quoting(text: Column) -> Column:
    """Check that quotes and line breaks occur only inside quoted fields, with embedded quotes doubled."""
    return _has_no_quotes_or_newlines(text) | text.rlike(_RECORD_PATTERN)


def has_unbalanced_quotes(text: Column) -> Column:
    """Check whether a line has an odd number of quotes, meaning it opens or closes a multiline field."""
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return quote_count % 2 == 1


def split_fields(text: Column) -> Column:
    """Split a record into unquoted fields. Return null for invalid quoting or invalid UTF-8."""
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(_has_no_quotes_or_newlines(text), split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )
    return when(is_valid_utf8(text), fields)


def parse_header(header: Column) -> Column:
    """Parse a header line into lowercase column names. Return null for invalid quoting."""
    return split_fields(translate(header, ascii_uppercase, ascii_lowercase))


def is_missing(text: Column) -> Column:
    """Check whether a field is one of the missing-value tokens."""
    return text.isin(*MISSING_VALUE_TOKENS)


def cast_field(text: Column, field: Field) -> Column:
    """Cast a field to its column's type. Return null for an invalid number, overflow or a string that is too long.

    A string is truncated to the maximum length only if all the excess characters are spaces.
    """
    if field.max_length is None:
        return try_parse_number(text, field.data_type)
    max_length = field.max_length
    return when(octet_length(text) <= max_length, text).when(
        length(rtrim(text)) <= max_length, substring(text, 1, max_length)
    )


def _has_no_quotes_or_newlines(text: Column) -> Column:
    return ~(text.contains('"') | text.contains("\n") | text.contains("\r"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

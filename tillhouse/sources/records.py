"""Rules for parsing CSV records into typed rows and for validating headers and records.

The loader, the file audits and the payment stream all apply the rules of :func:`validate_records`, so they
validate a file consistently.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions import csv
from tillhouse.schemas import DATASETS, Dataset

# Error types in order of precedence. Duplicate keys can only be detected by comparing records.
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
ERROR_TYPES = (MALFORMED, BAD_VALUE, NULL_KEY, DUPLICATE_KEY)

# Columns retained when an archived record is quarantined.
QUARANTINE_COLUMNS = (
    "record_id",
    "file_id",
    "fault AS reason",
    "bad_column AS column_name",
    "record_text",
)


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Filter to files with a known ``dataset`` and validate their ``header``.

    Adds ``header_good``, which is true if the header names only the dataset's columns, each at most once, in
    any order and letter case. Also adds ``width``, the number of header fields, and ``positions``, the field
    index of each declared column, or -1 if the header omits it.
    """
    for projection in _build_header_projections():
        files_df = files_df.withColumns(projection)
    return files_df.where(isnotnull("_declared")).drop("_declared", "_names")


def validate_records(
    records_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Drop blank records, then parse and validate the rest.

    ``records_df`` must have ``record_text`` and its file's ``dataset``, ``width`` and ``positions``. Adds:

    - ``texts``: the unquoted fields in declared order, null where omitted; null for a malformed record
    - one struct per dataset, named after it: the typed row, for records of that dataset
    - ``key``: the parsed primary key
    - ``bad_column``: the first column with an invalid value
    - ``fault``: ``malformed``, ``bad_value``, ``null_key`` or null
    """
    return apply_validation_rules(
        records_df.where(~csv.is_blank(col("record_text"))), datasets
    )


def apply_validation_rules(
    records_df: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Validate records like :func:`validate_records`, but leave dropping blank records to the caller."""
    for projection in _build_record_projections(tuple(datasets)):
        records_df = records_df.withColumns(projection)
    return records_df.drop(
        "width",
        "positions",
        *(name for name in records_df.columns if name.startswith("_")),
    )


def declared_columns() -> Column:
    """Return the declared column names of the row's ``dataset``, or null for an unknown dataset."""
    return coalesce(
        *(when(_is_dataset(dataset), lit(dataset.columns)) for dataset in DATASETS)
    )


def _is_dataset(dataset: Dataset) -> Column:
    return col("dataset") == dataset.name


# Cached because building these expressions takes longer than loading a small file.
@cache
def _build_header_projections() -> list[dict[str, Column]]:
    return [
        {"_declared": declared_columns(), "_names": csv.parse_header(col("header"))},
        {
            "header_good": expr(
                "(array_size(array_intersect(_names, _declared)) = array_size(_names)) IS TRUE"
            ),
            "width": array_size("_names"),
            "positions": expr(
                "transform(_declared, name -> CAST(array_position(_names, name) - 1 AS INT))"
            ),
        },
    ]


@cache
def _build_record_projections(datasets: tuple[Dataset, ...]) -> list[dict[str, Column]]:
    """Build one projection per step, so that no expression is evaluated twice."""
    field_indices = range(max(len(dataset.fields) for dataset in datasets))
    raw_values = [col(f"_text_{i}") for i in field_indices]
    present_values = [col(f"_present_{i}") for i in field_indices]

    def build_typed_row(dataset: Dataset) -> Column:
        values = (
            csv.cast_field(present_values[i], field).alias(field.name)
            for i, field in enumerate(dataset.fields)
        )
        return when(_is_dataset(dataset), struct(*values))

    def find_first_invalid_column(dataset: Dataset) -> Column:
        failed_casts = (
            when(
                expr(f"_present_{i} IS NOT NULL AND {dataset.name}.{column} IS NULL"),
                column,
            )
            for i, column in enumerate(dataset.columns)
        )
        return when(_is_dataset(dataset), coalesce(*failed_casts))

    keyed_datasets = [dataset for dataset in datasets if dataset.key]
    key_columns = [col(f"{dataset.name}.{dataset.key}") for dataset in keyed_datasets]
    requires_key = col("dataset").isin([dataset.name for dataset in keyed_datasets])
    return [
        {"_split": csv.split_fields(col("record_text"))},
        {"_fields": expr("IF(array_size(_split) = width, _split, NULL)")},
        {
            f"_text_{i}": expr(f"get(_fields, get(positions, {i}))")
            for i in field_indices
        },
        {
            f"_present_{i}": when(~csv.is_missing(value), value)
            for i, value in enumerate(raw_values)
        },
        {dataset.name: build_typed_row(dataset) for dataset in datasets},
        {
            "texts": when(isnotnull("_fields"), array(*raw_values)),
            "key": coalesce(*key_columns, lit(None).cast("string")),
            "bad_column": coalesce(*map(find_first_invalid_column, datasets)),
        },
        {
            "fault": when(isnull("_fields"), MALFORMED)
            .when(isnotnull("bad_column"), BAD_VALUE)
            .when(requires_key & isnull("key"), NULL_KEY)
        },
    ]

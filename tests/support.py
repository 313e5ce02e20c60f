"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import plain_sql, schemas

SOURCE_SCHEMAS = {
    "raw_customers": schemas.CUSTOMERS.schema,
    "raw_orders": schemas.ORDERS.schema,
    "raw_payments": schemas.PAYMENTS.schema,
    "customer_updates": schemas.change_feed_schema(schemas.CUSTOMERS),
    "order_updates": schemas.change_feed_schema(schemas.ORDERS),
    "payment_updates": schemas.change_feed_schema(schemas.PAYMENTS),
    "csv_files": schemas.ARCHIVED_FILES_SCHEMA,
    "csv_records": schemas.ARCHIVED_RECORDS_SCHEMA,
}


def new_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a separate session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables as Parquet files. Omitted tables are empty, and short rows are padded with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_rows(result))


def run_sql(
    folder: str | Path, sql: str, tables: Iterable[str] = SOURCE_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query_name: str, folder: str | Path) -> pa.Table:
    return run_sql(folder, plain_sql.statement(query_name))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    exact_columns = [
        index
        for index, data_type in enumerate(actual.schema.types)
        if data_type != pa.float64()
    ]

    def sort_key(row: tuple) -> list:
        return [(row[index] is None, row[index]) for index in exact_columns]

    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs

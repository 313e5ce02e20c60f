"""Entry points that run the data quality checks on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import columns, files, links
from tillhouse.sources.layer import Layer
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import SourceTables


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived file would load, with its record count per error type."""
    tables = SourceTables(spark, data_dir)
    return files.summarize_file_validation(tables.csv_files, tables.csv_records)


def check_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in the archived customers and orders files."""
    tables = SourceTables(spark, data_dir)
    return files.find_key_violations(tables.csv_files, tables.csv_records)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows of all archived files, and return the quarantined records with their errors."""
    tables = SourceTables(spark, data_dir)
    return files.split_off_bad_records(
        tables.csv_files,
        tables.csv_records,
        Layer(new_scratch_path(spark, "quarantine")),
    )


def file_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens the loader converts to null in each column, to reveal legitimate values such as NA."""
    tables = SourceTables(spark, data_dir)
    return files.count_missing_value_tokens(tables.csv_files, tables.csv_records)


def delivery_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, deleted or updated between consecutive full exports."""
    tables = SourceTables(spark, data_dir)
    return files.diff_order_exports(tables.csv_files, tables.csv_records)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, cardinality, skew and maximum length."""
    return columns.profile_columns(
        {f"raw_{name}": df for name, df in SourceTables(spark, data_dir).raw.items()}
    )


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-standard and unparseable values in the five timestamp columns of the raw orders."""
    return columns.count_timestamp_formats(SourceTables(spark, data_dir).orders)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose purchase, approval, carrier and delivery timestamps are out of sequence."""
    return columns.find_timeline_violations(SourceTables(spark, data_dir).orders)


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city spellings that differ only in case, accents or whitespace, and report the most frequent one."""
    return columns.group_city_spellings(SourceTables(spark, data_dir).customers)


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders without an account or payment, payments without an order, and accounts without an order."""
    tables = SourceTables(spark, data_dir)
    return links.find_orphan_records(tables.customers, tables.orders, tables.payments)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payments with the marts: included in both, in revenue only, or excluded with a reason."""
    tables = SourceTables(spark, data_dir)
    return links.reconcile_payments(tables.customers, tables.orders, tables.payments)


def payment_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with null, skipped or duplicate payment sequence numbers, and the amount possibly double-counted."""
    return links.find_irregular_payment_sequences(
        SourceTables(spark, data_dir).payments
    )

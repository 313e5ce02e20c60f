"""Data quality checks on the archived CSV files. Each applies the loader's validation rules to all files at once."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from tillhouse.functions import csv
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.schemas import DATASETS, ORDERS, Dataset
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import (
    validate_archived_headers,
    validate_archived_records,
    with_file,
)
from tillhouse.sources.layer import Layer
from tillhouse.sources.records import (
    ERROR_TYPES,
    QUARANTINE_COLUMNS,
    DUPLICATE_KEY,
    declared_columns,
    validate_records,
)
from tillhouse.sources.scratch import materialize

_COMPARED_ORDER_COLUMNS = ("customer_id", "order_status", "order_purchase_timestamp")


def summarize_file_validation(
    files: DataFrame, records: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Report each file's header validity, its record count per error type, and whether it would load.

    A record is counted under its first error only. If the header is invalid, the error counts are unknown (null).
    """
    headers = validate_archived_headers(files, datasets)
    validated = validate_records(with_file(records, headers), datasets)
    key_counts = validated.groupBy(
        "file_id", "fault", expr("IF(fault IS NULL, key, NULL) AS key")
    ).count()
    classified = key_counts.withColumn(
        "fault", expr(f"IF(key IS NOT NULL AND count > 1, '{DUPLICATE_KEY}', fault)")
    )
    error_counts = classified.groupBy("file_id").agg(
        F.sum("count").alias("records"),
        *(
            expr(f"sum(IF(fault = '{name}', count, 0)) AS {name}")
            for name in ERROR_TYPES
        ),
    )
    summary = headers.join(error_counts, "file_id", "left").selectExpr(
        "file_id",
        "delivery_date",
        "dataset",
        "header_good",
        "coalesce(records, 0) AS records",
        *(
            f"IF(header_good, coalesce({name}, 0), NULL) AS {name}"
            for name in ERROR_TYPES
        ),
    )
    return summary.withColumn(
        "sound", expr(f"header_good AND {' + '.join(ERROR_TYPES)} = 0")
    )


def find_key_violations(files: DataFrame, records: DataFrame) -> DataFrame:
    """Find duplicate and missing primary keys in each file. Missing keys are reported as a null key.

    Errors in other columns are ignored. Malformed records and keys that exceed the maximum length are excluded.
    """
    keyed_datasets = [dataset for dataset in DATASETS if dataset.key]
    has_invalid_key = expr(
        " OR ".join(
            f"(dataset = '{d.name}' AND bad_column <=> '{d.key}')"
            for d in keyed_datasets
        )
    )
    is_eligible = isnotnull("texts") & ~has_invalid_key
    by_key = validate_archived_records(files, records, keyed_datasets).groupBy(
        "file_id", col("key").alias("key_value")
    )
    key_counts = by_key.agg(count_if(is_eligible).alias("record_count"))
    return key_counts.where("record_count > IF(key_value IS NULL, 0, 1)")


def count_missing_value_tokens(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the occurrences of each missing-value token per column, and the number of files containing it."""
    fields = validate_archived_records(files, records).select(
        "file_id", "dataset", posexplode_outer("texts").alias("position", "token")
    )
    by_file = (
        fields.where(csv.is_missing(col("token")))
        .groupBy("file_id", "dataset", "position", "token")
        .count()
    )
    return by_file.groupBy(
        "dataset", get(declared_columns(), "position").alias("column_name"), "token"
    ).agg(F.sum("count").alias("field_count"), count("*").alias("file_count"))


def split_off_bad_records(
    files: DataFrame, records: DataFrame, target: Layer
) -> DataFrame:
    """Write each dataset's valid rows partitioned by file, and write and return the rest as ``quarantine``.

    This is the permissive alternative to the loader, which rejects a whole file for one invalid record.
    All records that share a duplicate key are quarantined, since there is no way to tell which is correct.
    """
    validated = materialize(
        validate_archived_records(files, records).drop("texts", "delivery_date")
    )
    keyed_records = validated.where("fault IS NULL AND key IS NOT NULL")
    duplicate_keys = materialize(
        keyed_records.groupBy("file_id", "key").count().where("count > 1")
    )
    joined = salted_join(
        keyed_records, duplicate_keys, ["file_id", "key"], ["record_id"], "left"
    )
    duplicates = joined.where("count IS NOT NULL").withColumn(
        "fault", lit(DUPLICATE_KEY)
    )
    quarantine = union_all(
        [validated.where("fault IS NOT NULL"), duplicates]
    ).selectExpr(*QUARANTINE_COLUMNS)

    def get_valid_rows(dataset: Dataset) -> DataFrame:
        valid_df = (
            joined.where("count IS NULL")
            if dataset.key
            else validated.where("fault IS NULL")
        )
        return valid_df.where(col("dataset") == dataset.name).select(
            f"{dataset.name}.*", "file_id"
        )

    with target.transaction() as txn:
        run_concurrently(
            partial(txn.replace, "quarantine", quarantine),
            *(
                partial(txn.replace, dataset.name, get_valid_rows(dataset), ["file_id"])
                for dataset in DATASETS
            ),
        )
    return txn.read("quarantine")


def diff_order_exports(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the orders inserted, deleted or updated between consecutive valid orders files.

    Every record is emitted as "new" for its own delivery date and as "old" for the next valid one, so a
    single shuffle compares all pairs of files.
    """
    date_window = Window.orderBy("delivery_date")
    valid_files = materialize(
        summarize_file_validation(files, records, [ORDERS])
        .where("sound")
        .select(
            "file_id",
            when(row_number().over(date_window) > 1, col("delivery_date")).alias(
                "new_on"
            ),
            lead("delivery_date").over(date_window).alias("old_on"),
        )
    )
    versions = validate_archived_records(
        files.join(valid_files, "file_id"), records, [ORDERS]
    ).select(
        "key",
        struct(*(f"orders.{column}" for column in _COMPARED_ORDER_COLUMNS)).alias(
            "version"
        ),
        expr("stack(2, new_on, true, old_on, false) AS (compared_on, is_new)"),
    )
    version_pairs = (
        versions.where("compared_on IS NOT NULL")
        .groupBy(
            col("compared_on").alias("delivery_date"), col("key").alias("order_id")
        )
        .agg(
            expr("max(IF(is_new, NULL, version)) AS old"),
            expr("max(IF(is_new, version, NULL)) AS new"),
        )
    )
    return version_pairs.where("NOT (old <=> new)").selectExpr(
        "delivery_date",
        "order_id",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
    )

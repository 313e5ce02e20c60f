"""Entry points that run the daily job and its steps on a folder of source tables.

Each function writes its tables to a new warehouse under the cluster's shared folder, and returns the
result read back from there.
"""

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillhouse.operators.joins import union_all
from tillhouse.plans import marts, staging
from tillhouse.plans.erasure import erase, find_inactive_persons
from tillhouse.plans.freshness import FreshnessMonitor
from tillhouse.plans.loading import load_folder
from tillhouse.plans.recovery import refresh_with_stops
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import (
    CUSTOMERS,
    DATASETS,
    MART_SCHEMAS,
    ORDERS,
    PAYMENTS,
    Dataset,
)
from tillhouse.sources.archive import Delivery, restore_deliveries
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import new_scratch_path, temporary_tables
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse


def load_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on every archived customers file, oldest first, and return the raw table."""
    return _load_every_file(spark, data_dir, CUSTOMERS)


def load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on every archived orders file, oldest first, and return the raw table."""
    return _load_every_file(spark, data_dir, ORDERS)


def load_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on every archived payments file, oldest first, and return the raw table."""
    return _load_every_file(spark, data_dir, PAYMENTS)


def load_compressed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on every archived customers file, gzipped with mixed line endings, and return the raw table."""
    return _load_every_file(
        spark, data_dir, CUSTOMERS, vary_line_ends=True, compression="gzip"
    )


def load_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on each archived day's folder, and return each dataset's outcome and row counts."""
    warehouse = Warehouse.temporary(spark).initialise()
    rows = []
    for delivery in _restore_archived_deliveries(spark, data_dir):
        results = load_folder(warehouse, delivery.folder, delivery.file_names)
        raw_snapshot = warehouse.raw.snapshot()
        rows += [
            (
                delivery.date,
                r.dataset,
                r.outcome,
                r.rows,
                raw_snapshot.row_count(r.dataset),
            )
            for r in results
        ]
    schema = "delivery_date date, dataset string, outcome string, rows_loaded long, table_rows long"
    return create_small_df(spark, rows, schema)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers, deduplicated and without the zip prefix column."""
    return _write_staging_table(
        spark, "customers", SourceTables(spark, data_dir).customers
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders: those that have a status, with the purchase timestamp parsed."""
    return _write_staging_table(spark, "orders", SourceTables(spark, data_dir).orders)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged payments: the order id, type and amount of every payment."""
    return _write_staging_table(
        spark, "payments", SourceTables(spark, data_dir).payments
    )


def drop_cancelled_orders(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = staging.CANCELLED_STATUSES,
) -> DataFrame:
    """Return orders in the staging schema, excluding those whose status is in ``statuses``."""
    return staging.drop_cancelled(
        staging.parse_orders(SourceTables(spark, data_dir).orders), statuses
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart: payments of delivered orders summed by purchase date, oldest first."""
    tables = SourceTables(spark, data_dir)
    mart_df = marts.daily_revenue(staging.parse_orders(tables.orders), tables.payments)
    return _write_mart("daily_revenue", mart_df).orderBy(asc_nulls_last("order_date"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention mart: delivered orders with cohort, sequence number and days since the previous order."""
    tables = SourceTables(spark, data_dir)
    mart_df = marts.customer_retention(
        staging.parse_orders(tables.orders), tables.customers
    )
    return _write_mart("customer_retention", mart_df)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived days with interruptions, restarts and retries, and return the revenue mart."""
    folder = new_scratch_path(spark, "warehouse").path
    refresh_with_stops(spark, folder, _restore_archived_deliveries(spark, data_dir))
    marts_snapshot = Warehouse(spark, folder).marts.snapshot()
    mart_df = (
        marts_snapshot.read("daily_revenue")
        if marts_snapshot.tables
        else create_small_df(spark, [], MART_SCHEMAS["daily_revenue"])
    )
    return mart_df.orderBy(asc_nulls_last("order_date"))


def warehouse_freshness(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Return each table's freshness metrics, including source file dates and staleness, after each archived day's run.

    ``prefix`` is prepended to the layer names. It defaults to a unique value, to avoid clashing with a real warehouse.
    """
    folder = new_scratch_path(spark, "warehouse").path
    metric_rows = []
    monitor = FreshnessMonitor(
        spark, folder, f"watched_{uuid.uuid4().hex}_" if prefix is None else prefix
    )
    for delivery in _restore_archived_deliveries(spark, data_dir):
        refresh(
            Warehouse(spark, folder),
            delivery.folder,
            delivery.file_names,
            retries=0,
            run_date=delivery.date,
            log_changes=False,
        )
        metric_rows += [
            (delivery.date, *row) for row in monitor.read(delivery.date).collect()
        ]
    schema = (
        "delivery_date date, table_name string, row_count long, published_on date, oldest_source date,"
        " newest_source date, stale_days int, rows_replaced long"
    )
    return create_small_df(spark, metric_rows, schema)


def erase_persons(
    spark: SparkSession, data_dir: str, inactive_since: str = "2022-07-01"
) -> DataFrame:
    """Build a warehouse, erase the persons who last ordered before ``inactive_since``, and return per-table counts."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.raw.transaction() as txn:
        txn.replace_all(tables.raw)
    staging.rebuild_staging(tables.raw, warehouse.staging, strict=False)
    marts.rebuild_marts(warehouse)
    with temporary_tables():
        report = erase(
            warehouse,
            find_inactive_persons(tables.customers, tables.orders, inactive_since),
        )
    return create_small_df(
        spark,
        report.tables,
        "table_name string, rows_deleted long, rows_changed long, rows_left long",
    )


def _restore_archived_deliveries(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS, **form
) -> list[Delivery]:
    tables = SourceTables(spark, data_dir)
    target_dir = new_scratch_path(spark, "deliveries")
    return restore_deliveries(
        tables.csv_files, tables.csv_records, target_dir, datasets, **form
    )


def _load_every_file(
    spark: SparkSession, data_dir: str, dataset: Dataset, **form
) -> DataFrame:
    warehouse = Warehouse.temporary(spark).initialise()
    for delivery in _restore_archived_deliveries(spark, data_dir, [dataset], **form):
        load_folder(warehouse, delivery.folder, delivery.file_names, [dataset])
    return warehouse.raw.read(dataset.name)


def _write_staging_table(
    spark: SparkSession, name: str, raw_rows: DataFrame
) -> DataFrame:
    layer = Warehouse.temporary(spark).staging
    staging.rebuild_staging({name: raw_rows}, layer)
    return layer.read(name)


def _write_mart(name: str, df: DataFrame) -> DataFrame:
    with Warehouse.temporary(df.sparkSession).marts.transaction() as txn:
        return txn.replace(name, df)

"""Raw-to-staging transformations: select the columns the marts need, cast types and deduplicate."""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tillhouse.errors import InvalidTimestampError
from tillhouse.functions.times import (
    INVALID_TIMESTAMP_MESSAGE,
    parse_time,
    try_parse_time,
)
from tillhouse.operators.skew import HeavyKeyObserver
from tillhouse.plans.lineage import record_origin
from tillhouse.schemas import STAGING_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.buckets import Buckets
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.warehouse import Warehouse

CANCELLED_STATUSES = ("canceled",)


def stage_customers(customers: DataFrame) -> DataFrame:
    """Return distinct accounts with their unique customer ID, city and state. Strings are not normalized."""
    return customers.select(*STAGING_SCHEMAS["customers"].names).distinct()


def stage_orders(orders: DataFrame, strict: bool = True) -> DataFrame:
    """Return distinct orders with a non-null status, including cancelled ones.

    If ``strict``, an unparseable purchase timestamp fails the job.
    """
    return parse_orders(orders, strict).distinct()


def stage_payments(payments: DataFrame) -> DataFrame:
    """Select each payment's order ID, type and amount. Duplicates are kept, as identical vouchers are legitimate."""
    return payments.select(*STAGING_SCHEMAS["payments"].names)


def parse_orders(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Convert raw orders with a status to the staging schema, for analyses that read the raw layer directly.

    The raw layer's primary key already guarantees uniqueness, so no shuffle is needed. Unless ``strict``,
    an unparseable purchase timestamp becomes null.
    """
    parse = parse_time if strict else try_parse_time
    with_status = orders.where(isnotnull("order_status")).select(
        *STAGING_SCHEMAS["orders"].names
    )
    return with_status.withColumn(
        "order_purchase_timestamp", parse("order_purchase_timestamp")
    )


def drop_cancelled(
    orders: DataFrame, statuses: Sequence[str] = CANCELLED_STATUSES
) -> DataFrame:
    """Filter out staged orders whose status exactly matches one of ``statuses``."""
    return orders.where(~col("order_status").isin(list(statuses)))


def rebuild_staging(
    raw_tables: Mapping[str, DataFrame],
    staging: Layer,
    cancelled_statuses: Sequence[str] = (),
    strict: bool = True,
) -> None:
    """Overwrite the staging table of every dataset in ``raw_tables`` in one atomic transaction.

    Orders with a status in ``cancelled_statuses`` are excluded; this does not affect the marts.
    """
    with staging.transaction() as txn:
        _write_staging_tables(txn, raw_tables, cancelled_statuses, strict, {}, None)


def stage_raw_layer(
    warehouse: Warehouse,
    cancelled_statuses: Sequence[str] = (),
    run_date: datetime.date | None = None,
) -> None:
    """Rebuild staging from the warehouse's own raw layer; see :func:`rebuild_staging`.

    Customers and orders keep their raw bucketing and are deduplicated within each bucket. Payments are
    bucketed to match orders, so the revenue mart joins the two without a shuffle.
    """
    snapshot = warehouse.raw.snapshot()
    raw_tables = {name: snapshot.read_bucketed(name) for name in STAGING_SCHEMAS}
    bucket_specs = {
        name: snapshot.tables["orders" if name == "payments" else name].buckets
        for name in STAGING_SCHEMAS
    }
    with warehouse.staging.transaction() as txn:
        _write_staging_tables(
            txn,
            raw_tables,
            cancelled_statuses,
            True,
            bucket_specs,
            snapshot.tables["orders"].stored_rows,
        )
        for name in STAGING_SCHEMAS:
            record_origin(txn, name, run_date, [snapshot.tables[name]])


def _write_staging_tables(
    txn: Transaction,
    raw_tables: Mapping[str, DataFrame],
    cancelled_statuses: Sequence[str],
    strict: bool,
    bucket_specs: Mapping[str, Buckets | None],
    raw_order_count: int | None,
) -> None:
    def write_customers(df: DataFrame, buckets: Buckets | None) -> None:
        txn.replace("customers", stage_customers(df), buckets=buckets)

    def write_orders(df: DataFrame, buckets: Buckets | None) -> None:
        staged = drop_cancelled(stage_orders(df, strict), cancelled_statuses)
        observer = HeavyKeyObserver(
            staged,
            ["customer_id"],
            ["order_id"],
            df.count() if raw_order_count is None else raw_order_count,
        )
        txn.replace("orders", observer.watched, buckets=buckets)
        txn.annotate("orders", account_counts=observer.counts)

    def write_payments(df: DataFrame, buckets: Buckets | None) -> None:
        txn.replace(
            "payments",
            buckets.deal(stage_payments(df)) if buckets else stage_payments(df),
            buckets=buckets,
        )

    writers = {
        "customers": write_customers,
        "orders": write_orders,
        "payments": write_payments,
    }
    try:
        run_concurrently(
            *(
                partial(writers[name], df, bucket_specs.get(name))
                for name, df in raw_tables.items()
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        _, marker, details = str(error).partition(INVALID_TIMESTAMP_MESSAGE)
        if not marker:
            raise
        invalid_value = details.partition(" SQLSTATE")[0]
        raise InvalidTimestampError(
            f"an order with a status has the unreadable purchase time {invalid_value}"
        ) from error

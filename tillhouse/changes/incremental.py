"""Tables that are built once from the raw layer and then maintained incrementally.

Each class stores its tables in one layer and commits a batch's changes to all of them atomically with
the batch id. An interrupted batch has no effect, and a replayed batch is skipped.
Batch ids must be strictly increasing until ``build`` runs a full refresh from the raw tables.

Each table's files are clustered by its lookup key, and the rows affected by a batch are read only
once. A small batch therefore scans a small fraction of a large table, and a large batch
still shuffles and writes only the affected rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from tillhouse.changes.merging import (
    RowDelta,
    insert_new_updates,
    with_null_version,
    upsert_latest,
)
from tillhouse.changes.renumbering import (
    get_delivered_orders,
    update_retention_tables,
    build_retention_mart,
)
from tillhouse.schemas import (
    CUSTOMERS,
    DATE,
    LONG,
    MART_SCHEMAS,
    ORDERS,
    PERSON_KEY,
    STAGING_SCHEMAS,
    TOTAL,
    Dataset,
    schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Views
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, materialize, temporary_tables

# The revenue mart's columns, plus the two counts needed to retract a payment from the aggregate.
REVENUE_TOTALS_SCHEMA = schema(
    order_date=DATE, daily_revenue=TOTAL, payment_count=LONG, amount_count=LONG
)

_CLUSTERING_KEYS = {
    "orders": "order_id",
    "payments": "order_id",
    "customers": "customer_id",
    "deliveries": "customer_id",
    "customer_retention": "person_day",
    "day_ends": PERSON_KEY,
}

# Columns that the marts need from the previous version of an updated row.
_TRACKED_COLUMNS = {
    "orders": STAGING_SCHEMAS["orders"].names,
    "customers": ["customer_id", PERSON_KEY],
}


@dataclass(frozen=True)
class IncrementalOrders:
    """Maintains the raw orders by upserting from their change feed instead of reloading them."""

    layer: Layer

    def build(self, raw_orders: DataFrame) -> None:
        self.layer.start_over(
            {"orders": with_null_version(raw_orders)}, _CLUSTERING_KEYS
        )

    def apply(self, batch_id: int, order_updates: DataFrame) -> bool:
        """Apply a batch idempotently. Updates with a null order id are quarantined in ``set_aside``."""

        def process_batch(txn: Transaction) -> None:
            txn.create("set_aside", order_updates.schema, cluster_by="update_id")
            null_key_updates = order_updates.where("order_id IS NULL")
            orders = txn.read("orders", order_updates.select("order_id"))
            quarantined = txn.read("set_aside", null_key_updates.select("update_id"))
            run_concurrently(
                lambda: upsert_latest(txn, ORDERS, order_updates, orders),
                lambda: insert_new_updates(
                    txn, "set_aside", null_key_updates, quarantined
                ),
            )

        return self.layer.apply_once(batch_id, process_batch)

    def read(self) -> DataFrame:
        return self.layer.read("orders").select(*ORDERS.columns, "last_update_id")


@dataclass(frozen=True)
class IncrementalRevenue:
    """Maintains the revenue mart from late-arriving payments and order corrections."""

    layer: Layer

    def build(self, raw_orders: DataFrame, raw_payments: DataFrame) -> None:
        self.layer.start_over(
            _build_revenue_tables(raw_orders, raw_payments), _CLUSTERING_KEYS
        )

    def apply(
        self, batch_id: int, order_updates: DataFrame, payment_updates: DataFrame
    ) -> bool:
        """Apply a batch idempotently.

        Only affected orders are recomputed: their previous revenue is subtracted from their old
        purchase dates, and their current revenue is added to their new ones.
        """

        def process_batch(txn: Transaction) -> None:
            _restate_revenue(
                txn, *_merge_orders_and_payments(txn, order_updates, payment_updates)
            )

        return self.layer.apply_once(batch_id, process_batch)

    def read(self) -> DataFrame:
        return self.layer.read("daily_revenue").select(
            *MART_SCHEMAS["daily_revenue"].names
        )


@dataclass(frozen=True)
class IncrementalRetention:
    """Maintains the retention mart from order and account corrections."""

    layer: Layer

    def build(self, raw_orders: DataFrame, raw_customers: DataFrame) -> None:
        with temporary_tables():
            self.layer.start_over(
                _build_retention_tables(raw_orders, raw_customers), _CLUSTERING_KEYS
            )

    def apply(
        self, batch_id: int, order_updates: DataFrame, customer_updates: DataFrame
    ) -> bool:
        """Apply a batch idempotently, renumbering each affected person's orders from the earliest change onward."""

        def process_batch(txn: Transaction) -> None:
            order_delta, account_delta = run_concurrently(
                lambda: _merge(txn, ORDERS, order_updates),
                lambda: _merge(txn, CUSTOMERS, customer_updates),
            )
            update_retention_tables(txn, order_delta, account_delta)

        return self.layer.apply_once(batch_id, process_batch)

    def read(self) -> DataFrame:
        return self.layer.read("customer_retention").select(
            *MART_SCHEMAS["customer_retention"].names
        )

    def purchase_days(self) -> DataFrame:
        """Return an end-of-day snapshot per person and purchase date. Orders with a null date are sequenced last."""
        snapshot_cols = (
            "cohort_month",
            "order_seq_num AS orders_so_far",
            "order_id AS last_order_id",
        )
        return self.layer.read("day_ends").selectExpr(
            PERSON_KEY, "purchase_date", *snapshot_cols
        )


@dataclass(frozen=True)
class IncrementalMarts:
    """Maintains both marts from all three change feeds, with one atomic commit per batch."""

    layer: Layer

    def register(self, schema_name: str = "marts") -> None:
        """Register both marts as catalog views that reflect all later builds and batches from any writer."""
        self.layer.register(Views(schema_name, MART_SCHEMAS, only_declared=True))

    def build(
        self, raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame
    ) -> None:
        with temporary_tables():
            tables = _build_revenue_tables(
                raw_orders, raw_payments
            ) | _build_retention_tables(raw_orders, raw_customers)
            self.layer.start_over(tables, _CLUSTERING_KEYS)

    def apply(
        self,
        batch_id: int,
        customer_updates: DataFrame,
        order_updates: DataFrame,
        payment_updates: DataFrame,
    ) -> bool:
        """Apply a batch idempotently."""

        def process_batch(txn: Transaction) -> None:
            (order_delta, existing_orders, payment_delta), account_delta = (
                run_concurrently(
                    lambda: _merge_orders_and_payments(
                        txn, order_updates, payment_updates
                    ),
                    lambda: _merge(txn, CUSTOMERS, customer_updates),
                )
            )
            run_concurrently(
                lambda: _restate_revenue(
                    txn, order_delta, existing_orders, payment_delta
                ),
                lambda: update_retention_tables(txn, order_delta, account_delta),
            )

        return self.layer.apply_once(batch_id, process_batch)


def get_delivered_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Return each delivered order's id and the purchase date that its payments are attributed to."""
    return get_delivered_orders(raw_orders).select(
        "order_id", to_date("order_purchase_timestamp").alias("order_date")
    )


def compute_revenue_totals(order_dates: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments by the dates from :func:`get_delivered_order_dates`, matching ``REVENUE_TOTALS_SCHEMA``."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("daily_revenue"),
        count("*").alias("payment_count"),
        count("payment_value").alias("amount_count"),
    )
    return _sum_by_date(order_dates.join(payment_totals, "order_id"))


def apply_revenue_delta(txn: Transaction, delta: DataFrame) -> None:
    """Add a possibly negative delta to the ``daily_revenue`` table, dropping dates with no remaining payments.

    The mart has only one row per day, so it is overwritten in full. Dates outside the delta are not recomputed.
    """
    totals = _sum_by_date(txn.read("daily_revenue").union(delta))
    txn.replace("daily_revenue", totals.where("payment_count > 0"))


def _build_revenue_tables(
    raw_orders: DataFrame, raw_payments: DataFrame
) -> dict[str, DataFrame]:
    return {
        "orders": with_null_version(raw_orders),
        "payments": raw_payments.withColumn("update_id", lit(None).cast(LONG)),
        "daily_revenue": compute_revenue_totals(
            get_delivered_order_dates(raw_orders), raw_payments
        ),
    }


def _build_retention_tables(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> dict[str, DataFrame]:
    mart, last_daily_orders = build_retention_mart(raw_orders, raw_customers)
    return {
        "orders": with_null_version(raw_orders),
        "customers": with_null_version(raw_customers),
        "deliveries": get_delivered_orders(raw_orders),
        "customer_retention": mart,
        "day_ends": last_daily_orders,
    }


def _read_current_versions(
    txn: Transaction, table_name: str, keys: DataFrame
) -> DataFrame:
    return materialize(
        txn.read(table_name, keys).select(
            *_TRACKED_COLUMNS[table_name], "last_update_id", "last_changed_at"
        ),
        COMPRESSION_OPTIONS,
    )


def _merge(txn: Transaction, dataset: Dataset, updates: DataFrame) -> RowDelta:
    return upsert_latest(
        txn,
        dataset,
        updates,
        _read_current_versions(txn, dataset.name, updates.select(dataset.key)),
    )


def _merge_orders_and_payments(
    txn: Transaction, order_updates: DataFrame, payment_updates: DataFrame
) -> tuple[RowDelta, DataFrame, RowDelta]:
    """Merge both feeds. Return the order delta, the affected orders before the merge, and their old and new payments."""
    affected_keys = (
        order_updates.select("order_id")
        .dropna()
        .union(payment_updates.select("order_id"))
    )

    def merge_orders() -> tuple[RowDelta, DataFrame]:
        existing = _read_current_versions(txn, "orders", affected_keys)
        return upsert_latest(txn, ORDERS, order_updates, existing), existing

    def merge_payments() -> RowDelta:
        # Duplicates of an update share its order id, so these rows are enough to deduplicate against.
        existing = materialize(txn.read("payments", affected_keys), COMPRESSION_OPTIONS)
        return RowDelta(
            existing,
            existing.unionByName(
                insert_new_updates(txn, "payments", payment_updates, existing)
            ),
        )

    (order_delta, existing_orders), payment_delta = run_concurrently(
        merge_orders, merge_payments
    )
    return order_delta, existing_orders, payment_delta


def _restate_revenue(
    txn: Transaction,
    order_delta: RowDelta,
    existing_orders: DataFrame,
    payment_delta: RowDelta,
) -> None:
    current_orders = existing_orders.join(
        order_delta.after.select("order_id"), "order_id", "anti"
    ).unionByName(order_delta.after)
    old_totals = compute_revenue_totals(
        get_delivered_order_dates(existing_orders), payment_delta.before
    )
    new_totals = compute_revenue_totals(
        get_delivered_order_dates(current_orders), payment_delta.after
    )
    apply_revenue_delta(
        txn,
        new_totals.union(
            old_totals.select(
                "order_date", *(-col(name) for name in REVENUE_TOTALS_SCHEMA.names[1:])
            )
        ),
    )


def _sum_by_date(totals: DataFrame) -> DataFrame:
    return totals.groupBy("order_date").agg(
        expr("IF(sum(amount_count) > 0, sum(daily_revenue), NULL)")
        .cast(TOTAL)
        .alias("daily_revenue"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("amount_count").alias("amount_count"),
    )

"""Incrementally update the retention mart by resequencing each person's orders from their earliest changed day.

The mart is clustered by person and day, and the ``day_ends`` table holds the last order of each person-day. A batch
reads ``day_ends`` for the affected persons (at most one row per calendar day), then only the days that end at or
after a change. Appending an order to a high-volume account therefore reads none of that account's mart rows and
writes one, regardless of the length of its history.

Each day's starting sequence number is derived from ``day_ends`` and the changes alone. When an old order of such an
account changes, its later days are resequenced in parallel, and each of their rows is shuffled and written once.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.changes.merging import RowDelta
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.operators.ordered import (
    OrderedGroups,
    lead_row,
    min_before,
    lag_row,
    row_number,
)
from tillhouse.plans.marts import filter_delivered, join_accounts
from tillhouse.plans.staging import parse_orders
from tillhouse.schemas import PERSON_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import Transaction
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, materialize

_PURCHASE_TIMESTAMP = "order_purchase_timestamp"
_DELIVERY_COLUMNS = ["order_id", "customer_id", _PURCHASE_TIMESTAMP]
_PERSON_DAY_KEYS = [PERSON_KEY, "purchase_date"]
# Columns stored for the last order of each day.
_SEQUENCE_COLUMNS = ["order_seq_num", "cohort_month", "order_id", _PURCHASE_TIMESTAMP]

# Hash collisions are harmless: the colliding days are just read together.
_PERSON_DAY_HASH = f"xxhash64({PERSON_KEY}, purchase_date) AS person_day"


def get_delivered_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the order ID, customer ID and purchase timestamp of each delivered order."""
    return filter_delivered(parse_orders(raw_orders)).select(*_DELIVERY_COLUMNS)


def build_retention_mart(
    raw_orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the retention mart in its storage schema, and the ``day_ends`` table.

    The mart includes each order's purchase timestamp so that later changes can be placed in the sequence. The window
    that numbers the orders also flags the last order of each day, so ``day_ends`` needs no extra shuffle.
    """
    purchases = join_accounts(
        get_delivered_orders(raw_orders), customers, [PERSON_KEY]
    ).drop("customer_id")
    dated_purchases = materialize(purchases, COMPRESSION_OPTIONS).withColumn(
        "purchase_date", to_date(_PURCHASE_TIMESTAMP)
    )
    histories = OrderedGroups.of(
        dated_purchases, [PERSON_KEY], [_PURCHASE_TIMESTAMP, "order_id"]
    ).with_columns(
        order_seq_num=row_number(),
        before=lag_row("purchase_date"),
        after=lead_row("purchase_date"),
        first_date=min_before("purchase_date"),
    )
    cohort_month = month_start(coalesce("first_date", "purchase_date"))
    sequenced = histories.rows.withColumns(
        {
            "cohort_month": cohort_month,
            "prev_purchase_date": col("before.purchase_date"),
        }
    )
    is_last_of_day = "after IS NULL OR after.purchase_date IS DISTINCT FROM purchase_date AS ends_day"
    sequenced = materialize(
        sequenced.selectExpr(
            *_PERSON_DAY_KEYS, *_SEQUENCE_COLUMNS, "prev_purchase_date", is_last_of_day
        ),
        COMPRESSION_OPTIONS,
    )
    return _to_mart_rows(sequenced), sequenced.where("ends_day").select(
        *_PERSON_DAY_KEYS, *_SEQUENCE_COLUMNS
    )


def day_ends(sequenced: DataFrame) -> DataFrame:
    """Return the order with the highest sequence number for each person and purchase date."""
    return (
        sequenced.groupBy(*_PERSON_DAY_KEYS)
        .agg(F.max(struct(*_SEQUENCE_COLUMNS)).alias("last"))
        .select(*_PERSON_DAY_KEYS, "last.*")
    )


def update_retention_tables(
    transaction: Transaction, order_delta: RowDelta, account_delta: RowDelta
) -> None:
    """Bring ``deliveries``, ``customer_retention`` and ``day_ends`` in line with changed orders and customers."""
    delivery_delta = RowDelta(
        get_delivered_orders(order_delta.before),
        get_delivered_orders(order_delta.after),
    )
    delivery_changes, account_changes = run_concurrently(
        lambda: materialize(
            delivery_delta.differences(*_DELIVERY_COLUMNS), COMPRESSION_OPTIONS
        ),
        lambda: materialize(
            account_delta.differences("customer_id", PERSON_KEY), COMPRESSION_OPTIONS
        ),
    )
    # When an account is reassigned, its unchanged orders are deleted for the old person and inserted for the new one.
    old_and_new_flags = explode(lit([False, True])).alias("is_new")
    reassigned_orders = transaction.read(
        "deliveries", account_changes.select("customer_id")
    )
    reassigned_orders = reassigned_orders.join(
        delivery_changes.select("order_id"), "order_id", "anti"
    )
    affected_orders = delivery_changes.unionByName(
        reassigned_orders.select("*", old_and_new_flags)
    )
    unchanged_accounts = transaction.read_at_least(
        "customers", delivery_changes.select("customer_id")
    )
    unchanged_accounts = unchanged_accounts.join(
        account_changes, "customer_id", "anti"
    ).select("customer_id", PERSON_KEY, old_and_new_flags)
    added = delivery_changes.where("is_new")
    removed = delivery_changes.where("NOT is_new")
    max_rows = transaction.tables["orders"].stored_rows
    order_changes = salted_join(
        affected_orders,
        unchanged_accounts.union(account_changes),
        ["customer_id", "is_new"],
        ["order_id"],
        at_most=max_rows,
    )
    run_concurrently(
        lambda: transaction.upsert(
            "deliveries", added, ["customer_id", "order_id"], remove=removed
        ),
        lambda: _resequence_orders(
            transaction,
            materialize(order_changes.drop("customer_id"), COMPRESSION_OPTIONS),
        ),
    )


def _resequence_orders(transaction: Transaction, order_changes: DataFrame) -> None:
    """Rewrite the mart from each person's earliest change. Rows with ``is_new`` are inserts; the rest are deletes."""
    order_changes = order_changes.withColumns(
        {
            "purchase_date": to_date(_PURCHASE_TIMESTAMP),
            "copies": expr("IF(is_new, 1, -1)"),
        }
    )
    observation = Observation()
    affected_days = _get_affected_days(
        transaction.read_at_least("day_ends", order_changes.select(PERSON_KEY)),
        order_changes,
    )
    affected_days = materialize(
        affected_days.observe(
            observation, expr("coalesce(max(had + moves), 0) AS rows")
        ),
        COMPRESSION_OPTIONS,
    )
    max_rows_per_day = observation.get["rows"]

    days_to_rewrite = affected_days.where("had > 0 AND is_reopened").selectExpr(
        _PERSON_DAY_HASH, *_PERSON_DAY_KEYS
    )
    existing_orders = transaction.read_at_least(
        "customer_retention", days_to_rewrite.select("person_day")
    ).withColumn("copies", lit(1))
    # Wrap the join keys in a struct so that the join is null-safe for both person and date.
    day_key = struct(*_PERSON_DAY_KEYS).alias("day")
    day_offsets = affected_days.select(
        day_key, "cohort_month", "orders_before", "date_before", "is_reopened"
    )
    sources = (existing_orders, False), (order_changes, True)
    orders = union_all(
        df.select(
            day_key,
            _PURCHASE_TIMESTAMP,
            "order_id",
            "copies",
            lit(is_change).alias("moves"),
        )
        for df, is_change in sources
    )
    # A sort-merge join leaves the rows partitioned by day, which the aggregation and the window then reuse.
    orders = salted_join(
        orders,
        day_offsets.hint("merge"),
        ["day"],
        ["order_id"],
        at_most=max_rows_per_day,
    )
    # The read may also return existing rows of append-only days, which ``orders_before`` already counts.
    orders = orders.where("moves OR is_reopened")
    orders = orders.groupBy(*day_offsets.columns, _PURCHASE_TIMESTAMP, "order_id").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    orders = orders.withColumn("copies", explode(array_repeat(lit(1), "copies")))
    daily_groups = OrderedGroups.of(
        orders, ["day"], [_PURCHASE_TIMESTAMP, "order_id"], max_rows_per_day
    ).with_columns(number=row_number())
    sequenced = daily_groups.rows.selectExpr(
        "*",
        "day.*",
        "orders_before + number AS order_seq_num",
        "IF(number = 1, date_before, day.purchase_date) AS prev_purchase_date",
    )
    deleted_keys = order_changes.where("NOT is_new").selectExpr(
        "order_id", _PERSON_DAY_HASH
    )
    upserted = transaction.upsert(
        "customer_retention",
        _to_mart_rows(sequenced),
        ["person_day", "order_id"],
        deleted_keys,
        days_to_rewrite,
    )
    stale_day_keys = affected_days.where("had > 0").select(*_PERSON_DAY_KEYS)
    transaction.upsert(
        "day_ends",
        day_ends(upserted),
        _PERSON_DAY_KEYS,
        remove=stale_day_keys,
        replaces=stale_day_keys,
    )


def _get_affected_days(
    last_daily_orders: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Return each person's days from their earliest change onward, with the starting state for resequencing each day.

    ``had`` counts a day's existing orders and ``moves`` its changes. Unless ``is_reopened`` is set, the day is
    append-only: existing rows are unchanged and new orders are numbered after them. A person has at most one row per
    calendar day, so a plain window is safe from skew.
    """
    last_daily_orders = last_daily_orders.selectExpr(
        *_PERSON_DAY_KEYS, "order_seq_num", f"{_PURCHASE_TIMESTAMP} AS ended_at"
    )
    order_changes = order_changes.select(
        *_PERSON_DAY_KEYS, _PURCHASE_TIMESTAMP, "copies"
    )
    agg_exprs = (
        "max(order_seq_num) AS last_number",
        "count(copies) AS moves",
        "coalesce(sum(copies), 0) AS gained",
        f"coalesce(min({_PURCHASE_TIMESTAMP}) > max(ended_at), false) AS only_extended",
    )
    daily_stats = (
        union_all([last_daily_orders, order_changes])
        .groupBy(*_PERSON_DAY_KEYS)
        .agg(*map(expr, agg_exprs))
    )

    person_window = Window.partitionBy(PERSON_KEY).orderBy(
        asc_nulls_last("purchase_date")
    )
    preceding_days = person_window.rowsBetween(Window.unboundedPreceding, -1)
    existing_count = coalesce(
        col("last_number")
        - coalesce(F.max("last_number").over(preceding_days), lit(0)),
        lit(0),
    )
    has_prior_change = coalesce(F.sum("moves").over(preceding_days), lit(0)) > 0
    daily_stats = daily_stats.withColumns(
        {
            "had": existing_count,
            "is_reopened": has_prior_change | expr("moves > 0 AND NOT only_extended"),
        }
    )
    active_date = expr("IF(had + gained > 0, purchase_date, NULL)")
    unchanged_count = expr("IF(is_reopened, 0, had)")
    return daily_stats.select(
        *_PERSON_DAY_KEYS,
        "had",
        "moves",
        "is_reopened",
        month_start(
            coalesce(F.min(active_date).over(preceding_days), "purchase_date")
        ).alias("cohort_month"),
        (
            coalesce(F.sum(expr("had + gained")).over(preceding_days), lit(0))
            + unchanged_count
        ).alias("orders_before"),
        when(unchanged_count > 0, col("purchase_date"))
        .otherwise(F.max(active_date).over(preceding_days))
        .alias("date_before"),
    ).where("moves > 0 OR is_reopened")


def _to_mart_rows(sequenced: DataFrame) -> DataFrame:
    return sequenced.selectExpr(
        "cohort_month",
        PERSON_KEY,
        "datediff(purchase_date, prev_purchase_date) AS days_since_prev_order",
        "order_id",
        "order_seq_num",
        "prev_purchase_date",
        "purchase_date",
        _PURCHASE_TIMESTAMP,
        _PERSON_DAY_HASH,
    )

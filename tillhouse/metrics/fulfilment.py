"""Order fulfilment metrics. These require raw orders because staging drops the post-purchase timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    floor,
    isnotnull,
    struct,
    to_date,
)

from tillhouse.functions.numbers import to_money, safe_divide
from tillhouse.functions.times import (
    month_start,
    seconds_between,
    try_parse_date,
    try_parse_time,
)
from tillhouse.metrics.facts import (
    filter_identified_accounts,
    aggregate_order_totals,
    with_account_columns,
)
from tillhouse.operators.calendars import (
    fill_periods,
    cumulative_window,
    whole_series_window,
)
from tillhouse.operators.percentiles import summarise_histogram
from tillhouse.plans.marts import filter_delivered, join_accounts
from tillhouse.schemas import DELIVERED, PERSON_KEY
from tillhouse.sources.scratch import materialize

# Orders in these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def parse_order_timelines(raw_orders: DataFrame) -> DataFrame:
    """Parse the timestamps and dates of orders with a non-null status. Unparseable values become null."""
    parsed_orders = raw_orders.where("order_status IS NOT NULL").select(
        "order_id",
        "customer_id",
        "order_status",
        try_parse_time("order_purchase_timestamp").alias("purchased_at"),
        try_parse_time("order_approved_at").alias("approved_at"),
        try_parse_time("order_delivered_carrier_date").alias("shipped_at"),
        try_parse_time("order_delivered_customer_date").alias("delivered_at"),
        try_parse_date("order_estimated_delivery_date").alias("promised_date"),
    )
    purchase_date = to_date("purchased_at")
    delivery_date = to_date("delivered_at")
    return parsed_orders.withColumns(
        {
            "purchase_date": purchase_date,
            "purchase_month": month_start(purchase_date),
            "delivery_date": delivery_date,
            "delivery_days": datediff(delivery_date, purchase_date),
        }
    )


def completed_deliveries(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the timeline and customer state of delivered orders where ``delivered_at >= purchased_at``."""
    delivered_orders = with_account_columns(
        filter_delivered(parse_order_timelines(raw_orders)), customers, "customer_state"
    )
    return delivered_orders.where("delivered_at >= purchased_at")


def build_order_facts(
    raw_orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one denormalized row per order with a status: customer, state, payment totals and days to delivery.

    The main payment type is that of the largest payment, with ties broken by type ascending, nulls last.
    """
    main_payment_type = expr(
        "min_by(payment_type, struct(-payment_value, payment_type IS NULL, payment_type))"
        " FILTER (WHERE payment_value IS NOT NULL) AS main_payment_type"
    )
    enriched_orders = with_account_columns(
        parse_order_timelines(raw_orders), customers, PERSON_KEY, "customer_state"
    )
    return enriched_orders.join(
        aggregate_order_totals(payments, main_payment_type), "order_id", "left"
    ).select(
        "order_id",
        "order_status",
        "purchase_date",
        "purchase_month",
        PERSON_KEY,
        "customer_state",
        expr("coalesce(payment_count, 0) AS payment_count"),
        to_money("order_value").alias("order_value"),
        "main_payment_type",
        "delivery_days",
    )


def monthly_funnel(raw_orders: DataFrame) -> DataFrame:
    """Count the orders that reached each step, per purchase month. A step's timestamp implies all earlier steps."""
    counts = (
        parse_order_timelines(raw_orders)
        .groupBy("purchase_month")
        .agg(
            count("*").alias("order_count"),
            count(coalesce("delivered_at", "shipped_at", "approved_at")).alias(
                "reached_approval"
            ),
            count(coalesce("delivered_at", "shipped_at")).alias("reached_carrier"),
            count("delivered_at").alias("reached_customer"),
            expr(f"count_if(order_status = '{DELIVERED}') AS status_delivered"),
            expr("count_if(order_status = 'canceled') AS status_canceled"),
        )
    )
    return counts.withColumn(
        "delivered_share", safe_divide("status_delivered", "order_count")
    )


def delivery_times(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise days to delivery per purchase month and state, with the late share of orders with a promised date."""
    group_keys = ["purchase_month", "customer_state"]
    histogram = (
        completed_deliveries(raw_orders, customers)
        .groupBy(*group_keys, "delivery_days")
        .agg(
            count("*").alias("order_count"),
            count("promised_date").alias("promised"),
            expr("count_if(delivery_date > promised_date) AS late"),
        )
    )
    percentiles = {"p50_days": 50, "p95_days": 95}
    late_share = safe_divide(F.sum("late"), F.sum("promised")).alias("late_share")
    summary = summarise_histogram(
        histogram, group_keys, "delivery_days", "order_count", percentiles, late_share
    )
    return summary.withColumnRenamed("mean", "mean_days")


def step_durations(raw_orders: DataFrame) -> DataFrame:
    """Summarise the whole hours delivered orders spent in the approval, carrier and delivery steps, per purchase month.

    An order counts towards a step only if both timestamps are non-null and in chronological order.
    """
    steps = {
        "approval": ("purchased_at", "approved_at"),
        "carrier": ("approved_at", "shipped_at"),
        "delivery": ("shipped_at", "delivered_at"),
    }
    duration_columns = (
        floor(seconds_between(*bounds) / 3_600).cast("int").alias(step)
        for step, bounds in steps.items()
    )
    group_keys = ["purchase_month", "step"]
    histogram = (
        filter_delivered(parse_order_timelines(raw_orders))
        .select("purchase_month", *duration_columns)
        .unpivot("purchase_month", list(steps), "step", "hours")
        .where("hours >= 0 AND purchase_month IS NOT NULL")
        .groupBy(*group_keys, "hours")
        .agg(count("*").alias("order_count"))
    )
    summary = summarise_histogram(
        histogram,
        group_keys,
        "hours",
        "order_count",
        {"p50_hours": 50, "p95_hours": 95},
    )
    return summary.withColumnRenamed("mean", "mean_hours")


def repeat_rate_by_first_delivery(
    raw_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the share of customers who buy again within 90 days after their first delivery, by its timeliness.

    Earlier repeat purchases do not count, as the customer did not yet know whether the order would be on time.
    Customers whose first purchase has no delivery date, or under 90 days of data after delivery, are excluded.
    """
    timeliness = expr("""CASE
            WHEN delivery_date <= promised_date THEN 'on_time'
            WHEN delivery_date <= promised_date + 7 THEN 'up_to_a_week_late'
            WHEN delivery_date > promised_date THEN 'over_a_week_late'
            ELSE 'unknown'
        END""")
    purchased = join_accounts(
        filter_delivered(parse_order_timelines(raw_orders)),
        filter_identified_accounts(customers),
        [PERSON_KEY],
    )
    first_order = F.min(
        struct(
            "purchased_at",
            "order_id",
            "delivery_date",
            timeliness.alias("first_delivery"),
        )
    )
    daily_purchases = (
        purchased.where("purchased_at IS NOT NULL")
        .groupBy(PERSON_KEY, "purchase_date")
        .agg(first_order.alias("first"))
    )
    # Aggregating by day first limits each collected list to one entry per date, even for the most active customer.
    customer_history = daily_purchases.groupBy(PERSON_KEY).agg(
        F.min("first").alias("first"), collect_list("purchase_date").alias("dates")
    )
    repeat_counts = materialize(
        customer_history.groupBy("first.first_delivery", "first.delivery_date").agg(
            count("*").alias("customers"),
            expr(
                "count_if(exists(dates, day -> datediff(day, first.delivery_date) BETWEEN 1 AND 90)) AS repeaters"
            ),
            F.max(array_max("dates")).alias("last_date"),
        )
    )
    return (
        repeat_counts.where(
            datediff(repeat_counts.agg(F.max("last_date")).scalar(), "delivery_date")
            >= 90
        )
        .groupBy("first_delivery")
        .agg(
            F.sum("customers").alias("customers"), F.sum("repeaters").alias("repeaters")
        )
        .withColumn("repeat_rate", safe_divide("repeaters", "customers"))
    )


def daily_backlog(raw_orders: DataFrame) -> DataFrame:
    """Return daily counts of open (purchased but undelivered) orders and of those past their promised date.

    Abandoned orders and delivered orders without a delivery date are excluded. Each order emits deltas
    only on the dates it opens, becomes overdue and closes; running sums turn these into daily counts.
    """
    eligible_orders = parse_order_timelines(raw_orders).where(
        isnotnull("purchase_date")
        & ~col("order_status").isin(*ABANDONED_STATUSES)
        & expr(f"order_status != '{DELIVERED}' OR delivery_date IS NOT NULL")
    )
    intervals = eligible_orders.selectExpr(
        "purchase_date",
        "delivery_date",
        "IF(promised_date IS NULL, NULL, greatest(purchase_date, date_add(promised_date, 1))) AS overdue_date",
    ).withColumns(
        {
            "opens": expr("CAST(coalesce(purchase_date < delivery_date, true) AS INT)"),
            "runs_late": expr(
                "CAST(coalesce(overdue_date < delivery_date, overdue_date IS NOT NULL) AS INT)"
            ),
        }
    )
    deltas = intervals.selectExpr("""stack(3,
            purchase_date, 1, opens, 0,
            overdue_date, 0, 0, runs_late,
            delivery_date, 0, -opens, -runs_late
        ) AS (backlog_date, bought, open, overdue)""")
    daily_deltas = (
        deltas.where(
            "backlog_date IS NOT NULL AND (bought != 0 OR open != 0 OR overdue != 0)"
        )
        .groupBy("backlog_date")
        .agg(*(F.sum(name).alias(name) for name in ("bought", "open", "overdue")))
    )
    latest_date = F.max(expr("IF(bought > 0, backlog_date, NULL)")).over(
        whole_series_window()
    )
    return fill_periods(daily_deltas, "backlog_date", "day", until=latest_date).select(
        "backlog_date",
        F.sum("open").over(cumulative_window("backlog_date")).alias("open_orders"),
        F.sum("overdue")
        .over(cumulative_window("backlog_date"))
        .alias("overdue_orders"),
    )

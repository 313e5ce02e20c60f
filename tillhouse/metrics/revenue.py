"""Revenue metrics by time, location and payment method. Only sales are included; null amounts are treated as zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    dayofweek,
    desc,
    expr,
    first,
    grouping,
    hour,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    weekday,
    when,
)

from tillhouse.functions.numbers import to_money, sum_money, safe_divide
from tillhouse.functions.times import month_start
from tillhouse.metrics.facts import (
    get_paid_sales,
    get_sales,
    with_account_columns,
    with_order_value,
)
from tillhouse.operators.calendars import (
    fill_periods,
    cumulative_window,
    whole_series_window,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans.marts import join_accounts
from tillhouse.schemas import PERSON_KEY

MAX_INSTALLMENTS = 120


def fill_revenue_dates(mart: DataFrame) -> DataFrame:
    """Return the daily revenue mart with missing dates between its first and last filled with zero revenue."""
    daily_revenue = mart.where("order_date IS NOT NULL").select(
        "order_date", to_money("daily_revenue").alias("revenue")
    )
    return fill_periods(daily_revenue, "order_date", "day")


def daily_trend(mart: DataFrame) -> DataFrame:
    """Return daily revenue with 7-day and 28-day moving averages, and month-to-date and running totals."""
    date_window = Window.orderBy("order_date")

    def moving_average(days: int) -> Column:
        rolling_sum = col("running_total") - lag("running_total", days, 0).over(
            date_window
        )
        return safe_divide(
            rolling_sum, least(row_number().over(date_window), lit(days))
        )

    totals = fill_revenue_dates(mart).withColumns(
        {
            "month_to_date": to_money(
                F.sum("revenue").over(
                    cumulative_window("order_date", [month_start("order_date")])
                )
            ),
            "running_total": to_money(
                F.sum("revenue").over(cumulative_window("order_date"))
            ),
        }
    )
    moving_averages = (moving_average(days).alias(f"avg_{days}d") for days in (7, 28))
    return totals.select(
        "order_date", "revenue", *moving_averages, "month_to_date", "running_total"
    )


def detect_anomalies(mart: DataFrame, weeks: int = 8, factor: int = 2) -> DataFrame:
    """Return days with revenue above ``baseline * factor`` (spike) or below ``baseline / factor`` (drop).

    The baseline is the median for the same weekday over the preceding ``weeks``. A day is evaluated
    only if it has that much history and its baseline is positive.
    """
    weekday_window = (
        Window.partitionBy(dayofweek("order_date"))
        .orderBy("order_date")
        .rowsBetween(-weeks, -1)
    )
    with_history = fill_revenue_dates(mart).withColumn(
        "usual", sort_array(collect_list("revenue").over(weekday_window))
    )
    median_expr = f"CAST((usual[{(weeks - 1) // 2}] + usual[{weeks // 2}]) * 0.5 AS DECIMAL(21,3))"
    with_baseline = with_history.selectExpr(
        "order_date",
        "revenue",
        f"IF(size(usual) = {weeks}, {median_expr}, NULL) AS baseline",
    )
    anomaly_expr = f"CASE WHEN revenue > baseline * {factor} THEN 'spike' WHEN revenue * {factor} < baseline THEN 'drop' END"
    return with_baseline.withColumn("kind", expr(anomaly_expr)).where(
        "baseline > 0 AND kind IS NOT NULL"
    )


def monthly_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return monthly revenue, paid order count and average order value, with month-over-month and year-over-year growth.

    Growth is null if the comparison month is missing or has no revenue.
    """
    monthly_totals = (
        get_paid_sales(orders, payments)
        .groupBy("purchase_month")
        .agg(sum_money("order_value").alias("revenue"), count("*").alias("order_count"))
    )
    month_window = Window.orderBy(
        expr("year(purchase_month) * 12 + month(purchase_month)")
    )

    def growth_rate(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return safe_divide(col("revenue") - prior_revenue, prior_revenue)

    return monthly_totals.withColumns(
        {
            "avg_order_value": safe_divide("revenue", "order_count"),
            "growth_month": growth_rate(1),
            "growth_year": growth_rate(12),
        }
    )


def by_hour_of_week(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return paid order count, revenue and share of orders by weekday (1 is Monday) and hour."""
    hourly_totals = (
        get_paid_sales(orders, payments)
        .groupBy(
            (weekday("purchase_date") + 1).alias("weekday"),
            hour("purchased_at").alias("hour"),
        )
        .agg(count("*").alias("order_count"), sum_money("order_value").alias("revenue"))
    )
    return hourly_totals.withColumn(
        "order_share",
        safe_divide("order_count", F.sum("order_count").over(whole_series_window())),
    )


def cube(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue, payment count and distinct orders by month, state and payment type, with all subtotals.

    ``summed_over`` is a grouping ID bitmask (4 = month, 2 = state, 1 = type) that distinguishes a
    subtotal from a real null. An order has one month and state but may have several payment types,
    so payments are pre-aggregated per order, both by type and across all types. Order counts are then
    additive, and the cube runs on a small aggregate instead of computing eight distinct counts.
    """
    order_payments = payments.groupingSets(
        [["order_id", "payment_type"], ["order_id"]], "order_id", "payment_type"
    ).agg(
        grouping("payment_type").alias("all_types"),
        F.sum("payment_value").alias("paid"),
        count("*").alias("payments"),
    )
    sales = get_sales(with_account_columns(orders, customers, "customer_state"))
    order_dims = ["purchase_month", "customer_state"]
    payment_dims = ["all_types", "payment_type"]
    pre_aggregated = (
        null_safe_join(order_payments, sales, ["order_id"])
        .groupBy(*order_dims, *payment_dims)
        .agg(
            F.sum("paid").alias("paid"),
            F.sum("payments").alias("payments"),
            count("*").alias("orders"),
        )
    )
    grouping_sets = [
        [*order_dims, *payment_dims],
        [order_dims[0], *payment_dims],
        [order_dims[1], *payment_dims],
        payment_dims,
    ]
    return (
        pre_aggregated.groupingSets(grouping_sets, *order_dims, *payment_dims)
        .agg(
            expr(
                "grouping(purchase_month) * 4 + grouping(customer_state) * 2 + all_types AS summed_over"
            ),
            sum_money("paid").alias("revenue"),
            F.sum("payments").alias("payment_count"),
            F.sum("orders").alias("order_count"),
        )
        .select(
            "summed_over",
            *order_dims,
            "payment_type",
            "revenue",
            "payment_count",
            "order_count",
        )
    )


def top_cities(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` cities by revenue in each state, with their share of the state's revenue.

    The state subtotal is ranked ahead of its cities so that it is retained by the top-k filter, which
    Spark applies before the shuffle.
    """
    addresses = customers.where(
        "customer_state IS NOT NULL AND customer_city IS NOT NULL"
    )
    location_cols = ["customer_state", "customer_city"]
    totals = (
        get_paid_sales(join_accounts(orders, addresses, location_cols), payments)
        .groupingSets([location_cols, location_cols[:1]], *location_cols)
        .agg(sum_money("order_value").alias("revenue"), count("*").alias("order_count"))
    )
    is_city_row = isnotnull("customer_city")
    state_window = Window.partitionBy("customer_state").orderBy(
        is_city_row, desc("revenue"), "customer_city"
    )
    top_ranked = totals.withColumn("position", row_number().over(state_window)).where(
        col("position") <= top_n + 1
    )
    return (
        top_ranked.withColumn(
            "state_share", safe_divide("revenue", first("revenue").over(state_window))
        )
        .withColumn("city_rank", col("position") - 1)
        .where("city_rank > 0")
        .select(
            "customer_state",
            "city_rank",
            "customer_city",
            "revenue",
            "order_count",
            "state_share",
        )
    )


def method_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate paid orders by month and combination of payment types, such as ``credit_card+voucher``."""
    methods = expr(
        "array_join(sort_array(collect_set(coalesce(payment_type, 'unknown'))), '+') AS methods"
    )
    method_totals = (
        get_paid_sales(orders, payments, methods)
        .groupBy("purchase_month", "methods")
        .agg(
            count("*").alias("order_count"),
            F.sum("payment_count").alias("payment_count"),
            sum_money("order_value").alias("revenue"),
        )
    )
    monthly_order_count = F.sum("order_count").over(
        Window.partitionBy("purchase_month")
    )
    return method_totals.withColumn(
        "order_share", safe_divide("order_count", monthly_order_count)
    )


def installments(orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Return revenue by purchase month and due month, splitting each payment into monthly installments.

    Installments are truncated toward zero to whole cents, and the remainder is added to the first. A
    missing or out-of-range installment count defaults to one. Payments with the same purchase month
    and installment count share a schedule, so they are aggregated before the explode.
    """
    normalized_payments = raw_payments.selectExpr(
        "order_id",
        f"IF(payment_installments BETWEEN 1 AND {MAX_INSTALLMENTS}, payment_installments, 1) AS months",
        "CAST(coalesce(payment_value, 0) * 100 AS BIGINT) AS cents",
    )
    order_installments = normalized_payments.groupBy("order_id", "months").agg(
        count("*").alias("payments"),
        expr("sum(CAST(cents DIV months AS DECIMAL(10,0))) AS monthly_cents"),
        expr("sum(cents % months) AS odd_cents"),
    )
    schedules = (
        order_installments.join(get_sales(orders), "order_id")
        .groupBy("purchase_month", "months")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payments", "monthly_cents", "odd_cents")
            )
        )
    )
    return (
        schedules.withColumn("offset", expr("explode(sequence(0, months - 1))"))
        .groupBy(
            "purchase_month", add_months("purchase_month", "offset").alias("due_month")
        )
        .agg(
            F.sum("payments").alias("installment_count"),
            sum_money(
                expr("(monthly_cents + IF(offset = 0, odd_cents, 0)) * 0.01")
            ).alias("amount"),
        )
    )


def revenue_by_buyer_segment(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Split monthly sales and revenue into ``new`` (a person's first sale), ``returning`` and ``unidentified``."""
    person_months = (
        with_order_value(
            get_sales(with_account_columns(orders, customers, PERSON_KEY)), payments
        )
        .groupBy(PERSON_KEY, "purchase_month")
        .agg(
            count("*").alias("orders"),
            F.sum("order_value").alias("value"),
            expr("min_by(order_value, struct(purchased_at, order_id)) AS first_value"),
        )
    )
    is_first_month = (
        row_number().over(Window.partitionBy(PERSON_KEY).orderBy("purchase_month")) == 1
    )
    flagged = person_months.withColumn("is_new", isnotnull(PERSON_KEY) & is_first_month)

    def build_segment(name: Column, order_count: Column, value: Column) -> Column:
        return struct(
            name.alias("segment"),
            order_count.alias("orders"),
            to_money(value).alias("value"),
        )

    new_orders = col("is_new").cast("long")
    new_value = expr("IF(is_new, first_value, 0)")
    new_segment = build_segment(lit("new"), new_orders, new_value)
    other_segment = build_segment(
        when(isnull(PERSON_KEY), "unidentified").otherwise("returning"),
        col("orders") - new_orders,
        col("value") - new_value,
    )
    segments = flagged.select(
        "purchase_month", inline(array(new_segment, other_segment))
    )
    return (
        segments.where("orders > 0")
        .groupBy("purchase_month", "segment")
        .agg(F.sum("orders").alias("order_count"), sum_money("value").alias("revenue"))
    )

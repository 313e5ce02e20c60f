"""Cohort retention and churn metrics. A customer's cohort is the month of their first purchase.

``purchased`` holds purchases, from :func:`tillhouse.metrics.facts.purchases` or from the retention mart.
Customers are aggregated to counts per date or month first; gap filling and running totals use those counts.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    first,
    isnull,
    lag,
    last_day,
    lit,
    min_by,
    product,
    struct,
)

from tillhouse.functions.numbers import to_money, sum_money, safe_divide
from tillhouse.functions.times import month_start, months_apart
from tillhouse.metrics.facts import purchase_days, purchases
from tillhouse.operators.calendars import (
    fill_periods,
    cumulative_window,
    whole_series_window,
)
from tillhouse.operators.percentiles import summarise_histogram
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.scratch import materialize

INACTIVE_DAYS = 90


def retention(purchased: DataFrame) -> DataFrame:
    """Return each cohort's retention rate by month offset. Months with no active customers are omitted."""
    active_counts = (
        _first_purchase_per_month(purchased)
        .withColumn("month_offset", months_apart("purchase_date", "first_date"))
        .groupBy(month_start("first_date").alias("cohort_month"), "month_offset")
        .agg(count("*").alias("active_customers"))
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.withColumn(
        "retention_rate", safe_divide("active_customers", "cohort_size")
    )


def order_count_distribution(purchased: DataFrame) -> DataFrame:
    """Return the number and share of customers for each purchase count.

    With n purchases there are fewer than sqrt(2n) distinct counts, so the result is always small.
    """
    customer_order_counts = purchased.groupBy(PERSON_KEY).agg(
        count("*").alias("order_count")
    )
    histogram = customer_order_counts.groupBy("order_count").agg(
        count("*").alias("customers")
    )
    return histogram.withColumn(
        "share",
        safe_divide("customers", F.sum("customers").over(whole_series_window())),
    )


def churn(
    purchased: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Return the share of each cohort whose last purchase is more than ``inactive_days`` before ``as_of``.

    ``as_of`` defaults to the latest purchase date. Purchases after it are ignored.
    """
    if as_of is not None:
        purchased = purchased.where(col("purchase_date") <= as_of)
    customer_dates = purchased.groupBy(PERSON_KEY).agg(
        month_start(F.min("purchase_date")).alias("cohort_month"),
        F.max("purchase_date").alias("last_date"),
    )
    customer_counts = customer_dates.groupBy("cohort_month", "last_date").count()
    reference_date = (
        F.max("last_date").over(whole_series_window()) if as_of is None else lit(as_of)
    )
    return (
        customer_counts.withColumn("idle_days", datediff(reference_date, "last_date"))
        .groupBy("cohort_month")
        .agg(
            F.sum("count").alias("customers"),
            expr(f"sum(IF(idle_days > {inactive_days}, count, 0)) AS churned"),
        )
        .withColumn("churn_rate", safe_divide("churned", "customers"))
    )


def churn_history(
    purchased: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return each cohort's point-in-time churn at every month end.

    An inactivity gap adds 1 to the churned count in the month it exceeds ``inactive_days`` and subtracts 1
    in the month of the next purchase. A running sum of these deltas avoids a separate pass per month end.
    """
    event_months = purchase_days(purchased).select(
        month_start("first_date").alias("cohort_month"),
        isnull("previous_date").alias("joins"),
        month_start("purchase_date").alias("bought"),
        month_start(date_add("purchase_date", inactive_days + 1)).alias("lapses"),
        month_start("next_date").alias("returns"),
    )
    deltas = event_months.withColumn(
        "pauses", expr("CAST(returns IS NULL OR lapses < returns AS INT)")
    ).selectExpr(
        "cohort_month",
        """stack(3,
            bought, 1, CAST(joins AS INT), 0,
            lapses, 0, 0, pauses,
            returns, 0, 0, -pauses
        ) AS (month, purchases, joined, lapsed)""",
    )
    monthly_deltas = (
        deltas.where("month IS NOT NULL")
        .groupBy("cohort_month", "month")
        .agg(*(F.sum(name).alias(name) for name in ("purchases", "joined", "lapsed")))
    )
    latest_month = F.max(expr("IF(purchases > 0, month, NULL)")).over(
        whole_series_window()
    )
    cohort_window = cumulative_window("month", ["cohort_month"])
    return (
        fill_periods(
            monthly_deltas, "month", "month", ["cohort_month"], until=latest_month
        )
        .select(
            last_day("month").alias("as_of"),
            "cohort_month",
            F.sum("joined").over(cohort_window).alias("customers"),
            F.sum("lapsed").over(cohort_window).alias("churned"),
        )
        .withColumn("churn_rate", safe_divide("churned", "customers"))
    )


def lifetime_value(purchases_with_value: DataFrame) -> DataFrame:
    """Return each cohort's cumulative revenue, in total and per customer, by month offset. Requires ``order_value``."""
    monthly_spend = purchases_with_value.groupBy(PERSON_KEY, "purchase_month").agg(
        F.sum("order_value").alias("value")
    )
    cohort_revenue = (
        monthly_spend.withColumn(
            "cohort_month", F.min("purchase_month").over(Window.partitionBy(PERSON_KEY))
        )
        .groupBy("cohort_month", "purchase_month")
        .agg(count("*").alias("active"), sum_money("value").alias("revenue"))
    )
    latest_month = F.max("purchase_month").over(whole_series_window())
    cohort_window = cumulative_window("purchase_month", ["cohort_month"])
    return (
        fill_periods(
            cohort_revenue,
            "purchase_month",
            "month",
            ["cohort_month"],
            until=latest_month,
        )
        .select(
            "cohort_month",
            months_apart("purchase_month", "cohort_month").alias("month_offset"),
            first("active").over(cohort_window).alias("cohort_size"),
            "revenue",
            to_money(F.sum("revenue").over(cohort_window)).alias("cumulative_revenue"),
        )
        .withColumn(
            "value_per_customer", safe_divide("cumulative_revenue", "cohort_size")
        )
    )


def monthly_flow(purchased: DataFrame) -> DataFrame:
    """Count each month's active customers as new, retained or reactivated, along with those who lapsed."""
    monthly_counts = (
        _first_purchase_per_month(purchased)
        .withColumn("pause", months_apart("purchase_date", "previous_date"))
        .groupBy(month_start("purchase_date").alias("activity_month"))
        .agg(
            count("*").alias("active_customers"),
            expr("count_if(pause IS NULL) AS new_customers"),
            expr("count_if(pause = 1) AS retained"),
            expr("count_if(pause > 1) AS won_back"),
        )
    )
    previous_active = lag("active_customers", default=0).over(
        Window.orderBy("activity_month")
    )
    return fill_periods(monthly_counts, "activity_month", "month").withColumn(
        "lapsed", previous_active - col("retained")
    )


def rolling_active(
    purchased: DataFrame, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Return exact daily counts of distinct active customers for each trailing window in ``window_days``.

    Each purchase date starts an active interval that ends after the window length or at the next purchase date.
    A customer's intervals never overlap, so a running sum of starts minus ends gives the distinct count.
    """
    end_exprs = (
        f"least(next_date, date_add(purchase_date, {days})), {days}"
        for days in window_days
    )
    events = purchase_days(purchased).selectExpr(
        f"stack({len(window_days) + 1}, purchase_date, 0, {', '.join(end_exprs)}) AS (activity_date, span)"
    )
    daily_counts = events.groupBy("activity_date").agg(
        expr("count_if(span = 0) AS starts"),
        *(expr(f"count_if(span = {days}) AS ends_{days}") for days in window_days),
    )
    latest_date = F.max(expr("IF(starts > 0, activity_date, NULL)")).over(
        whole_series_window()
    )
    active_columns = {
        f"active_{days}d": expr(f"sum(starts - ends_{days})").over(
            cumulative_window("activity_date")
        )
        for days in window_days
    }
    filled = fill_periods(daily_counts, "activity_date", "day", until=latest_date)
    return filled.withColumns(active_columns).select("activity_date", *active_columns)


def gap_percentiles(purchased: DataFrame) -> DataFrame:
    """Summarise the days between a customer's consecutive purchases by cohort, with exact percentiles."""
    gaps = purchase_days(purchased).select(
        month_start("first_date").alias("cohort_month"),
        expr(
            "stack(2, datediff(purchase_date, previous_date), 1L, 0, orders - 1) AS (gap, gap_count)"
        ),
    )
    histogram = gaps.where("gap IS NOT NULL AND gap_count > 0").groupBy(
        "cohort_month", "gap"
    )
    percentiles = {"p25_days": 25, "p50_days": 50, "p90_days": 90}
    summary = summarise_histogram(
        histogram.agg(F.sum("gap_count").alias("gap_count")),
        ["cohort_month"],
        "gap",
        "gap_count",
        percentiles,
        expr("sum(IF(gap = 0, gap_count, 0)) AS same_day_count"),
    )
    return summary.selectExpr(
        "cohort_month", "gap_count", "same_day_count", "mean AS mean_days", *percentiles
    )


def second_order_survival(purchased: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier survival curve for the days from first to second purchase.

    Customers with a single purchase are right-censored at the latest purchase date in the data.
    """
    days_to_second = expr("IF(orders > 1, 0, datediff(next_date, first_date))")
    first_purchases = (
        purchase_days(purchased)
        .where("previous_date IS NULL")
        .withColumn("wait", days_to_second)
    )
    customer_counts = first_purchases.groupBy(
        "wait", expr("IF(wait IS NULL, first_date, NULL) AS waiting_since")
    ).agg(count("*").alias("persons"), F.max("last_date").alias("last_date"))
    censored_days = datediff(
        F.max("last_date").over(whole_series_window()), "waiting_since"
    )
    durations = (
        customer_counts.withColumn("duration_days", coalesce("wait", censored_days))
        .groupBy("duration_days")
        .agg(
            F.sum("persons").alias("persons"),
            expr("sum(IF(wait IS NULL, 0, persons)) AS repeats"),
        )
    )
    at_risk_window = Window.orderBy(desc("duration_days")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        durations.select(
            "duration_days",
            F.sum("persons").over(at_risk_window).alias("at_risk"),
            "repeats",
        )
        .where("repeats > 0")
        .withColumn(
            "survival",
            product(expr("1 - repeats / at_risk")).over(
                cumulative_window("duration_days")
            ),
        )
    )


def repeat_rate(
    purchased: DataFrame, dimensions: Sequence[str], within_days: int = 90
) -> DataFrame:
    """Return the share of customers who buy again on a later day within ``within_days`` of their first purchase.

    Customers are grouped by the ``dimensions`` columns of their first purchase, ordered by ``purchased_at``
    and ``order_id``. Customers observed for fewer than ``within_days`` days are excluded.
    """
    first_dimensions = min_by(
        struct(*dimensions), struct("purchased_at", "order_id")
    ).alias("earliest")
    repeat_counts = materialize(
        purchase_days(purchased, first_dimensions)
        .where("previous_date IS NULL")
        .groupBy(*(f"earliest.{dimension}" for dimension in dimensions), "first_date")
        .agg(
            count("*").alias("customers"),
            expr(
                f"count_if(datediff(next_date, first_date) <= {within_days}) AS repeaters"
            ),
            F.max("last_date").alias("last_date"),
        )
    )
    latest_date = repeat_counts.agg(F.max("last_date")).scalar()
    return (
        repeat_counts.where(datediff(latest_date, "first_date") >= within_days)
        .groupBy(*dimensions)
        .agg(
            F.sum("customers").alias("customers"), F.sum("repeaters").alias("repeaters")
        )
        .withColumn("repeat_rate", safe_divide("repeaters", "customers"))
    )


def repeat_rate_by_first_order(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the :func:`repeat_rate` by the first order's customer state and whether it used a voucher."""
    voucher_orders = (
        payments.where("payment_type = 'voucher'")
        .selectExpr("order_id", "true AS used_voucher")
        .distinct()
    )
    purchased = (
        purchases(orders, customers)
        .join(voucher_orders, "order_id", "left")
        .fillna(False, "used_voucher")
    )
    return repeat_rate(purchased, ["customer_state", "used_voucher"])


def _first_purchase_per_month(purchased: DataFrame) -> DataFrame:
    """Return each customer's first purchase date in every month they were active."""
    daily_purchases = purchase_days(purchased)
    return daily_purchases.where(
        isnull("previous_date") | (col("previous_date") < month_start("purchase_date"))
    )

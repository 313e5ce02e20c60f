"""A four-week revenue forecast per state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    median,
    unix_date,
    when,
)

from tillhouse.functions.numbers import to_money, sum_money, safe_divide
from tillhouse.metrics.facts import get_paid_sales, with_account_columns
from tillhouse.models.quality import ModelResult
from tillhouse.operators.calendars import whole_series_window
from tillhouse.operators.joins import null_safe_join
from tillhouse.sources.scratch import materialize

# Lookback windows: the first for weekly seasonality and state shares, the second for the current level.
_SEASONALITY_WINDOW_DAYS = 364
_LEVEL_WINDOW_DAYS = 28


def forecast_revenue(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    horizon: int = 28,
    settling_days: int = 28,
) -> ModelResult:
    """Forecast daily revenue per state for ``horizon`` days, backtested on the most recent settled period.

    The last ``settling_days`` are excluded because many of their orders are not yet delivered. The
    forecast is current level * weekday factor * state share. The level and factors are medians and
    shares are averaged over days, which makes the forecast robust to campaigns and outlier amounts.
    """
    state_revenue = materialize(
        get_paid_sales(
            with_account_columns(orders, customers, "customer_state"), payments
        )
        .groupBy("customer_state", "purchase_date")
        .agg(sum_money("order_value").alias("revenue"))
    )
    latest_day = state_revenue.agg(F.max(unix_date("purchase_date"))).first()[0] or 0
    cutoff = latest_day - settling_days - horizon
    # Index days relative to the cutoff: days <= 0 are history, and days 1 to horizon are forecast.
    actuals = state_revenue.select(
        "customer_state", (unix_date("purchase_date") - cutoff).alias("day"), "revenue"
    )
    history = actuals.where("day <= 0")

    totals = _forecast_totals(history, horizon)
    daily_shares = _compute_state_shares(history).withColumn(
        "day", expr(f"explode(sequence(1, {horizon}))")
    )
    predictions = null_safe_join(
        daily_shares.join(totals, "day"), actuals, ["customer_state", "day"], "left"
    ).select(
        "customer_state",
        date_from_unix_date(col("day") + cutoff).alias("order_date"),
        F.round(col("share") * col("total"), 2).alias("forecast_revenue"),
        to_money("revenue").alias("actual_revenue"),
    )
    predictions = materialize(predictions)
    naive_forecast = (
        history.where(f"day > -{horizon}")
        .agg(coalesce(F.sum("revenue"), lit(0)) / horizon)
        .scalar()
    )
    daily_totals = predictions.groupBy("order_date").agg(
        F.sum("forecast_revenue").alias("forecast"),
        F.sum("actual_revenue").alias("actual"),
    )
    errors = daily_totals.withColumn("naive", naive_forecast.cast("double")).selectExpr(
        "avg(abs(forecast - actual)) AS mean_absolute_error",
        "avg(abs(naive - actual)) AS recent_mean_error",
    )
    return ModelResult(predictions, errors.first().asDict())


def _forecast_totals(history: DataFrame, horizon: int) -> DataFrame:
    """Forecast the ``total`` across all states for each ``day``. Operates on one row per calendar day."""
    date_spine = history.sparkSession.range(
        1 - _SEASONALITY_WINDOW_DAYS, horizon + 1, numPartitions=1
    )
    zeros = date_spine.selectExpr("CAST(id AS INT) AS day", "0D AS revenue")
    actuals = history.where(f"day > -{_SEASONALITY_WINDOW_DAYS}").select(
        "day", col("revenue").cast("double")
    )
    series = (
        zeros.union(actuals)
        .groupBy("day")
        .agg(expr("IF(day <= 0, greatest(sum(revenue), 0), NULL) AS revenue"))
    )

    weekly_mean = avg("revenue").over(Window.partitionBy(expr("ceil(day / 7)")))
    seasonality = series.withColumn(
        "relative", safe_divide("revenue", weekly_mean)
    ).withColumn(
        "factor",
        coalesce(
            median("relative").over(Window.partitionBy(expr("pmod(day, 7)"))), lit(1.0)
        ),
    )
    recent_deseasonalized = when(
        col("day") > -_LEVEL_WINDOW_DAYS, safe_divide("revenue", "factor")
    )
    level = coalesce(
        median(recent_deseasonalized).over(whole_series_window()), lit(0.0)
    )
    return seasonality.select("day", (level * col("factor")).alias("total")).where(
        "day > 0"
    )


def _compute_state_shares(history: DataFrame) -> DataFrame:
    """Compute each state's mean share of daily revenue, or zero if it has no revenue in the lookback window."""
    recent_revenue = expr(
        f"IF(day > -{_SEASONALITY_WINDOW_DAYS}, greatest(revenue, 0), 0)"
    )
    daily_shares = history.withColumn(
        "share",
        safe_divide(
            recent_revenue, F.sum(recent_revenue).over(Window.partitionBy("day"))
        ),
    )
    state_shares = daily_shares.groupBy("customer_state").agg(
        F.sum("share").alias("share")
    )
    normalized_share = safe_divide("share", F.sum("share").over(whole_series_window()))
    return state_shares.withColumn("share", coalesce(normalized_share, lit(0.0)))

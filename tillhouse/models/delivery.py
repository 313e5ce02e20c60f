"""Delivery time prediction from information available at purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    unix_date,
)

from tillhouse.metrics.fulfilment import completed_deliveries
from tillhouse.models.quality import ModelResult
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.percentiles import summarise_histogram
from tillhouse.sources.scratch import materialize

# Grouping keys, most specific first, each with the minimum order count needed for a reliable median.
_FALLBACK_GROUPS = (
    (["customer_state", "promised_days"], 200),
    (["customer_state"], 5),
    (["promised_days"], 3),
)


def estimate_delivery_days(
    raw_orders: DataFrame, customers: DataFrame, test_days: int = 90
) -> ModelResult:
    """Predict delivery days for orders placed in the last ``test_days``, training on orders delivered before then.

    The prediction is the median of the most specific group with enough training orders: state and
    promised days, then state, then promised days, then all orders. The median minimises mean absolute
    error, and every median is computed from one small histogram of the training set.
    """
    deliveries = materialize(
        completed_deliveries(raw_orders, customers).select(
            "order_id",
            "customer_state",
            "purchase_date",
            "delivery_date",
            datediff("promised_date", "purchase_date").alias("promised_days"),
            col("delivery_days").alias("actual_days"),
        )
    )
    latest_day = deliveries.agg(F.max(unix_date("purchase_date"))).first()[0] or 0
    cutoff = date_from_unix_date(lit(latest_day - test_days))
    train_df = deliveries.where(col("delivery_date") <= cutoff)
    histogram = materialize(
        train_df.groupBy("customer_state", "promised_days", "actual_days").count()
    )

    overall_row = _compute_group_medians(histogram, [], 1).first()
    overall_median = lit(overall_row["median"] if overall_row else 0)
    test_df = deliveries.where(col("purchase_date") > cutoff)
    for level, (keys, min_orders) in enumerate(_FALLBACK_GROUPS):
        medians = _compute_group_medians(
            histogram.dropna(subset=keys), keys, min_orders
        ).withColumnRenamed("median", f"median_{level}")
        test_df = null_safe_join(test_df, medians, keys, "left")
    predicted_days = coalesce(
        *(f"median_{level}" for level in range(len(_FALLBACK_GROUPS))), overall_median
    ).cast("double")
    predictions = materialize(
        test_df.select(
            "order_id", predicted_days.alias("predicted_days"), "actual_days"
        )
    )

    errors = predictions.agg(
        expr("avg(abs(predicted_days - actual_days)) AS mean_absolute_error"),
        avg(F.abs(overall_median - col("actual_days"))).alias("overall_median_error"),
    )
    return ModelResult(predictions, errors.first().asDict())


def _compute_group_medians(
    histogram: DataFrame, keys: list[str], min_orders: int
) -> DataFrame:
    counts = histogram.groupBy(*keys, "actual_days").agg(F.sum("count").alias("orders"))
    summary = summarise_histogram(counts, keys, "actual_days", "orders", {"median": 50})
    return summary.where(col("orders") >= min_orders).select(*keys, "median")

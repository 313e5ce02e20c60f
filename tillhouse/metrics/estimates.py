"""Approximate metrics from sketches and samples, trading a bounded error for a much smaller shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tillhouse.metrics.facts import filter_identified_accounts, with_account_columns
from tillhouse.operators.joins import null_safe_join, salted_join
from tillhouse.plans.marts import filter_delivered, join_accounts
from tillhouse.schemas import PERSON_KEY, TOTAL
from tillhouse.sources.layer import Layer

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_PRECISION = 14

# A percentile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Number of tasks that partially merge the frequent-items sketches before the final single-task merge.
_MERGE_TASKS = 128


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and a mergeable HyperLogLog sketch of customers per month and state."""
    return purchases.groupBy("purchase_month", "customer_state").agg(
        count("*").alias("order_count"),
        hll_sketch_agg(xxhash64(PERSON_KEY), SKETCH_PRECISION).alias("persons"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into purchase counts and distinct customer estimates by month and state, with all subtotals.

    ``summed_over`` is the grouping ID bitmask: 2 when month is rolled up, plus 1 when state is.
    """
    totals = sketches.cube("purchase_month", "customer_state").agg(
        grouping_id().cast("int").alias("summed_over"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("persons")).alias("customers_estimate"),
    )
    return totals.select(
        "summed_over",
        "purchase_month",
        "customer_state",
        "order_count",
        "customers_estimate",
    )


def order_value_quantiles(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return approximate order value percentiles per state, for delivered orders with a non-null payment value.

    Each estimate is an actual order value, with no interpolation.
    """
    order_values = (
        payments.where("payment_value IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("value"))
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    state_quantiles = (
        with_account_columns(filter_delivered(orders), customers, "customer_state")
        .join(order_values, "order_id")
        .groupBy("customer_state")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
    )
    return state_quantiles.select(
        "*", posexplode("estimates").alias("position", "estimate")
    ).select(
        "customer_state",
        get(lit(list(percentiles)), "position").alias("percentile"),
        "order_count",
        col("estimate").cast(TOTAL).alias("order_value"),
    )


def frequent_buyers(
    orders: DataFrame, customers: DataFrame, one_in: int = 1_000
) -> DataFrame:
    """Return the customers with at least ``1 / one_in`` of the delivered orders of known accounts.

    As in the retention mart, all accounts with a null ``customer_unique_id`` count as one customer. A frequent-items
    sketch avoids shuffling by customer. It never undercounts, and overcounts by less than a quarter of the
    threshold, so there are no false negatives and any false positives are close to the threshold.
    """
    customer_orders = join_accounts(filter_delivered(orders), customers, [PERSON_KEY])
    capacity = 16 * one_in
    partial_sketches = customer_orders.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_TASKS))
    ).agg(
        expr(f"approx_top_k_accumulate({PERSON_KEY}, {capacity}) AS sketch"),
        count("*").alias("orders"),
    )
    # Group by a constant: otherwise a task with no rows would have to combine zero sketches, which Spark cannot do.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("orders").alias("total_orders"),
    )
    top_buyers = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS ({PERSON_KEY}, orders_estimate)",
        "total_orders",
    )
    return top_buyers.where(f"orders_estimate * {one_in} >= total_orders")


def sample_persons(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    target: Layer,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Write a ``fraction`` of the customers with an order to ``target``, with all their accounts, orders and payments.

    Sampling hashes ``customer_unique_id`` with ``seed``, so it is deterministic and each customer is
    selected independently. The tables keep their schemas and can be used as a small raw layer.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), PERSON_KEY), 11) / 2**53
    sampled_accounts = filter_identified_accounts(customers).where(
        normalized_hash < fraction
    )
    with target.transaction() as txn:
        sampled_orders = txn.replace(
            "orders",
            join_accounts(orders, sampled_accounts, []).select(*orders.columns),
        )
        accounts_with_orders = sampled_accounts.join(
            sampled_orders.select("customer_id").distinct(), "customer_id", "semi"
        )
        txn.replace_all(
            {
                "customers": null_safe_join(
                    sampled_accounts,
                    accounts_with_orders.select(PERSON_KEY).distinct(),
                    [PERSON_KEY],
                    "semi",
                ),
                "payments": salted_join(
                    payments, sampled_orders.select("order_id"), ["order_id"]
                ),
            }
        )

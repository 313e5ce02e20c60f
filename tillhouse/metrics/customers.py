"""Customer value metrics. These functions take the result of :func:`tillhouse.metrics.facts.build_buyers`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tillhouse.functions.numbers import sum_money, safe_divide, integer_divide
from tillhouse.operators.calendars import cumulative_window, whole_series_window
from tillhouse.operators.ordered import OrderedGroups, sum_before
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def lifetime_summary(buyers: DataFrame) -> DataFrame:
    """Return each customer's first and last purchase, order and account counts, spend and mean days between orders."""
    return buyers.selectExpr(
        PERSON_KEY,
        "first_date AS first_purchase_date",
        "last_date AS last_purchase_date",
        "order_count",
        "account_count",
        "total_value",
        "try_divide(datediff(last_date, first_date), order_count - 1) AS mean_gap_days",
        "last_state",
    )


def rfm_measures(buyers: DataFrame) -> tuple[DataFrame, int]:
    """Return per-customer ``recency_days``, ``frequency`` and ``monetary``, plus the customer count.

    Recency is measured from the latest purchase date in the data.
    """
    measures = materialize(
        buyers.selectExpr(
            PERSON_KEY,
            "last_date",
            "order_count AS frequency",
            "total_value AS monetary",
        )
    )
    customer_count, latest_epoch_day = measures.agg(
        count("*"), F.max(unix_date("last_date"))
    ).first()
    recency = (lit(latest_epoch_day).cast("int") - unix_date("last_date")).alias(
        "recency_days"
    )
    return measures.select(PERSON_KEY, recency, "frequency", "monetary"), customer_count


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the share of customers who rank strictly lower.

    Ties get the same score. To avoid sorting all customers, the exact lower bound of each score is
    derived from a histogram of the values, and each customer is compared with those few thresholds.
    """
    measures, customer_count = rfm_measures(buyers)
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = measures.select(
        *(expr.cast("decimal(22,2)").alias(score) for score, expr in rank_exprs.items())
    )
    histogram = materialize(
        values.unpivot([], list(rank_exprs), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    ranked = (
        OrderedGroups.of(histogram, ["score"], ["value"])
        .with_columns(worse=sum_before("count"))
        .rows
    )
    quintiles = ranked.groupBy(
        "score",
        F.expr(
            f"CAST(1 + worse * {SCORE_LEVELS} DIV {max(customer_count, 1)} AS INT) AS level"
        ),
    )
    thresholds = quintiles.agg(F.min("value").alias("lowest")).collect()

    def build_score_column(score: str) -> Column:
        matched_levels = (
            when(rank_exprs[score] >= row.lowest, row.level)
            for row in thresholds
            if row.score == score
        )
        return greatest(lit(1), lit(1), *matched_levels)

    return measures.withColumns(
        {score: build_score_column(score) for score in rank_exprs}
    )


def spend_concentration(buyers: DataFrame) -> DataFrame:
    """Return revenue and cumulative revenue share per customer percentile, highest spenders first.

    Customers with the same total are interchangeable here, so only the distinct totals are ranked.
    Each total is then allocated to the percentile buckets that its rank range overlaps.
    """
    histogram = materialize(
        buyers.groupBy("total_value").count().withColumn("negated", -col("total_value"))
    )
    customer_count = histogram.agg(F.sum("count")).first()[0] or 1
    ranked = (
        OrderedGroups.of(histogram, [], ["negated"])
        .with_columns(ahead=sum_before("count"))
        .rows
    )
    # Each total covers the ranks (rank_offset, last_rank]. Bucket p ends at rank p * customer_count / 100.
    rank_offset = col("ahead")
    last_rank = col("ahead") + col("count")

    def get_bucket(rank: Column) -> Column:
        return integer_divide(100 * rank - 1, customer_count) + 1

    def get_bucket_end(bucket: Column) -> Column:
        return integer_divide(bucket * customer_count, 100)

    bucket = col("top_percent")
    overlap = least(last_rank, get_bucket_end(bucket)) - greatest(
        rank_offset, get_bucket_end(bucket - 1)
    )
    bucket_totals = (
        ranked.withColumn(
            "top_percent",
            explode(sequence(get_bucket(rank_offset + 1), get_bucket(last_rank))),
        )
        .withColumn("persons", overlap)
        .where("persons > 0")
        .groupBy(col("top_percent").cast("int").alias("top_percent"))
        .agg(
            F.sum("persons").alias("customers"),
            sum_money(F.expr("total_value * CAST(persons AS DECIMAL(15,0))")).alias(
                "revenue"
            ),
            F.min("total_value").alias("lowest_total"),
        )
    )
    share = safe_divide(
        F.sum("revenue").over(cumulative_window("top_percent")),
        F.sum("revenue").over(whole_series_window()),
    )
    return bucket_totals.withColumn("cumulative_share", share)

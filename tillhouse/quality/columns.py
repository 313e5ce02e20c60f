"""Column-level profiling and data quality checks for the raw layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    rlike,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions.places import fold_name
from tillhouse.functions.times import (
    STANDARD_TIMESTAMP_PATTERN,
    seconds_between,
    try_parse_time,
)
from tillhouse.operators.joins import union_all
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS
from tillhouse.sources.frames import create_small_df

# Order lifecycle steps in their expected sequence, mapped to their timestamp columns.
ORDER_STEPS = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, top value frequency and max string length.

    Each table is scanned once. Values are pre-aggregated before the shuffle, which reduces the cost of skewed columns.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for column in df.schema:
            stack_args.append(
                f"{len(column_metadata)}, CAST(`{column.name}` AS STRING)"
            )
            column_metadata.append(
                (
                    len(column_metadata),
                    table_name,
                    column.name,
                    isinstance(column.dataType, StringType),
                )
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
            )
        )
    stats = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            count("value").alias("distinct_count"),
            expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    metadata_schema = (
        "number int, table_name string, column_name string, is_text boolean"
    )
    metadata_df = create_small_df(stats.sparkSession, column_metadata, metadata_schema)
    count_columns = ("row_count", "null_count", "distinct_count", "top_count")
    return metadata_df.join(stats, "number", "left").selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "IF(is_text, max_length, NULL) AS max_length",
    )


def count_timestamp_formats(orders: DataFrame) -> DataFrame:
    """Count null, standard, non-standard and unparseable values in each timestamp column of the raw orders.

    Staging fails if and only if ``unreadable_with_status`` is positive for the purchase timestamp.
    """
    unpivoted = orders.unpivot(
        "order_status", ORDER_TIMESTAMP_COLUMNS, "column_name", "text"
    )
    parsed = unpivoted.withColumn("time", try_parse_time("text"))
    conditions = {
        "null_count": expr("text IS NULL"),
        "standard_count": isnotnull("time") & col("standard"),
        "loose_count": isnotnull("time") & ~col("standard"),
        "unreadable_count": expr("text IS NOT NULL AND time IS NULL"),
        "unreadable_with_status": expr(
            "text IS NOT NULL AND time IS NULL AND order_status IS NOT NULL"
        ),
    }
    stats = (
        parsed.withColumn("standard", rlike("text", lit(STANDARD_TIMESTAMP_PATTERN)))
        .groupBy("column_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    names_df = create_small_df(
        orders.sparkSession,
        [(name,) for name in ORDER_TIMESTAMP_COLUMNS],
        "column_name string",
    )
    return names_df.join(stats, "column_name", "left").fillna(0, list(conditions))


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Find steps of raw orders whose timestamp is earlier than that of the closest preceding step that has one."""
    steps = list(ORDER_STEPS)
    parsed = orders.select(
        "order_id",
        *(try_parse_time(column).alias(step) for step, column in ORDER_STEPS.items()),
    )
    comparisons = []
    for position, step in enumerate(steps[1:], start=1):
        prior_steps = steps[position - 1 :: -1]
        previous_step = coalesce(
            *(when(isnotnull(prior_step), prior_step) for prior_step in prior_steps)
        )
        comparisons.append(
            struct(
                lit(step).alias("step"),
                col(step).alias("time"),
                previous_step.alias("previous_step"),
                coalesce(*prior_steps).alias("previous_time"),
            )
        )
    return (
        parsed.select("order_id", inline(array(*comparisons)))
        .where("time < previous_time")
        .withColumn(
            "seconds_early", seconds_between("time", "previous_time").cast("long")
        )
        .drop("time", "previous_time")
    )


def group_city_spellings(customers: DataFrame) -> DataFrame:
    """Count accounts per normalized state and city, and report each city's most frequent spelling.

    Normalization ignores case, accents and whitespace, and runs once per distinct spelling rather than per
    account. Ties go to the lexicographically smallest spelling.
    """
    spellings = (
        customers.where("customer_city IS NOT NULL")
        .groupBy("customer_state", "customer_city")
        .count()
    )
    return (
        spellings.withColumns(
            {
                "state_key": fold_name("customer_state"),
                "city_key": fold_name("customer_city"),
            }
        )
        .where("city_key != ''")
        .groupBy("state_key", "city_key", "customer_city")
        .agg(F.sum("count").alias("accounts"))
        .groupBy("state_key", "city_key")
        .agg(
            F.sum("accounts").alias("account_count"),
            count("*").alias("spelling_count"),
            expr(
                "min(struct(-accounts, customer_city)).customer_city AS usual_spelling"
            ),
        )
    )

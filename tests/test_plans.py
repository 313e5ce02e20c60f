"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from tests.events import recorded
from tests.support import collect_multiset, new_session
from tillhouse.metrics import queries as metrics
from tillhouse.operators.joins import salted_join_aggregate, null_safe_join
from tillhouse.plans import marts
from tillhouse.plans.staging import parse_orders
from tillhouse.quality import queries as quality
from tillhouse.sources.archive import validate_archived_records
from tillhouse.sources.tables import SourceTables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture(scope="module")
def tables(spark, data_root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    return SourceTables(new_session(spark, settings), str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_revenue_prunes_columns_and_shuffles_each_table_once(tables, plan_of):
    plan = plan_of(marts.daily_revenue(parse_orders(tables.orders), tables.payments))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "order_id:string,order_status:string,order_purchase_timestamp:string",
        "order_id:string,payment_value:decimal(10,2)",
    ]
    assert "EqualTo(order_status,delivered)" in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_retention_uses_single_window_without_skew(tables, plan_of):
    plan = plan_of(
        marts.customer_retention(parse_orders(tables.orders), tables.customers)
    )
    assert [plan.count(operator) for operator in ("Exchange ", "Sort ", "Window ")] == [
        1,
        1,
        1,
    ]


def test_top_cities_applies_group_limit_before_shuffle(tables, plan_of):
    plan = plan_of(metrics.top_cities_by_state(tables.spark, tables.folder))
    assert re.search(
        r"Exchange hashpartitioning\(customer_state#\d+, \d+\).*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_null_safe_join_to_own_aggregate_uses_aqe_skew_join(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    ids = new_session(spark, settings).range(60_000, numPartitions=8)
    df = ids.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(CAST(id AS STRING)) AS value"
    )
    key_counts_df = df.groupBy("key").count()
    regular_join_df = df.join(key_counts_df, "key")
    null_safe_join_df = null_safe_join(df, key_counts_df, ["key"])
    assert sorted(null_safe_join_df.collect()) == sorted(regular_join_df.collect())
    assert "skew=true" in plan_of(null_safe_join_df)
    assert "skew=true" not in plan_of(regular_join_df)


def test_city_spellings_are_deduplicated_before_python_udf(tables, plan_of):
    plan = plan_of(quality.city_spelling_groups(tables.spark, tables.folder))
    assert "HashAggregate" in plan[plan.rindex("EvalPython") :]


def test_validation_codegen_stays_below_jit_method_limit(tables, plan_of):
    generated_code = plan_of(
        validate_archived_records(tables.csv_files, tables.csv_records), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_group_below_row_limit_is_salted_when_larger_than_average_partition(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    ids = new_session(spark, {**settings, "spark.sql.shuffle.partitions": "40"}).range(
        9_000
    )
    df = ids.selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with recorded(spark) as task_metrics:
        actual = collect_multiset(
            salted_join_aggregate(
                df, df.groupBy("key").count(), ["key"], "count", ["id"]
            )
        )
    assert max(task_metrics.received) < 1_500
    assert actual == collect_multiset(df.join(df.groupBy("key").count(), "key"))

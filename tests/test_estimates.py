"""Tests that sketches and samples stay within their error bounds, compared with exact results."""

import math
from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    collect_multiset,
    collect_rows,
    run_sql,
    new_session,
    write_tables,
)
from tillhouse.metrics import estimates, queries
from tillhouse.plain_sql import statement
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["typical", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "typical":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=8)
    )


def test_approx_distinct_customer_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT grouping(purchase_month, customer_state), purchase_month, customer_state,
                count(*), count(DISTINCT person)
            FROM ({statement("purchases")}) GROUP BY CUBE (purchase_month, customer_state)""",
    )
    exact_counts = {row[:4]: row[4] for row in collect_rows(exact)}
    estimated = collect_rows(queries.approx_active_customers(spark, folder))
    assert Counter(row[:4] for row in estimated) == Counter(exact_counts.keys())
    assert all(
        abs(row[4] - exact_counts[row[:4]]) <= max(2, exact_counts[row[:4]] * 0.05)
        for row in estimated
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """SELECT customer_state, list(value ORDER BY value)
           FROM (SELECT order_id, sum(payment_value) AS value FROM raw_payments GROUP BY order_id)
           JOIN raw_orders USING (order_id) LEFT JOIN raw_customers USING (customer_id)
           WHERE order_status = 'delivered' AND value IS NOT NULL GROUP BY customer_state""",
    )
    values_by_state = dict(collect_rows(exact))
    estimated = collect_rows(queries.approx_order_value_quantiles(spark, folder))
    assert Counter(row[:2] for row in estimated) == Counter(
        (state, p) for state in values_by_state for p in (50, 90, 99)
    )
    for state, percentile, count, estimate in estimated:
        assert count == len(values_by_state[state])
        ranks = [
            rank
            for rank, value in enumerate(values_by_state[state], start=1)
            if value == estimate
        ]
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= count / 200 + 1
        )


def test_approx_frequent_customers_includes_all_heavy_hitters_and_excludes_rare_customers(
    spark, folder
):
    spark = new_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    exact = run_sql(
        folder,
        """SELECT customer_unique_id, count(*) FROM raw_orders JOIN raw_customers USING (customer_id)
           WHERE order_status = 'delivered' GROUP BY ALL""",
    )
    exact_counts = dict(collect_rows(exact))
    total = sum(exact_counts.values())
    estimated = collect_rows(queries.approx_frequent_customers(spark, folder))
    assert {
        person for person, count in exact_counts.items() if count >= total / 1_000
    } <= {row[0] for row in estimated}
    for person, estimate, total_orders in estimated:
        assert total_orders == total
        assert exact_counts[person] >= total / 2_000
        assert abs(estimate - exact_counts[person]) <= total / 2_000


def test_sample_contains_ten_percent_of_persons_with_all_their_orders(spark, folder):
    all_orders = run_sql(
        folder,
        """SELECT order_id, customer_id, customer_unique_id,
               (SELECT count(*) FROM raw_payments p WHERE p.order_id = o.order_id)
           FROM raw_orders o JOIN raw_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL""",
    )
    sample = collect_multiset(queries.sample_customers_with_orders(spark, folder))
    sampled_persons = {row[2] for row in sample}
    population_size = len({row[2] for row in collect_rows(all_orders)})
    assert (
        abs(len(sampled_persons) - population_size / 10)
        <= 1.5 * math.sqrt(population_size) + 1
    )
    assert sample == Counter(
        row for row in collect_rows(all_orders) if row[2] in sampled_persons
    )


def test_sample_membership_is_independent_of_other_persons(spark, data_root):
    tables = SourceTables(spark, str(data_root / "sf0.01"))

    def sample_accounts(customers_df) -> set:
        target = Warehouse.temporary(spark).raw
        estimates.sample_persons(customers_df, tables.orders, tables.payments, target)
        assert {name: target.read(name).schema for name in RAW_SCHEMAS} == RAW_SCHEMAS
        return set(collect_rows(target.read("customers")))

    baseline_sample = sample_accounts(tables.customers)
    assert sample_accounts(
        tables.customers.where("customer_unique_id < '8'").repartition(5)
    ) == {row for row in baseline_sample if row[1] < "8"}
    sampled_persons = {row[1] for row in baseline_sample}
    assert baseline_sample == {
        row for row in collect_rows(tables.customers) if row[1] in sampled_persons
    }

"""End-to-end tests of the daily refresh from CSV files to marts, including warehouse state after each failure mode."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests import shop
from tests.support import collect_multiset, collect_rows
from tillhouse import schemas
from tillhouse.metrics import cohorts, facts
from tillhouse.metrics import queries as metrics
from tillhouse.plans import marts, staging
from tillhouse.plans import refresh as refresh_module
from tillhouse.plans.loading import DEFAULT_FILE_NAMES
from tillhouse.plans.recovery import refresh_with_stops
from tillhouse.plans.refresh import refresh
from tillhouse.sources.archive import Delivery
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.warehouse import Warehouse

CUSTOMERS_WITH_EXTRA_ROW = shop.CUSTOMERS_CSV + "c9,u9,1,x,SP\n"


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("first-day")
    assert (
        refresh(
            Warehouse(spark, str(base_dir / "warehouse")),
            shop.write_source_files(base_dir / "files"),
        ).outcome
        == "succeeded"
    )
    return base_dir / "warehouse"


@pytest.fixture
def loaded(spark, first_day, tmp_path) -> Warehouse:
    """Return a copy of the warehouse after the initial load of the sample data."""
    return Warehouse(spark, str(shutil.copytree(first_day, tmp_path / "copy")))


def get_row_counts(layer) -> list[int]:
    return [layer.read(name).count() for name in schemas.RAW_SCHEMAS]


def assert_marts_match_expected(warehouse):
    assert collect_multiset(warehouse.marts.read("daily_revenue")) == Counter(
        shop.EXPECTED_DAILY_REVENUE
    )
    assert collect_multiset(warehouse.marts.read("customer_retention")) == Counter(
        shop.EXPECTED_CUSTOMER_RETENTION
    )


def test_initial_load_produces_expected_rows_and_schemas(loaded):
    assert get_row_counts(loaded.raw) == [8, 13, 12]
    assert get_row_counts(loaded.staging) == [8, 12, 12]
    assert_marts_match_expected(loaded)
    for layer, expected_schemas in zip(
        loaded.layers.values(),
        (schemas.RAW_SCHEMAS, schemas.STAGING_SCHEMAS, schemas.MART_SCHEMAS),
        strict=True,
    ):
        assert {
            name: layer.read(name).schema for name in expected_schemas
        } == expected_schemas


def test_refresh_is_idempotent_across_time_zones(strained_spark, loaded, tmp_path):
    warehouse = Warehouse(strained_spark, loaded.location.path)
    assert (
        refresh(warehouse, shop.write_source_files(tmp_path / "files")).outcome
        == "succeeded"
    )
    assert get_row_counts(warehouse.raw) == [8, 13, 12]
    assert_marts_match_expected(warehouse)


def test_daily_revenue_is_sorted_by_date_with_nulls_last(loaded):
    revenue_df = marts.daily_revenue(
        loaded.staging.read("orders"), loaded.staging.read("payments")
    )
    assert collect_rows(revenue_df) == shop.EXPECTED_DAILY_REVENUE


def test_cohort_metrics_run_on_warehouse(spark, loaded):
    january = date(2017, 1, 1)
    february = date(2017, 2, 1)
    warehouse_dir = loaded.location.path
    assert set(collect_rows(metrics.cohort_retention(spark, warehouse_dir))) == {
        (january, 0, 2, 2, 1.0),
        (january, 2, 1, 2, 0.5),
        (february, 0, 1, 1, 1.0),
    }
    assert set(
        collect_rows(metrics.repeat_order_distribution(spark, warehouse_dir))
    ) == {(count, 1, 1 / 3) for count in (1, 2, 3)}
    assert set(collect_rows(metrics.cohort_churn(spark, warehouse_dir, 30))) == {
        (january, 2, 1, 0.5),
        (february, 1, 0, 0.0),
    }
    assert collect_rows(
        metrics.cohort_churn(spark, warehouse_dir, 9, as_of=date(2017, 2, 9))
    ) == [(january, 2, 1, 0.5)]


@pytest.mark.parametrize(
    "metric", [cohorts.retention, cohorts.order_count_distribution, cohorts.churn]
)
def test_cohort_metrics_match_between_mart_and_staging(loaded, metric):
    staged_purchases = facts.purchases(
        loaded.staging.read("orders"), loaded.staging.read("customers")
    )
    assert collect_multiset(
        metric(facts.get_purchases_from_mart(loaded.marts.read("customer_retention")))
    ) == collect_multiset(metric(staged_purchases))


def test_missing_file_is_skipped_and_existing_rows_are_preserved(
    loaded, tmp_path, caplog
):
    report = refresh(loaded, shop.write_source_files(tmp_path / "files", orders=None))
    assert [(load.outcome, load.rows) for load in report.loads] == [
        ("loaded", 8),
        ("skipped", None),
        ("loaded", 12),
    ]
    assert "orders.csv" in caplog.text
    assert_marts_match_expected(loaded)


def test_rejected_file_aborts_run_without_rolling_back_earlier_loads(loaded, tmp_path):
    orders_with_duplicate = shop.ORDERS_CSV + shop.ORDERS_CSV.splitlines()[1]
    report = refresh(
        loaded,
        shop.write_source_files(
            tmp_path / "files",
            customers=CUSTOMERS_WITH_EXTRA_ROW,
            orders=orders_with_duplicate,
        ),
        retries=0,
    )
    assert report.outcome == "load_failed"
    assert "'o01' occurs in 2 records" in report.reason
    assert [load.outcome for load in report.loads] == ["loaded", "failed", "not_run"]
    assert (get_row_counts(loaded.raw), get_row_counts(loaded.staging)) == (
        [9, 13, 12],
        [8, 12, 12],
    )
    assert_marts_match_expected(loaded)


def test_invalid_timestamp_rolls_back_staging_even_for_cancelled_order(
    loaded, tmp_path
):
    orders_csv = shop.ORDERS_CSV.replace("2017-01-05 09:00:00", "2017-02-30 00:00:00")
    report = refresh(
        loaded,
        shop.write_source_files(
            tmp_path / "files", customers=CUSTOMERS_WITH_EXTRA_ROW, orders=orders_csv
        ),
        retries=0,
    )
    assert report.outcome == "staging_failed"
    assert report.reason.endswith("'2017-02-30 00:00:00'")
    assert (get_row_counts(loaded.raw), get_row_counts(loaded.staging)) == (
        [9, 13, 12],
        [8, 12, 12],
    )
    assert_marts_match_expected(loaded)


def test_invalid_timestamp_is_ignored_when_status_is_null(loaded, tmp_path):
    orders_csv = shop.ORDERS_CSV.replace("2017-02-11 12:00:00", "junk")
    assert (
        refresh(
            loaded, shop.write_source_files(tmp_path / "files", orders=orders_csv)
        ).outcome
        == "succeeded"
    )


def test_dropping_cancelled_orders_does_not_change_marts(loaded, tmp_path):
    refresh(loaded, shop.write_source_files(tmp_path / "files"), cancelled=["canceled"])
    assert get_row_counts(loaded.staging) == [8, 11, 12]
    assert_marts_match_expected(loaded)


def test_staging_deduplicates_customers_and_orders_but_not_payments(spark):
    customers = create_small_df(
        spark,
        [("c", None, 1, "x", None), ("c", None, 2, "x", None)],
        schemas.RAW_SCHEMAS["customers"],
    )
    order_rows = [
        ("o", None, "new", timestamp, *[None] * 4)
        for timestamp in ("2017-1-2", "2017-01-02 00:00:00.5")
    ]
    payments = create_small_df(
        spark, [("o", 1, "voucher", 1, None)] * 2, schemas.RAW_SCHEMAS["payments"]
    )
    assert staging.stage_customers(customers).count() == 1
    assert (
        staging.stage_orders(
            create_small_df(spark, order_rows, schemas.RAW_SCHEMAS["orders"])
        ).count()
        == 1
    )
    assert staging.stage_payments(payments).count() == 2


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_step_is_retried_once_before_raising(
    loaded, tmp_path, monkeypatch, failures
):
    calls = []

    def flaky_rebuild(*_):
        calls.append(None)
        if len(calls) <= failures:
            raise OSError("storage is away")

    monkeypatch.setattr(refresh_module, "rebuild_marts", flaky_rebuild)
    if failures == 1:
        assert refresh(loaded, str(tmp_path / "no-files")).outcome == "succeeded"
    else:
        with pytest.raises(OSError, match="storage is away"):
            refresh(loaded, str(tmp_path / "no-files"))
    assert len(calls) == 2


def test_interrupted_refresh_recovers_to_same_result(spark, tmp_path, caplog):
    delivery = Delivery(
        date(2024, 7, 1),
        shop.write_source_files(tmp_path / "files"),
        DEFAULT_FILE_NAMES,
    )
    reports = refresh_with_stops(spark, str(tmp_path / "warehouse"), [delivery])
    assert [report.outcome for report in reports] == ["succeeded"]
    assert "while writing raw.customers" in caplog.text
    assert "between staging and marts" in caplog.text
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.raw.unused_folders()
    assert get_row_counts(warehouse.raw) == [8, 13, 12]
    assert_marts_match_expected(warehouse)


def test_catalog_stays_in_sync_with_warehouse(spark, warehouse, tmp_path):
    warehouse.register("shop_")
    assert (
        spark.table("shop_staging.orders").schema == schemas.STAGING_SCHEMAS["orders"]
    )
    assert spark.table("shop_raw.orders").count() == 0
    refresh(warehouse, shop.write_source_files(tmp_path / "files"))
    assert spark.table("shop_raw.orders").count() == 13
    assert collect_multiset(spark.table("shop_marts.daily_revenue")) == Counter(
        shop.EXPECTED_DAILY_REVENUE
    )
    spark.sql("DROP SCHEMA shop_raw CASCADE")
    assert get_row_counts(warehouse.raw) == [8, 13, 12]

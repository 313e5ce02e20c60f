"""Test metrics on small inputs against hand-calculated results, independently of the plain SQL queries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_tables
from tillhouse.changes import queries as changes
from tillhouse.metrics import queries as metrics

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        return sorted(
            collect_rows(query(spark, write_tables(tmp_path, **tables))),
            key=lambda row: str(row),
        )

    return run_query


def test_first_installment_includes_rounding_remainder(run):
    payments = [
        ("o", 1, None, 3, Decimal("100.00")),
        ("o", 2, None, 2, Decimal("-0.05")),
        ("o", 3, None, 121, Decimal("7.00")),
        ("o", 4, None, None, None),
    ]
    rows = run(
        metrics.installment_schedule,
        raw_orders=[("o", None, "delivered", "2024-1-31")],
        raw_payments=payments,
    )
    # January: 33.34 - 0.03 + 7.00 + 0. February: 33.33 - 0.02.
    assert rows == [
        (JANUARY, JANUARY, 4, Decimal("40.31")),
        (JANUARY, FEBRUARY, 2, Decimal("33.31")),
        (JANUARY, MARCH, 1, Decimal("33.33")),
    ]


def test_churn_starts_after_90_days_and_resets_on_purchase(run):
    # April 30 is 90 days after January 31 and 91 after January 30.
    purchases = [("ann", "2024-1-31"), ("bo", "2024-1-30"), ("bo", "2024-5-31")]
    orders = [
        (f"o{i}", person, "delivered", day) for i, (person, day) in enumerate(purchases)
    ]
    rows = run(
        metrics.cohort_churn_history,
        raw_customers=[("ann", "ann"), ("bo", "bo")],
        raw_orders=orders,
    )
    assert [(as_of.month, churned, rate) for as_of, _, _, churned, rate in rows] == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 0.5),
        (5, 1, 0.5),
    ]


def test_order_is_open_until_delivery_and_overdue_after_estimated_date(run):
    orders = [
        ("late", None, "delivered", "2024-1-1", None, None, "2024-1-4", "2024-1-2"),
        ("never", None, "shipped", "2024-1-2"),
        ("at once", None, "delivered", "2024-1-5", None, None, "2024-1-5", "2024-1-1"),
        ("gone", None, "canceled", "2023-12-1"),
        ("undated", None, "delivered", "2024-1-9"),
    ]
    rows = run(metrics.open_order_backlog, raw_orders=orders)
    assert [(day.day, *counts) for day, *counts in rows] == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 2, 1),
        (4, 1, 0),
        (5, 1, 0),
    ]


def test_purchase_date_change_restates_old_and_new_dates(run):
    july_1, july_2, july_3 = (datetime(2024, 7, day, 12) for day in (1, 2, 3))
    rows = run(
        changes.revenue_restatements,
        raw_orders=[("o", None, "delivered", "2024-1-1")],
        raw_payments=[("o", 1, None, 1, Decimal(10))],
        payment_updates=[(1, july_1, july_1, "o", 2, None, 1, Decimal(5))] * 2,
        # The cancellation arrives last but has an earlier changed_at, so it causes no restatement.
        order_updates=[
            (1, july_2, july_2, "o", None, "delivered", "2024-2-1"),
            (2, july_1, july_3, "o", None, "canceled"),
        ],
    )
    assert rows == [
        (july_1.date(), JANUARY, 10, 15),
        (july_2.date(), JANUARY, 15, 0),
        (july_2.date(), FEBRUARY, 0, 15),
    ]


def test_repeat_orders_count_only_within_90_days_after_first_delivery(run):
    def make_first_order(person: str, delivery_date: str | None) -> tuple:
        return (
            f"{person}-1",
            person,
            "delivered",
            "2024-1-1",
            None,
            None,
            delivery_date,
            "2024-1-10",
        )

    deliveries = {
        "early": "2024-1-10",
        "last day": "2024-1-10",
        "beyond": "2024-1-10",
        "late": "2024-1-18",
        "lost": None,
    }
    repeat_dates = {
        "early": "2024-1-10",
        "last day": "2024-4-9",
        "beyond": "2024-4-10",
        "late": "2024-4-17",
    }
    orders = [
        *map(make_first_order, deliveries, deliveries.values()),
        *((f"{p}-2", p, "delivered", d) for p, d in repeat_dates.items()),
    ]
    rows = run(
        metrics.repeat_rate_by_first_delivery,
        raw_customers=[(p, p) for p in deliveries],
        raw_orders=orders,
    )
    assert rows == [
        ("on_time", 3, 1, pytest.approx(1 / 3)),
        ("over_a_week_late", 1, 1, 1.0),
    ]


def test_step_durations_truncate_to_hours_and_exclude_out_of_order_steps(run):
    orders = [
        (
            "a",
            None,
            "delivered",
            "2024-1-1 0:0",
            "2024-1-1 1:59",
            "2024-1-1 1:00",
            "2024-1-3 1:00",
        ),
        ("b", None, "delivered", "2024-1-2 0:0", "2024-1-2 4:00"),
    ]
    rows = run(metrics.order_step_durations, raw_orders=orders)
    assert rows == [
        (JANUARY, "approval", 2, 2.5, 1, 4),
        (JANUARY, "delivery", 1, 48.0, 48, 48),
    ]


def test_hourly_revenue_counts_order_with_multiple_payments_once(run):
    purchase_times = {
        "a": "2024-1-7 23:59:59",
        "b": "2024-1-8",
        "c": "2024-1-15 0:30",
        "unpaid": "2024-1-8",
    }
    rows = run(
        metrics.revenue_by_hour_of_week,
        raw_orders=[
            (order_id, None, "delivered", timestamp)
            for order_id, timestamp in purchase_times.items()
        ],
        raw_payments=[(order_id, 1, None, 1, Decimal(2)) for order_id in "aabc"],
    )
    assert rows == [
        (1, 0, 2, 4, pytest.approx(2 / 3)),
        (7, 23, 1, 4, pytest.approx(1 / 3)),
    ]


def test_customer_with_changed_person_id_counts_as_returning(run):
    now = datetime(2024, 7, 1)
    rows = run(
        changes.resolved_cohort_retention,
        raw_customers=[("c1", "old"), ("c2", "new")],
        customer_updates=[(1, now, now, "c1", "new")],
        raw_orders=[
            ("o1", "c1", "delivered", "2024-1-5"),
            ("o2", "c2", "delivered", "2024-3-5"),
        ],
    )
    assert rows == [(JANUARY, 0, 1, 1, 1.0), (JANUARY, 2, 1, 1, 1.0)]

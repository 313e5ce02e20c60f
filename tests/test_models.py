"""Tests that the models outperform naive baselines on holdout data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, to_date, when

from tests.awkward import generate_edge_case_tables
from tests.support import collect_multiset, collect_rows, run_sql, write_tables
from tillhouse.metrics import facts
from tillhouse.models import delivery, linkage, queries, repurchase, revenue
from tillhouse.models.quality import read_quality_metrics
from tillhouse.plain_sql import statement
from tillhouse.plans.staging import parse_orders
from tillhouse.sources.tables import SourceTables

PERSON_KEY = "customer_unique_id"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return SourceTables(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def awkward(strained_spark, tmp_path_factory):
    return SourceTables(
        strained_spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=9)
        ),
    )


def build_purchases(tables: SourceTables):
    return facts.purchases(
        parse_orders(tables.orders), tables.customers, tables.payments
    )


def load_holdout_persons(tables: SourceTables, horizon_days: int) -> pd.DataFrame:
    sql = f"""
        SELECT person AS {PERSON_KEY}, cutoff, min(age) FILTER (age >= 0) AS idle_days,
            count(*) FILTER (age < 0) AS later, count(*) FILTER (age BETWEEN 0 AND {horizon_days - 1}) AS recent
        FROM (
            SELECT *, max(purchase_date) OVER () - {horizon_days} AS cutoff, cutoff - purchase_date AS age
            FROM ({statement("purchases")})
        )
        GROUP BY person, cutoff HAVING idle_days IS NOT NULL"""
    return run_sql(tables.folder, sql).to_pandas()


def join_ground_truth(
    predictions_df, ground_truth: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    joined = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(ground_truth, how="outer", on=join_keys, indicator=True, validate="1:1")
    )
    assert (joined["_merge"] == "both").all()
    return joined


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_beat_recency_baseline_and_are_calibrated(tables):
    result = repurchase.churn_scores(build_purchases(tables))
    persons = join_ground_truth(
        result.predictions, load_holdout_persons(tables, 90), [PERSON_KEY]
    )
    assert (persons.churned == (persons.later == 0)).all()
    assert (persons.cutoff_date == persons.cutoff).all()
    assert auc(persons.churn_probability, persons.churned) > auc(
        persons.idle_days, persons.churned
    )
    assert abs(persons.churn_probability.mean() - persons.churned.mean()) < 0.05
    assert result.quality["auc"] == pytest.approx(
        auc(persons.churn_probability, persons.churned), abs=1e-3
    )
    assert result.quality["recency_auc"] == pytest.approx(
        auc(persons.idle_days, persons.churned)
    )


def test_order_forecast_beats_zero_and_previous_period_baselines(tables):
    result = repurchase.order_forecast(build_purchases(tables))
    persons = join_ground_truth(
        result.predictions, load_holdout_persons(tables, 180), [PERSON_KEY]
    )
    assert (persons.actual_orders == persons.later).all()
    forecasts = {
        "error": persons.expected_orders,
        "zero_error": 0,
        "repeat_error": persons.recent,
    }
    errors = {
        name: ((np.log1p(forecast) - np.log1p(persons.later)) ** 2).mean()
        for name, forecast in forecasts.items()
    }
    assert errors["error"] < min(errors["zero_error"], errors["repeat_error"])
    assert {name: result.quality[name] for name in errors} == pytest.approx(errors)
    assert not result.quality["is_constant"]


@pytest.mark.parametrize(
    ("model", "horizon"),
    [(repurchase.churn_scores, 90), (repurchase.order_forecast, 180)],
)
def test_holdout_orders_do_not_leak_into_predictions(awkward, model, horizon):
    purchases_df = build_purchases(awkward)
    latest_date = purchases_df.agg(F.max("purchase_date")).first()[0]
    filtered_df = purchases_df.where(
        ~col("purchase_date").between(
            latest_date - timedelta(horizon - 1), latest_date - timedelta(1)
        )
    )
    predictions = [
        collect_rows(model(df).predictions) for df in (purchases_df, filtered_df)
    ]
    assert sorted(predictions[0]) != sorted(predictions[1])
    assert sorted(row[:3] for row in predictions[0]) == sorted(
        row[:3] for row in predictions[1]
    )
    assert all(0 <= row[2] < float("inf") for row in predictions[0])


def test_short_history_uses_and_reports_fallback_predictions(spark, tmp_path, caplog):
    orders = [
        ("o1", "c1", "delivered", "2024-01-01"),
        ("o2", "c2", "delivered", "2024-05-01"),
    ]
    folder = write_tables(
        tmp_path, raw_customers=[("c1", "ann"), ("c2", "bo")], raw_orders=orders
    )
    ((person, _, probability, churned),) = collect_rows(
        queries.churn_scores(spark, folder)
    )
    assert (person, churned) == ("ann", True)
    assert 0 < probability < 1
    assert len(collect_rows(queries.customer_clusters(spark, folder))) == 2
    metrics_df = (
        read_quality_metrics(spark)
        .where(col("source") == folder)
        .select("model", "figure", "value")
    )
    metrics = {
        (model, metric): value for model, metric, value in collect_rows(metrics_df)
    }
    assert (
        metrics["churn_scores", "is_constant"],
        metrics["churn_scores", "training_rows"],
    ) == (1, 0)
    assert (
        metrics["churn_scores", "actual_churn"],
        metrics["churn_scores", "auc"],
    ) == (1, None)
    assert metrics["customer_clusters", "clusters"] == 2
    assert "predicting a constant" in caplog.text
    assert "only 2 distinct points" in caplog.text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, data_root, scale):
    folder = str(data_root / scale)
    scores = run_sql(folder, statement("rfm_scores")).to_pandas()
    clusters_df = queries.customer_clusters(spark, folder)
    persons = join_ground_truth(
        clusters_df, scores, [PERSON_KEY, "recency_days", "frequency", "monetary"]
    )
    points = np.column_stack(
        [
            np.log1p(persons.recency_days),
            np.log(persons.frequency),
            np.log1p(persons.monetary.astype(float).clip(0)),
        ]
    )
    points /= points.std(axis=0)
    assert set(persons.cluster) == set(range(5))
    centroids = np.array(
        [points[persons.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == persons.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), persons.cluster].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_clusters_recover_synthetic_groups(spark, tmp_path):
    rfm_profiles = [
        ("2022-01-01", 1, "5"),
        ("2022-01-01", 6, "900"),
        ("2024-06-01", 1, "-20"),
        ("2024-06-01", 1, "7000"),
    ]
    customers = [("anonymous", None)]
    orders = [("undated", "0-0", "delivered")]
    payments = []
    for group, (day, order_count, amount) in enumerate(
        [*rfm_profiles, ("2024-06-01", 9, "40")]
    ):
        for member in range(8):
            person = f"{group}-{member}"
            customers.append((person, person))
            orders += [
                (f"{person}-{i}", person, "delivered", day) for i in range(order_count)
            ]
            payments.append((f"{person}-0", 1, None, 1, Decimal(amount) + member // 2))
    folder = write_tables(
        tmp_path, raw_customers=customers, raw_orders=orders, raw_payments=payments
    )
    assignments = {
        (row[0][0], row[-1])
        for row in collect_rows(queries.customer_clusters(spark, folder))
    }
    assert assignments == {("2", 0), ("0", 1), ("4", 2), ("1", 3), ("3", 4)}


def test_revenue_forecast_captures_weekly_seasonality_despite_outlier(spark, tmp_path):
    def get_typical_revenue(day: date) -> int:
        return 50 if day.weekday() >= 5 else 100

    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(180)]
    orders = [(str(day), "unknown", "delivered", str(day)) for day in days]
    payments = [
        (str(day), 1, None, 1, Decimal(get_typical_revenue(day))) for day in days
    ]
    anomalous_payments = [
        (str(days[-60]), 2, None, 1, Decimal("99999999.99")),
        (str(days[-61]), 2, None, 1, None),
    ]
    folder = write_tables(
        tmp_path, raw_orders=orders, raw_payments=payments + anomalous_payments
    )
    expected = Counter(
        (None, day, get_typical_revenue(day), get_typical_revenue(day))
        for day in days[-56:-28]
    )
    assert collect_multiset(queries.revenue_forecast(spark, folder)) == expected


def test_revenue_forecast_beats_recent_mean_baseline(tables):
    revenue_by_state = run_sql(
        tables.folder,
        f"""SELECT customer_state, purchase_date, sum(amount)
            FROM ({statement("counted_payments")}) LEFT JOIN raw_customers USING (customer_id) GROUP BY ALL""",
    )
    actual = {
        (state, day): amount for state, day, amount in collect_rows(revenue_by_state)
    }
    cutoff = max(day for _, day in actual) - timedelta(56)
    states = {state for state, day in actual if day <= cutoff}
    forecast_keys = [
        (state, cutoff + timedelta(days_ahead))
        for state in states
        for days_ahead in range(1, 29)
    ]

    result = revenue.forecast_revenue(
        parse_orders(tables.orders), tables.payments, tables.customers
    )
    rows = collect_rows(result.predictions)
    assert Counter((*row[:2], row[3]) for row in rows) == Counter(
        (*key, actual.get(key, 0)) for key in forecast_keys
    )
    daily_totals = defaultdict(lambda: np.zeros(2))
    for _, day, forecast, amount in rows:
        daily_totals[day] += [forecast, float(amount)]
    recent_mean = (
        float(
            sum(
                amount
                for (_, day), amount in actual.items()
                if 0 <= (cutoff - day).days < 28
            )
        )
        / 28
    )
    mae = np.mean(
        [abs(forecast - amount) for forecast, amount in daily_totals.values()]
    )
    baseline_mae = np.mean(
        [abs(recent_mean - amount) for _, amount in daily_totals.values()]
    )
    assert mae < baseline_mae
    assert result.quality == pytest.approx(
        {"mean_absolute_error": mae, "recent_mean_error": baseline_mae}
    )


def test_revenue_forecast_ignores_payments_after_cutoff(awkward):
    orders_df = parse_orders(awkward.orders)
    predictions_df = revenue.forecast_revenue(
        orders_df, awkward.payments, awkward.customers
    ).predictions
    holdout_orders_df = orders_df.where(
        to_date("order_purchase_timestamp")
        >= predictions_df.agg(F.min("order_date")).first()[0]
    )
    doubled_payments_df = awkward.payments.union(
        awkward.payments.join(holdout_orders_df, "order_id", "semi")
    )
    rerun_df = revenue.forecast_revenue(
        orders_df, doubled_payments_df, awkward.customers
    ).predictions
    assert collect_multiset(rerun_df.drop("actual_revenue")) == collect_multiset(
        predictions_df.drop("actual_revenue")
    )
    assert all(0 <= row[2] < float("inf") for row in collect_rows(predictions_df))


def test_delivery_estimates_beat_global_median_baseline(tables):
    deliveries = run_sql(
        tables.folder,
        f"""SELECT order_id, delivered_at::DATE - purchase_date AS days, max(purchase_date) OVER () - 90 AS cutoff,
                purchase_date > cutoff AS is_test, delivered_at::DATE <= cutoff AS is_training
            FROM ({statement("sales")}) WHERE delivered_at >= purchased_at""",
    ).to_pandas()
    result = delivery.estimate_delivery_days(tables.orders, tables.customers)
    orders = join_ground_truth(
        result.predictions, deliveries[deliveries.is_test], ["order_id"]
    )
    assert (orders.actual_days == orders.days).all()
    mae = (orders.predicted_days - orders.days).abs().mean()
    assert (
        mae
        <= 0.85
        * (deliveries[deliveries.is_training].days.median() - orders.days).abs().mean()
    )
    assert result.quality["mean_absolute_error"] == pytest.approx(mae)


def test_delivery_estimates_ignore_deliveries_after_cutoff(spark, tmp_path):
    def get_estimates(folder_name: str, late_delivery_date: str) -> list[tuple]:
        training_orders = [
            (
                f"e{day}",
                None,
                "delivered",
                f"2024-1-{day}",
                None,
                None,
                f"2024-1-{day + 4}",
            )
            for day in (1, 2, 3)
        ]
        late_orders = [
            (
                f"s{day}",
                None,
                "delivered",
                f"2024-01-{day}",
                None,
                None,
                late_delivery_date,
            )
            for day in range(1, 9)
        ]
        holdout_order = (
            "new",
            "unknown",
            "delivered",
            "2024-06-01",
            None,
            None,
            late_delivery_date,
            "never",
        )
        folder = write_tables(
            tmp_path / folder_name,
            raw_orders=[*training_orders, *late_orders, holdout_order],
        )
        return collect_rows(queries.delivery_time_estimates(spark, folder))

    assert get_estimates("sooner", "2024-06-03") == [("new", 4.0, 2)]
    assert get_estimates("later", "2024-06-30") == [("new", 4.0, 29)]


def test_linkage_recovers_masked_person_ids(tables):
    """Mask three 10% folds in turn to get enough links to evaluate, since few accounts have enough evidence to link."""
    link_is_correct, linkable_count = [], 0
    account_counts = Counter(
        person for (person,) in collect_rows(tables.customers.select(PERSON_KEY))
    )
    for fold in range(3):
        is_masked = expr(
            f"{PERSON_KEY} IS NOT NULL AND pmod(hash(customer_id), 10) = {fold}"
        )
        ground_truth = dict(
            collect_rows(
                tables.customers.where(is_masked).select("customer_id", PERSON_KEY)
            )
        )
        masked_df = tables.customers.withColumn(
            PERSON_KEY, when(~is_masked, col(PERSON_KEY))
        )
        result = linkage.link_accounts(masked_df, parse_orders(tables.orders))
        links = dict(
            collect_rows(result.predictions.select("customer_id", "linked_person"))
        )
        assert len(links) == masked_df.where(isnull(PERSON_KEY)).count()
        link_is_correct += [
            links[account] == person
            for account, person in ground_truth.items()
            if links[account]
        ]
        linkable_count += sum(
            account_counts[person] > 1 for person in ground_truth.values()
        )
    assert len(link_is_correct) > 100
    assert np.mean(link_is_correct) > 0.75
    assert np.mean(link_is_correct) == pytest.approx(
        result.quality["held_out_precision"], abs=0.1
    )
    assert sum(link_is_correct) / linkable_count == pytest.approx(
        result.quality["held_out_recall"], rel=0.3
    )


def test_unmatched_account_gets_its_own_buyer_id(strained_spark, tmp_path):
    customers = [("no address", None), ("no order", None, 1, "Vila", "QA")]
    orders = [("o", "no address", "created", "2024-01-01")]
    for i in range(30):
        account_a = f"a{i}"
        account_b = f"b{i}"
        person = f"p{i}"
        start = datetime(2024, 1, 1) + timedelta(i * 9)
        customers += [
            (account_a, person, None, "Vila", "QA"),
            (account_b, person if i else None, None, "VILÁ ", "qa"),
        ]
        orders += [
            (account_a, account_a, "created", str(start)),
            (account_b, account_b, "created", str(start + timedelta(0, 100))),
        ]
    folder = write_tables(tmp_path, raw_customers=customers, raw_orders=orders)
    assert {
        row[:5]
        for row in collect_rows(queries.link_anonymous_accounts(strained_spark, folder))
    } == {
        ("b0", "p0", "p0", "city", 100),
        ("no address", None, "account:no address", None, None),
        ("no order", None, "account:no order", None, None),
    }


def test_cohorts_count_unlinked_anonymous_accounts_as_distinct_buyers(spark, tmp_path):
    customers = [("c1", "ann"), ("c2", None), ("c3", None)]
    purchases = [
        ("c1", "2024-1-1"),
        ("c2", "2024-1-9"),
        ("c2", "2024-2-9"),
        ("c3", "2024-2-1"),
    ]
    orders = [
        (f"o{i}", account, "delivered", day)
        for i, (account, day) in enumerate(purchases)
    ]
    folder = write_tables(tmp_path, raw_customers=customers, raw_orders=orders)
    assert sorted(collect_rows(queries.linked_cohort_retention(spark, folder))) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 1, 1, 2, 0.5),
        (date(2024, 2, 1), 0, 1, 1, 1.0),
    ]

"""Test exactly-once results of incremental and streaming jobs under crashes, replays and out-of-order input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    run_reference_query,
    collect_rows,
    run_sql,
    new_session,
    write_tables,
)
from tillhouse.changes.incremental import (
    IncrementalOrders,
    IncrementalRetention,
    IncrementalRevenue,
)
from tillhouse.changes.renumbering import day_ends
from tillhouse.plain_sql import statement
from tillhouse.plans.marts import customer_retention
from tillhouse.plans.staging import parse_orders
from tillhouse.sources.layer import Layer
from tillhouse.sources.replay import Replay
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import SourceTables
from tillhouse.streaming import orders, payments
from tillhouse.streaming.sink import Sink

# Query name -> (job class, raw tables for the initial build, change feeds).
INCREMENTAL_JOBS = {
    "merge_order_updates": (IncrementalOrders, ["orders"], ["order_updates"]),
    "incremental_daily_revenue": (
        IncrementalRevenue,
        ["orders", "payments"],
        ["order_updates", "payment_updates"],
    ),
    "incremental_customer_retention": (
        IncrementalRetention,
        ["orders", "customers"],
        ["order_updates", "customer_updates"],
    ),
}

# Query name -> (job function, streaming inputs, static inputs, output table).
STREAMING_JOBS = {
    "stream_load_payments": (
        payments.load_payments,
        ["csv_records"],
        ["csv_files"],
        "payments",
    ),
    "stream_daily_revenue": (
        payments.daily_revenue,
        ["payments"],
        ["orders"],
        "daily_revenue",
    ),
    "stream_hourly_payments": (
        payments.hourly_payments,
        ["payment_updates"],
        [],
        "hourly_payments",
    ),
    "stream_order_payment_match": (
        payments.match_orders,
        ["order_updates", "payment_updates"],
        [],
        "matches",
    ),
    "stream_order_state": (orders.order_state, ["order_updates"], [], "order_state"),
    "stream_customer_activity": (
        orders.customer_activity,
        ["orders"],
        ["customers"],
        "customer_activity",
    ),
    "stream_purchase_sessions": (
        orders.purchase_sessions,
        ["orders"],
        ["customers"],
        "sessions",
    ),
}


class SimulatedCrash(Exception):
    pass


class CrashBeforeCommit(Layer):
    """Layer that writes a batch's rows and then fails before committing."""

    def apply_once(self, batch_id, write_batch):
        def write_and_crash(txn):
            write_batch(txn)
            raise SimulatedCrash("made up for the test")

        return super().apply_once(batch_id, write_and_crash)


class CrashAfterCommit(Layer):
    """Layer that commits a batch and then fails, so Spark treats the batch as incomplete."""

    def apply_once(self, batch_id, write_batch):
        super().apply_once(batch_id, write_batch)
        raise SimulatedCrash("made up for the test")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return SourceTables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
        ),
    )


def run_incremental(tables: SourceTables, name: str) -> Layer:
    """Run an incremental job on out-of-order updates, with a crash, a replayed batch and redelivered rows."""
    job_cls, raw_tables, feeds = INCREMENTAL_JOBS[name]
    location = new_scratch_path(tables.spark, "test")
    job_cls(Layer(location)).build(*(getattr(tables, table) for table in raw_tables))
    replays = [Replay.shuffled(getattr(tables, feed), 2) for feed in feeds]
    first_batch, second_batch = (
        [replay.batch(batch_id) for replay in replays] for batch_id in range(2)
    )

    assert job_cls(Layer(location)).apply(0, *first_batch)
    rows_before_crash = collect_multiset(job_cls(Layer(location)).read())
    with pytest.raises(SimulatedCrash):
        job_cls(CrashBeforeCommit(location)).apply(1, *second_batch)
    assert not job_cls(Layer(location)).apply(0, *first_batch)
    assert collect_multiset(job_cls(Layer(location)).read()) == rows_before_crash
    assert job_cls(Layer(location)).apply(
        1, *(new.union(old) for new, old in zip(second_batch, first_batch, strict=True))
    )
    return Layer(location)


def run_streaming(tables: SourceTables, name: str) -> Layer:
    """Run a streaming job, crashing after the first batch commits and before the second does. Restart after each crash."""
    start_query, streaming_tables, static_tables, _ = STREAMING_JOBS[name]
    location = new_scratch_path(tables.spark, "test")
    replays = [Replay.shuffled(getattr(tables, table), 2) for table in streaming_tables]
    inputs = [
        *(replay.stream() for replay in replays),
        *(getattr(tables, table) for table in static_tables),
    ]
    for batch_id, crashing_layer_cls in enumerate(
        [CrashAfterCommit, CrashBeforeCommit]
    ):
        for replay in replays:
            replay.release(batch_id)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            start_query(*inputs, Sink(crashing_layer_cls(location))).awaitTermination()
        start_query(*inputs, Sink(Layer(location))).awaitTermination()
    assert Layer(location).snapshot().batch == 1
    return Layer(location)


@pytest.fixture(scope="module")
def finished(tables):
    with ThreadPoolExecutor(4) as pool:
        incremental_futures = {
            name: pool.submit(run_incremental, tables, name)
            for name in INCREMENTAL_JOBS
        }
        yield incremental_futures | {
            name: pool.submit(run_streaming, tables, name) for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_job_matches_full_rebuild(finished, tables, name):
    job = INCREMENTAL_JOBS[name][0](finished[name].result())
    assert_tables_equal(job.read().toArrow(), run_reference_query(name, tables.folder))


def test_stored_last_daily_orders_match_retention_mart(finished):
    layer = finished["incremental_customer_retention"].result()
    assert collect_multiset(layer.read("day_ends")) == collect_multiset(
        day_ends(layer.read("customer_retention"))
    )


def test_updates_with_null_key_are_quarantined_once(finished, tables):
    expected = run_sql(
        tables.folder, "SELECT DISTINCT * FROM order_updates WHERE order_id IS NULL"
    )
    assert expected.num_rows
    assert_tables_equal(
        finished["merge_order_updates"].result().read("set_aside").toArrow(), expected
    )


def test_bad_payment_records_are_quarantined_once(finished, tables):
    payments_filter = (
        "file_id IN (SELECT file_id FROM csv_files WHERE dataset = 'payments')"
    )
    expected = run_sql(
        tables.folder,
        f"FROM ({statement('quarantine_bad_records')}) WHERE {payments_filter}",
    )
    assert expected.num_rows
    assert_tables_equal(
        finished["stream_load_payments"].result().read("quarantine").toArrow(), expected
    )


def test_task_retries_do_not_lose_or_duplicate_rows(strained_spark, tables, layer):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a lost executor, made up for the test")

    def inject_task_failures(df):
        return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)

    source = SourceTables(strained_spark, tables.folder)
    with layer.transaction() as txn:
        mart_df = customer_retention(
            parse_orders(inject_task_failures(source.orders)),
            inject_task_failures(source.customers),
        )
        stored_df = txn.replace("mart", inject_task_failures(mart_df))
    expected = run_reference_query("customer_retention", tables.folder)
    assert_tables_equal(stored_df.toArrow(), expected)
    assert layer.snapshot().row_count("mart") == expected.num_rows


def test_stateful_stream_uses_rocksdb_and_preserves_session_config(
    spark, tables, layer
):
    session = new_session(spark, {})
    original_settings = session.conf.getAll
    replay = Replay.shuffled(SourceTables(session, tables.folder).payment_updates, 1)
    replay.release(0)
    query = payments.hourly_payments(replay.stream(), Sink(layer))
    query.awaitTermination()
    assert all(
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    assert session.conf.getAll == original_settings


def test_rebuild_allows_batches_to_be_reapplied(tables, layer):
    job = IncrementalOrders(layer)
    for _ in range(2):
        job.build(tables.orders)
        assert job.apply(0, tables.order_updates)
    assert_tables_equal(
        job.read().toArrow(), run_reference_query("merge_order_updates", tables.folder)
    )


def test_person_history_is_rewritten_only_from_earliest_change(
    strained_spark, layer, tmp_path
):
    now = datetime(2024, 7, 1)
    hot_customer_orders = [
        (f"h{day}", "house", "delivered", f"2024-3-{day}") for day in range(1, 31)
    ]
    tables = SourceTables(
        strained_spark,
        write_tables(
            tmp_path / "tables",
            raw_customers=[
                ("c1", "ann"),
                ("c2", "bo"),
                ("c3", "cy"),
                ("c4", "di"),
                ("house", "shop"),
            ],
            raw_orders=[
                (f"o{n}", f"c{n}", "delivered", f"2024-1-{n}") for n in (1, 2, 3, 4)
            ]
            + hot_customer_orders,
            customer_updates=[
                (1, now, now, "c1", "bo"),
                (2, now, now, "c3", "cy", 99, "moved"),
            ],
            order_updates=[
                (1, now, now, "o5", "c4", "created", "2024-7-1"),
                (2, now, now, "new", "house", "delivered", "2024-7-1"),
                (3, now, now, "h29", "house", "canceled", "2024-3-29"),
            ],
        ),
    )
    job = IncrementalRetention(layer)
    job.build(tables.orders, tables.customers)
    job.apply(0, tables.order_updates, tables.customer_updates)
    latest_part = layer.snapshot().tables["customer_retention"].parts[-1]
    written_df = strained_spark.read.parquet((layer.location / latest_part.folder).path)
    assert set(collect_rows(written_df.select("order_id"))) == {
        ("o1",),
        ("o2",),
        ("h29",),
        ("h30",),
        ("new",),
    }
    assert_tables_equal(
        job.read().toArrow(),
        run_reference_query("incremental_customer_retention", tables.folder),
    )


def test_restarted_stream_picks_up_new_static_orders(spark, layer, tmp_path):
    payment_rows = [("early", 1, None, 1, Decimal(1)), ("late", 1, None, 1, Decimal(2))]
    source = SourceTables(
        spark, write_tables(tmp_path / "payments", raw_payments=payment_rows)
    )
    replay = Replay(source.payments, expr("int(order_id = 'late')"))
    for batch_id, order_id in enumerate(["early", "late"]):
        orders_dir = write_tables(
            tmp_path / order_id, raw_orders=[(order_id, None, "delivered", "2024-1-1")]
        )
        replay.release(batch_id)
        payments.daily_revenue(
            replay.stream(), SourceTables(spark, orders_dir).orders, Sink(layer)
        ).awaitTermination()
    assert collect_rows(layer.read("daily_revenue").select("daily_revenue")) == [(3,)]
    assert len(layer.snapshot().tables) == 2

"""Entry points that run the streaming jobs on a directory of source tables.

Each input table is replayed as a stream in several batches. The job stops after each batch and resumes from
its checkpoint for the next. Each entry point returns the final state of the output table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.layer import Layer
from tillhouse.sources.replay import DEFAULT_NUM_BATCHES, Replay
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import SourceTables
from tillhouse.streaming import orders, payments
from tillhouse.streaming.sink import Sink


def stream_load_payments(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Load typed payments from a stream of CSV records, quarantining invalid records."""
    tables = SourceTables(spark, data_dir)
    records_replay = Replay.shuffled(tables.csv_records, batches)
    return _run_streaming_job(
        payments.load_payments, [records_replay], [tables.csv_files], batches
    ).read("payments")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Compute daily revenue and payment counts from a stream of payments joined to the stored orders."""
    tables = SourceTables(spark, data_dir)
    layer = _run_streaming_job(
        payments.daily_revenue,
        [Replay.shuffled(tables.payments, batches)],
        [tables.orders],
        batches,
    )
    return layer.read("daily_revenue").select(
        "order_date", "daily_revenue", "payment_count"
    )


def stream_hourly_payments(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Aggregate incoming payments by hour and type, deduplicating redelivered updates."""
    replays = Replay.by_arrival(
        [SourceTables(spark, data_dir).payment_updates], batches
    )
    return _run_streaming_job(payments.hourly_payments, replays, [], batches).read(
        "hourly_payments"
    )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Match each new order to its payments in the first 24 hours, keeping unpaid orders with null payment columns."""
    tables = SourceTables(spark, data_dir)
    replays = Replay.by_arrival([tables.order_updates, tables.payment_updates], batches)
    return _run_streaming_job(payments.match_orders, replays, [], batches).read(
        "matches"
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Compute each order's current status from a stream with duplicate and out-of-order updates."""
    replays = Replay.by_arrival([SourceTables(spark, data_dir).order_updates], batches)
    return _run_streaming_job(orders.order_state, replays, [], batches).read(
        "order_state"
    )


def stream_customer_activity(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Compute each person's cohort, order count and latest purchase gap from orders that arrive out of order."""
    tables = SourceTables(spark, data_dir)
    layer = _run_streaming_job(
        orders.customer_activity,
        [Replay.shuffled(tables.orders, batches)],
        [tables.customers],
        batches,
    )
    return layer.read("customer_activity")


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Sessionize orders placed minutes apart, so that split baskets are not counted as repeat purchases."""
    tables = SourceTables(spark, data_dir)
    layer = _run_streaming_job(
        orders.purchase_sessions,
        [Replay.shuffled(tables.orders, batches)],
        [tables.customers],
        batches,
    )
    return layer.read("sessions")


def _run_streaming_job(
    start: Callable[..., StreamingQuery],
    replays: Sequence[Replay],
    static_dfs: Sequence[DataFrame],
    batches: int,
) -> Layer:
    streams = [replay.stream() for replay in replays]
    location = new_scratch_path(streams[0].sparkSession, "stream")
    for batch_number in range(batches):
        for replay in replays:
            replay.release(batch_number)
        start(*streams, *static_dfs, Sink(Layer(location))).awaitTermination()
    return Layer(location)

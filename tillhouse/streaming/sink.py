"""Streaming sink that writes to a layer with exactly-once semantics."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import is_local
from tillhouse.sources.layer import Layer, Transaction

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """The layer that stores a streaming job's tables and checkpoint, and the job's trigger.

    The default ``trigger`` processes all available data and stops. ``{"processingTime": "1 minute"}``
    keeps the job running.
    """

    layer: Layer
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def start(
        self,
        stream_df: DataFrame,
        table_schemas: Mapping[str, StructType],
        process_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
        cluster_by: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Create any missing tables in ``table_schemas`` and run ``process_batch`` in a transaction per micro-batch.

        The batch ID is committed atomically with the data. If the job stops after that commit but before
        Spark's checkpoint commit, Spark replays the batch and the layer skips it.
        """
        with self.layer.transaction() as txn:
            for name, schema in table_schemas.items():
                txn.create(name, schema, (cluster_by or {}).get(name))

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.layer.apply_once(
                batch_id, lambda txn: process_batch(txn, batch_df)
            ):
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**self.trigger)
        )
        return writer.start(
            checkpointLocation=(self.layer.location / "_checkpoint").path
        )

    def index(self, prefix: str, df: DataFrame, cluster_column: str) -> str:
        """Store ``df`` as a lookup table clustered by ``cluster_column`` and return the table name.

        A job that resumes with the same query plan and input files reuses the existing table.
        """
        input_files = df.inputFiles()
        version = (
            uuid.uuid5(uuid.NAMESPACE_URL, f"{df.semanticHash()} {sorted(input_files)}")
            if input_files
            else uuid.uuid4()
        )
        table_name = f"{prefix}_{version.hex}"
        with self.layer.transaction() as txn:
            if table_name not in txn.tables:
                txn.tables = {
                    name: table
                    for name, table in txn.tables.items()
                    if name.rpartition("_")[0] != prefix
                }
                txn.replace(table_name, df, cluster_by=cluster_column)
        return table_name

    def upsert(
        self, aggregated_df: DataFrame, table_name: str, key_columns: list[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the groups that each batch updates."""

        def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
            txn.upsert(table_name, batch_df, key_columns)

        with _with_default_state_settings(aggregated_df.sparkSession):
            return self.start(
                aggregated_df,
                {table_name: aggregated_df.schema},
                process_batch,
                "update",
            )


@contextmanager
def _with_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset stateful query settings. A query copies the settings when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens its own state stores in every batch, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Replay a stored table as a sequence of simulated ingestion batches, for backfills and test runs."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    lit,
    percentile_approx,
    pmod,
    to_date,
)

from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, new_scratch_path

DEFAULT_NUM_BATCHES = 3


class Replay:
    """A table split into numbered batches that can be read individually or released to a stream.

    Each batch is stored in its own directory, like a real delivery. This gives Spark accurate size
    statistics, so it can broadcast a small batch in a join instead of shuffling a large stored table.
    """

    def __init__(self, df: DataFrame, batch_number: Column):
        self._spark = df.sparkSession
        self._schema = df.schema
        replay_dir = new_scratch_path(self._spark, "replay")
        self._waiting = replay_dir / "waiting"
        self._released = replay_dir / "released"
        df.withColumn("batch", batch_number).write.options(
            **COMPRESSION_OPTIONS
        ).partitionBy("batch").parquet(self._waiting.path)
        self._released.make_folder()

    @classmethod
    def shuffled(
        cls, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
    ) -> "Replay":
        """Hash-partition rows that have no arrival time into batches, so every batch contains late data."""
        return cls(df, pmod(F.hash(*df.columns), lit(num_batches)))

    @classmethod
    def by_arrival(
        cls, feeds: Sequence[DataFrame], num_batches: int = DEFAULT_NUM_BATCHES
    ) -> list["Replay"]:
        """Split several feeds at shared ``received_at`` boundaries into batches of roughly equal size."""
        quantiles = [i / num_batches for i in range(1, num_batches)]
        arrivals_df = union_all(feed.select("received_at") for feed in feeds)
        boundaries = arrivals_df.select(
            percentile_approx("received_at", quantiles, 100).cast("array<string>")
        ).first()[0]
        after_boundary_flags = (
            expr(f"CAST(received_at > TIMESTAMP_NTZ '{boundary}' AS INT)")
            for boundary in boundaries or []
        )
        batch_number = sum(after_boundary_flags, lit(0))
        return run_concurrently(*(partial(cls, feed, batch_number) for feed in feeds))

    @classmethod
    def by_day(
        cls, feeds: Sequence[DataFrame]
    ) -> tuple[list[datetime.date], list["Replay"]]:
        """Split several feeds into one batch per ``received_at`` date in any feed. Return the dates and the replays."""
        received_date = to_date("received_at")
        dates = sorted(
            date
            for (date,) in union_all(feed.select(received_date) for feed in feeds)
            .distinct()
            .dropna()
            .collect()
        )
        batch_number = array_position(lit(dates).cast("array<date>"), received_date) - 1
        return dates, run_concurrently(
            *(partial(cls, feed, batch_number) for feed in feeds)
        )

    def batch(self, batch_number: int) -> DataFrame:
        """Read a batch that has not been released yet."""
        batch_dir = self._waiting / f"batch={batch_number}"
        batch_dir.make_folder()
        return self._spark.read.schema(self._schema).parquet(batch_dir.path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all released batches, including those released later."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._released.path, recursiveFileLookup=True
        )

    def release(self, batch_number: int) -> None:
        """Move a batch into the stream's source directory."""
        batch_dir = self._waiting / f"batch={batch_number}"
        if batch_dir.exists():
            batch_dir.move_to(self._released / str(batch_number))

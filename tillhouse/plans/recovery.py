"""Crash recovery testing: inject failures into the daily job and restart it from persisted state."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.refresh import RefreshReport, refresh
from tillhouse.sources.archive import Delivery
from tillhouse.sources.layer import Transaction
from tillhouse.sources.snapshot import Part
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Stopped(BaseException):
    """Simulates a killed process: it triggers neither retries nor cleanup."""

    def __init__(self, layer: str, failure_point: str):
        super().__init__(failure_point)
        self.layer = layer


class _StoppedMidWrite(Transaction):
    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Part:
        super()._write(name, df.sample(0.5, seed=1), partition_by)
        raise Stopped("raw", f"while writing raw.{name}")


class _StoppedBeforeWriting(Transaction):
    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Part:
        raise Stopped("marts", "between staging and marts")


def refresh_with_stops(
    spark: SparkSession, folder: str, deliveries: Iterable[Delivery]
) -> list[RefreshReport]:
    """Run the daily job for each delivery on the warehouse in ``folder``, injecting two simulated crashes.

    The first run to write a raw table crashes mid-write, and the first to finish staging crashes
    before writing the marts. Every attempt reopens the warehouse, as a new process would.
    """
    pending_failures = {"raw": _StoppedMidWrite, "marts": _StoppedBeforeWriting}
    reports = []
    for delivery in deliveries:
        while True:
            warehouse = Warehouse(spark, folder)
            for layer, transaction_type in pending_failures.items():
                warehouse.layers[layer].transaction_type = transaction_type
            try:
                reports.append(refresh(warehouse, delivery.folder, delivery.file_names))
                break
            except Stopped as crash:
                logger.warning(
                    "Stopped the run of %s %s; starting it again", delivery.date, crash
                )
                del pending_failures[crash.layer]
    return reports

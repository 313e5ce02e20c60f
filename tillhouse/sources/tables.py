"""Readers for the source tables used by queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.schemas import CUSTOMERS, DATASETS, ORDERS, PAYMENTS, Dataset
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SourceTables:
    """The raw tables, their change feeds, and the archive of delivered files.

    Each is a Parquet file or directory in ``folder``, such as ``raw_orders.parquet``. If ``folder`` is a
    warehouse, the raw tables are instead read from a single snapshot of its raw layer.
    """

    spark: SparkSession
    folder: str

    @property
    def customers(self) -> DataFrame:
        return self._raw(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self._raw(ORDERS)

    @property
    def payments(self) -> DataFrame:
        return self._raw(PAYMENTS)

    @property
    def raw(self) -> dict[str, DataFrame]:
        """The three raw tables, keyed by dataset name."""
        return {dataset.name: self._raw(dataset) for dataset in DATASETS}

    @property
    def customer_updates(self) -> DataFrame:
        return self._read("customer_updates", schemas.change_feed_schema(CUSTOMERS))

    @property
    def order_updates(self) -> DataFrame:
        return self._read("order_updates", schemas.change_feed_schema(ORDERS))

    @property
    def payment_updates(self) -> DataFrame:
        return self._read("payment_updates", schemas.change_feed_schema(PAYMENTS))

    @property
    def csv_files(self) -> DataFrame:
        return self._read("csv_files", schemas.ARCHIVED_FILES_SCHEMA)

    @property
    def csv_records(self) -> DataFrame:
        return self._read("csv_records", schemas.ARCHIVED_RECORDS_SCHEMA)

    @cached_property
    def _raw_layer(self) -> Snapshot:
        return Warehouse(self.spark, self.folder).raw.snapshot()

    def _raw(self, dataset: Dataset) -> DataFrame:
        if dataset.name in self._raw_layer.tables:
            return self._raw_layer.read(dataset.name)
        return self._read(f"raw_{dataset.name}", dataset.schema)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

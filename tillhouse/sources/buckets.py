"""Spark bucketing for folders that are not registered in a catalog.

Rows with the same value in the bucket column go to the same bucket. Spark can then group and join on that column
without a shuffle, provided both sides of a join have the same number of buckets. Spark reads bucketing metadata
only from its catalog, so a folder is temporarily registered as an external table while it is written or opened.
Dropping an external table does not delete its files.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.quoting import quote_literal, quoted
from tillhouse.sources.storage import Location

# Target input size per bucket. Buckets can shrink to the minimum size if that increases parallelism.
BUCKET_BYTES = 256 << 20
MIN_BUCKET_BYTES = 16 << 20

# A bucket written by more than this multiple of the median task count is too large for one task to read.
_MAX_SKEW = 4


class Buckets(NamedTuple):
    column: str
    number: int

    @classmethod
    def for_size(cls, spark: SparkSession, column: str, size: int) -> "Buckets":
        """Choose a bucket count for about ``size`` bytes of input."""
        num_buckets = max(
            size // BUCKET_BYTES + 1,
            min(size // MIN_BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        )
        return cls(
            column,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Rebalance by the bucket column so each bucket is written as few files. Spark splits skewed partitions."""
        return (
            df.hint("rebalance", self.number, col(self.column))
            if self.number > 1
            else df
        )

    def write(self, writer: DataFrameWriter, folder: Location) -> None:
        """Write bucketed data to a new folder. The input should come from :meth:`deal` or have the same bucketing."""
        with _temporary_table_name(folder.spark) as table_name:
            writer.bucketBy(self.number, self.column).saveAsTable(
                table_name, "parquet", path=folder.qualified()
            )

    def are_even(self, folder: Location) -> bool:
        """Return whether file counts are balanced across buckets. A skewed folder should be read without bucketing."""
        if self.number == 1:
            return True
        files_per_bucket = Counter(
            int(match[1])
            for name in folder.names()
            if (match := re.match(r"part-.*_(\d+)\.", name))
        )
        file_counts = [files_per_bucket[bucket_id] for bucket_id in range(self.number)]
        return max(file_counts) <= _MAX_SKEW * max(median_low(file_counts), 1)

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION {quote_literal(folder.qualified())}"
                f" CLUSTERED BY ({quoted(self.column)}) INTO {self.number} BUCKETS"
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tillhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

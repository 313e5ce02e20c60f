"""Data freshness monitoring, independent of the scheduled runs and sharing only the warehouse with them."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    datediff,
    expr,
    from_json,
    lit,
    map_values,
)

from tillhouse.functions.quoting import quoted
from tillhouse.plans.lineage import ORIGIN
from tillhouse.sources.catalog import NOTES_TABLE
from tillhouse.sources.warehouse import LAYER_SCHEMAS, Warehouse


class FreshnessMonitor:
    """Queries the warehouse in ``folder`` through the catalog, like a dashboard. Can be created before the first run."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self._spark, self._prefix = spark, prefix
        Warehouse(spark, folder).register(prefix)

    def read(self, today: datetime.date) -> DataFrame:
        """Return current freshness metrics, with one row per raw, staging and mart table.

        Each row has the ``row_count``, the date of the run that published the table, and the dates of its oldest and
        newest source files. ``stale_days`` is the age of the oldest, and ``rows_replaced`` is the number of rows
        replaced by today's run. Dates are null for a table that was never written by a run with a run date.
        """
        count_queries, metadata_queries = [], []
        for layer, table_names in LAYER_SCHEMAS.items():
            schema = quoted(self._prefix + layer)
            count_queries += [
                f"SELECT '{layer}.{name}' AS table_name, count(*) AS n FROM {schema}.{name}"
                for name in table_names
            ]
            metadata_queries += [
                f"SELECT '{layer}.' || name AS table_name, notes FROM {schema}.{NOTES_TABLE}"
            ]
        # Use a single statement so that no commit can land between reading a table's row count and its metadata.
        metrics_df = self._spark.sql(
            f"SELECT *, NULL AS notes FROM ({' UNION ALL '.join(count_queries)})"
            f" UNION ALL SELECT table_name, NULL, notes FROM ({' UNION ALL '.join(metadata_queries)})"
        )
        origin = from_json(F.max("notes"), ORIGIN).alias("origin")
        table_stats_df = (
            metrics_df.groupBy("table_name")
            .agg(F.max("n").alias("row_count"), origin)
            .where("row_count IS NOT NULL")
        )
        source_dates = map_values("origin.sources")
        return table_stats_df.select(
            "table_name",
            "row_count",
            "origin.published_on",
            array_min(source_dates).alias("oldest_source"),
            array_max(source_dates).alias("newest_source"),
            datediff(lit(today), array_min(source_dates)).alias("stale_days"),
            expr(
                f"IF(origin.published_on = DATE '{today}', origin.rows_replaced, 0) AS rows_replaced"
            ),
        )

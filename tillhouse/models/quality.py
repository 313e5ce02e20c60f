"""Model results, and the computation and storage of their quality metrics."""

import datetime
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.operators.calendars import cumulative_window
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import get_shared_folder
from tillhouse.sources.storage import Location

_METRICS_SCHEMA = (
    "model string, source string, measured_at timestamp, figure string, value double"
)


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and named quality metrics. A metric is None if there is no data to compute it from."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def write_quality_metrics(
    spark: SparkSession, model: str, source: str, metrics: Mapping[str, float | None]
) -> None:
    """Append the metrics from one run of ``model`` on the tables in ``source``. See :func:`read_quality_metrics`."""
    now = datetime.datetime.now(datetime.timezone.utc)
    rows = [
        (model, source, now, name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    create_small_df(spark, rows, _METRICS_SCHEMA).coalesce(1).write.parquet(
        (_quality_folder(spark) / uuid.uuid4().hex).path
    )


def read_quality_metrics(spark: SparkSession) -> DataFrame:
    """Read the metrics of all runs in the shared folder, one metric per row. Booleans are stored as 1 or 0."""
    _quality_folder(spark).make_folder()
    return spark.read.schema(_METRICS_SCHEMA).parquet(
        _quality_folder(spark).path, recursiveFileLookup=True
    )


def _quality_folder(spark: SparkSession) -> Location:
    return get_shared_folder(spark) / "tillhouse" / "model_quality"


def area_under_roc(df: DataFrame, score: Column, label_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative one, with ties counting half.

    Only distinct scores are sorted, so ``score`` must have low cardinality, such as days or a rounded probability.
    """
    counts = df.groupBy(score.alias("score")).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked = counts.withColumn(
        "beaten",
        F.sum("negatives").over(cumulative_window("score")) - col("negatives") / 2,
    )
    totals = ranked.selectExpr(
        "sum(positives * beaten)", "sum(positives)", "sum(negatives)"
    )
    u_statistic, positives, negatives = totals.first()
    return u_statistic / (positives * negatives) if positives and negatives else None

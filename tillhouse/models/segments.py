"""Customer segmentation."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from tillhouse.metrics.customers import rfm_measures
from tillhouse.models.quality import ModelResult

logger = logging.getLogger(__name__)

_FEATURE_EXPRS = (
    "ln(1 + recency_days)",
    "ln(frequency)",
    "ln(1 + greatest(CAST(monetary AS DOUBLE), 0))",
)

# A standard deviation this small is floating-point noise on a constant feature.
_ZERO_VARIANCE_THRESHOLD = 1e-9


def rfm_clusters(
    buyers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> ModelResult:
    """Cluster buyers with k-means on recency, frequency and monetary value, numbering clusters by ascending spend.

    Features are log-transformed and scaled to unit variance so that neither a single feature nor a few
    very large buyers dominate. With fewer distinct points than ``num_clusters``, each point becomes its
    own cluster; this is logged as a warning and reflected in the ``clusters`` metric.
    """
    rfm_df, _ = rfm_measures(buyers)
    num_rows, *stddevs = rfm_df.selectExpr(
        "count(*)", *(f"stddev_pop({expr})" for expr in _FEATURE_EXPRS)
    ).first()
    # Spark's k-means fails if k exceeds the number of points.
    max_clusters = (
        rfm_df.selectExpr(*_FEATURE_EXPRS).distinct().limit(num_clusters).count()
    )
    if max_clusters < num_clusters:
        logger.warning(
            "There are only %d distinct points, so there cannot be %d clusters",
            max_clusters,
            num_clusters,
        )
    num_clusters = max_clusters
    if num_clusters < 2:
        return ModelResult(
            rfm_df.withColumn("cluster", lit(0)),
            {"clusters": num_clusters, "unexplained_variance": None},
        )
    scales = [
        stddev if stddev > _ZERO_VARIANCE_THRESHOLD else 1.0 for stddev in stddevs
    ]
    scaled_features = (
        F.expr(expr) / scale for expr, scale in zip(_FEATURE_EXPRS, scales, strict=True)
    )
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=5e-3).fit(
        features_df.select("features")
    )

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster_rank = get(
        lit(
            [clusters_by_spend.index(cluster) for cluster in range(len(centroid_spend))]
        ),
        "prediction",
    )
    assignments = model.transform(features_df).select(
        *rfm_df.columns, cluster_rank.alias("cluster")
    )
    unexplained_variance = model.summary.trainingCost / (
        num_rows * sum(stddev > _ZERO_VARIANCE_THRESHOLD for stddev in stddevs) or 1
    )
    return ModelResult(
        assignments,
        {"clusters": len(centroid_spend), "unexplained_variance": unexplained_variance},
    )

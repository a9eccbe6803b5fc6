"""Deterministic k-means clustering of products."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, PRODUCT, WEEK
from weekcast.models.training import choose_partition_count
from weekcast.sources.workspace import cached, checkpoint

CLUSTER = "cluster_no"
N_CLUSTERS = 4
MAX_STARTS = 10

_MONTHS = range(1, 13)


def compute_month_profiles(panel_df: DataFrame) -> DataFrame:
    """Compute each product's ``month_profile``: mean weekly demand for January to December, normalised to sum to 1.

    Months with no rows or negative demand count as 0. A product with no demand gets all zeros.
    """
    monthly_df = panel_df.groupBy(PRODUCT, F.month(WEEK).alias("month")).agg(
        F.avg(DEMAND).alias("mean")
    )
    monthly_means = [
        F.greatest(F.max(F.when(F.col("month") == month, F.col("mean"))), F.lit(0.0))
        for month in _MONTHS
    ]
    shares = F.transform(
        "levels", lambda x: F.coalesce(F.try_divide(x, "total"), F.lit(0.0))
    )
    return (
        monthly_df.groupBy(PRODUCT)
        .agg(F.array(*monthly_means).alias("levels"))
        .withColumn("total", F.aggregate("levels", F.lit(0.0), lambda acc, x: acc + x))
        .select(PRODUCT, shares.alias("month_profile"))
    )


def add_clusters(
    df: DataFrame, features_col: str, n_clusters: int = N_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on an array column.

    Clusters are numbered in centroid sort order. None is empty unless there are fewer distinct points than clusters.
    """
    df = checkpoint(df)
    distinct_df = df.groupBy(features_col).agg(F.count("*").alias("weight"))
    n_distinct = distinct_df.count()
    if min(n_clusters, n_distinct) < 2:
        return df.withColumn(CLUSTER, F.lit(0))

    # MLlib's sampling depends on partitioning and row order, so derive both from the data to keep it deterministic.
    partitioned_df = distinct_df.repartition(
        choose_partition_count(n_distinct), features_col
    ).sortWithinPartitions(features_col)
    with cached(
        partitioned_df.select(
            array_to_vector(F.col(features_col)).alias("vector"), "weight"
        )
    ) as points_df:
        model = _fit_without_empty_clusters(
            points_df, min(n_clusters, n_distinct), seed
        )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered_df = model.transform(
        df.withColumn("vector", array_to_vector(F.col(features_col)))
    )
    return clustered_df.select(*df.columns, cluster_ids[F.col(CLUSTER)].alias(CLUSTER))


def _fit_without_empty_clusters(
    points_df: DataFrame, n_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying from distinct random points if a run ends with an empty cluster."""
    kmeans = KMeans(
        k=n_clusters,
        featuresCol="vector",
        weightCol="weight",
        predictionCol=CLUSTER,
        maxIter=200,
        tol=1e-5,
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setParams(
            seed=seed + attempt, initMode="random" if attempt else "k-means||"
        ).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")

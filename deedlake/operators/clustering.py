"""K-means clustering on standardised columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
)

from deedlake.operators.linear import compute_max_abs_scales

Centroids = list[list[float]]

# Stop once no centroid moves further than this. Convergence is guaranteed because every iteration lowers the cost.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_INT = 2**31 - 1


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale finite columns to mean 0 and standard deviation 1. A constant column becomes 0."""
    df = df.withColumns(
        {
            name: col(name) / scale
            for name, scale in compute_max_abs_scales(df, columns).items()
        }
    )
    stat_exprs = [
        struct(F.min(name) < F.max(name), avg(name), stddev_pop(name))
        for name in columns
    ]
    z_scores = {
        name: (col(name) - mean) / stddev if has_variance and stddev else lit(0.0)
        for name, (has_variance, mean, stddev) in zip(
            columns, df.agg(*stat_exprs).first(), strict=True
        )
    }
    return df.withColumns(z_scores)


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add a `cluster` label from 0 to `k` - 1. No cluster is empty if there are at least `k` distinct points.

    `df` is scanned once per iteration, so it should be cheap to read.
    """
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    features_df = df.select(array_to_vector(array(*feature_cols)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=_MAX_INT, tol=_CONVERGENCE_TOLERANCE).fit(
        features_df
    )
    centroids = _reseed_empty_clusters(
        df, feature_cols, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return df.withColumn(
        "cluster", _nearest_centroid(feature_cols, centroids)["cluster"]
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid, strict=True)
        )

    candidates = [
        struct(
            expr(squared_distance_sql(centroid)).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed any clusters that k-means left empty, one at a time, with the point farthest from its centroid."""
    while True:
        nearest = col("_nearest")
        farthest = F.max(
            struct(nearest["distance"], array(*feature_cols).alias("point"))
        ).alias("worst")
        assigned_df = df.withColumn(
            "_nearest", _nearest_centroid(feature_cols, centroids)
        )
        clusters = sorted(
            assigned_df.groupBy(nearest["cluster"].alias("number"))
            .agg(farthest)
            .collect()
        )
        centroids = [centroids[cluster.number] for cluster in clusters]
        distance, point = max(cluster.worst for cluster in clusters)
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)

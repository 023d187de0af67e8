"""Cluster titles by their rank distances, to choose where to trial the recommender."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.analytics.scoreboard import filter_comparable_days, mean_distances
from rankflow.runtime import checkpoint, checkpoint_with_metric


def segment_titles(distances: DataFrame, segments: int = 4) -> DataFrame:
    """Return each title's three mean distances and its zero-based k-means ``segment``.

    Segments are ordered by their centroid's distance between display order and sales.
    """
    titles = checkpoint(
        filter_comparable_days(distances).groupBy("cid_title").agg(*mean_distances())
    )
    points = titles.withColumn("point", F.array(*titles.columns[1:]))
    return points.withColumn(
        "segment", _nearest_centroid_index(sorted(_fit_centroids(points, segments)))
    ).drop("point")


def _squared_distances(centroids: list[list[float]]) -> Column:
    distances = (
        sum((F.col("point")[i] - x) ** 2 for i, x in enumerate(c)) for c in centroids
    )
    return F.array(*distances).cast("array<double>")


def _nearest_centroid_index(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    weighted_points = points.groupBy("point").count().sortWithinPartitions("point")
    distinct_points, num_points = checkpoint_with_metric(weighted_points, F.count("*"))
    if num_points <= k:
        return [row.point for row in distinct_points.collect()]
    features = distinct_points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, weightCol="count", seed=0, maxIter=50).fit(features)
    return reseed_empty_clusters(
        distinct_points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )


def reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed empty or missing clusters with the farthest point until k clusters are non-empty.

    Requires at least k distinct points. A centroid placed on a point always retains that point, so
    this takes at most k iterations.
    """
    while True:
        farthest = F.max(F.struct(F.array_min(_squared_distances(centroids)), "point"))
        farthest_by_cluster = dict(
            points.groupBy(_nearest_centroid_index(centroids)).agg(farthest).collect()
        )
        centroids = [centroids[index] for index in sorted(farthest_by_cluster)]
        if len(centroids) == k:
            return centroids
        centroids.append(max(farthest_by_cluster.values()).point)

"""Segment vendors with k-means on award count, mean award amount and number of agencies."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.money import mean_amount
from tenderlens.sources.scratch import materialize

CLUSTER_FEATURES = {
    "volume": "ln(award_count)",
    "size": "round(ln(avg_award), 12)",
    "reach": "log1p(agency_count)",
}

_MIN_TASKS = 4
_POINTS_PER_TASK = 200_000

Centroid = tuple[float, ...]


def vendor_profiles(awards: DataFrame) -> DataFrame:
    """Return the award count, mean award and distinct agency count for each non-null vendor."""
    return (
        awards.filter("vendor_name IS NOT NULL")
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("award_count"),
            mean_amount().alias("avg_award"),
            F.count_distinct("agency_name").alias("agency_count"),
        )
    )


def vendor_segments(
    awards: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return vendor profiles with a ``segment``, numbered from 1 in ascending order of volume."""
    profiles = materialize(vendor_profiles(awards))
    points, vendor_count = _standardize_features(profiles)
    centroids = _fit_centroids(points, vendor_count, num_segments, seed)
    return points.select(
        *profiles.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _standardize_features(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Add each feature scaled to zero mean and unit variance, or 0 if constant. Also return the vendor count."""
    stat_exprs = (
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
        for expr in CLUSTER_FEATURES.values()
    )
    vendor_count, *stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    # Nine digits are precise enough and drop the low-order bits, which depend on summation order.
    scaled_features = {
        name: (
            F.expr(f"({expr} - ({mean:.9e})) / {stddev:.9e}") if stddev else F.lit(0.0)
        )
        for (name, expr), (mean, stddev) in zip(CLUSTER_FEATURES.items(), stats)
    }
    return profiles.withColumns(scaled_features), vendor_count


def _fit_centroids(
    points: DataFrame, vendor_count: int, num_segments: int, seed: int
) -> list[Centroid]:
    # k-means initialization samples by row position, so partition and sort the points deterministically.
    weighted_points = (
        points.groupBy(*CLUSTER_FEATURES)
        .count()
        .repartition(_MIN_TASKS + vendor_count // _POINTS_PER_TASK, *CLUSTER_FEATURES)
        .sortWithinPartitions(*CLUSTER_FEATURES)
        .withColumn("features", array_to_vector(F.array(*CLUSTER_FEATURES)))
        .persist()
    )
    try:
        sample = weighted_points.select(*CLUSTER_FEATURES).take(num_segments + 1)
        if len(sample) <= num_segments:
            return sorted(map(tuple, sample)) or [(0.0,) * len(CLUSTER_FEATURES)]
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=0.01
        ).fit(weighted_points)
        return _reseed_empty_clusters(
            weighted_points,
            [tuple(map(float, c)) for c in model.clusterCenters()],
            num_segments,
        )
    finally:
        weighted_points.unpersist()


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centroid."""
    while True:
        clusters = points.select(
            *CLUSTER_FEATURES, _nearest_centroid(centroids).alias("nearest")
        ).groupBy("nearest.segment")
        # Collects at most one row per centroid.
        farthest_points = dict(
            clusters.agg(
                F.max(F.struct("nearest.distance", *CLUSTER_FEATURES))
            ).collect()
        )
        centroids = sorted(centroids[segment - 1] for segment in farthest_points)
        if len(centroids) == num_segments:
            return centroids
        centroids.append(tuple(max(farthest_points.values())[1:]))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its 1-based ``segment`` number."""

    def squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(CLUSTER_FEATURES, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {i} AS segment)"
        for i, centroid in enumerate(centroids, start=1)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")

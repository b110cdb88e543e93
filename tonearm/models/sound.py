"""Similarity search and clustering of tracks in the space of the seven audio features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.views import deduplicate_recordings
from tonearm.operators.columns import with_computed
from tonearm.operators.neighbours import nearest_neighbours
from tonearm.schemas import AUDIO_FEATURES
from tonearm.workspace import materialize

Point = Sequence[float]


def similar_recordings(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each recording with no null audio features."""
    recordings = deduplicate_recordings(tracks.dropna(subset=AUDIO_FEATURES))
    neighbours = nearest_neighbours(recordings, "track_id", AUDIO_FEATURES, k)
    return neighbours.withColumnRenamed("other", "similar_track_id")


def sound_clusters(tracks: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return each track's k-means cluster and its distance to that cluster's mean.

    Both are null for a track with a missing feature.
    """
    coordinates = (
        F.zeroifnull(name).cast("double").alias(name) for name in AUDIO_FEATURES
    )
    has_all_features = F.expr(" + ".join(AUDIO_FEATURES)).isNotNull()
    track_features = tracks.select(
        "id", has_all_features.alias("measured"), *coordinates
    )
    points = materialize(
        track_features.filter("measured").groupBy(*AUDIO_FEATURES).count(), "points"
    )
    centroids = means = [[0.0] * len(AUDIO_FEATURES)]
    if not points.isEmpty():
        centroids, means = _fill_empty_clusters(
            points, _fit_centroids(points, k, seed), k
        )

    mean = F.lit(means)[F.col("cluster")]
    sq_distance = sum(
        (F.col(name) - mean[axis]) ** 2 for axis, name in enumerate(AUDIO_FEATURES)
    )
    return _with_nearest_centroid(track_features, centroids).select(
        "id",
        F.when(F.col("measured"), F.col("cluster")).alias("cluster_id"),
        F.when(F.col("measured"), F.sqrt(sq_distance)).alias("distance"),
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Fit k-means centroids to the distinct points, weighting each by its ``count``."""
    sample = points.select(*AUDIO_FEATURES).take(k + 1)
    if len(sample) <= k:
        return sorted(map(list, sample))
    training = points.withColumn("features", array_to_vector(F.array(*AUDIO_FEATURES)))
    # Spark fails if initialisation yields fewer than k centroids; only random mode guarantees k.
    kmeans = KMeans(
        k=k, seed=seed, initMode="random", weightCol="count", maxIter=50, tol=5e-3
    )
    return sorted(
        centroid.tolist() for centroid in kmeans.fit(training).clusterCenters()
    )


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> tuple[list[Point], list[Point]]:
    """Return the centroids and means of non-empty clusters, ``k`` of them if possible.

    K-means can leave a cluster empty. Its centroid is then reseeded at the point farthest from its
    nearest centroid.
    """
    mean_expr = F.array(
        *(F.expr(f"sum({name} * count) / sum(count)") for name in AUDIO_FEATURES)
    )
    while True:
        assigned = _with_nearest_centroid(points, centroids)
        non_empty = sorted(assigned.groupBy("cluster").agg(mean_expr).collect())
        centroids, means = [centroids[index] for index, _ in non_empty], [
            mean for _, mean in non_empty
        ]
        if len(centroids) == k:
            return centroids, means
        sq_distance, *farthest = assigned.select(
            F.max(F.struct("gap", *AUDIO_FEATURES))
        ).first()[0]
        if sq_distance == 0:
            return centroids, means
        centroids.append(farthest)


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and the squared distance to it as ``gap``."""

    def sq_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - {value}D, 2)"
            for name, value in zip(AUDIO_FEATURES, centroid)
        )

    distances = with_computed(
        points, "gaps", F.expr(f"array({', '.join(map(sq_distance_sql, centroids))})")
    )
    nearest = F.array_position("gaps", F.array_min("gaps")).cast("int") - 1
    return distances.withColumns({"cluster": nearest, "gap": F.array_min("gaps")})

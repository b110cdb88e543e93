"""Genre classification from sound features, using linear discriminant analysis.

The model needs only the per-genre means and the feature covariance. Both are simple aggregates,
so training takes a fixed number of scans regardless of catalog size. Genres are scored in blocks,
so there is no limit on the number of genres.
"""

from itertools import batched, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tonearm.catalog.views import with_genre
from tonearm.models.features import SOUND_FEATURES, build_track_examples
from tonearm.workspace import materialize

GENRES_PER_BLOCK = 2_000

# Keeps the covariance matrix invertible when a feature is constant or there are few rows.
_RIDGE_PENALTY = 0.01
_BEST_GENRE_SCHEMA = "struct<misfit: double, name: string>"


def predict_genres(
    tracks: DataFrame, genres: DataFrame, genres_per_block: int = GENRES_PER_BLOCK
) -> DataFrame:
    """Return each track's actual and predicted genre. With no training rows, predict null."""
    examples = build_track_examples(with_genre(tracks, genres, "left"), "genre_name")
    training = examples.where("trains")
    means = (F.avg(name).alias(name) for name in SOUND_FEATURES)
    centroids = training.groupBy("genre_name").agg(F.count("*").alias("n"), *means)
    centroids = materialize(centroids, "centres")
    within_class_cov = _second_moments(training, "1") - _second_moments(centroids, "n")
    precision = np.linalg.inv(
        within_class_cov + _RIDGE_PENALTY * np.eye(len(within_class_cov))
    )

    scored = examples.withColumn("best", F.lit(None).cast(_BEST_GENRE_SCHEMA))
    for block_index, block in enumerate(
        batched(centroids.toLocalIterator(), genres_per_block)
    ):
        if block_index:
            scored = materialize(scored, "scored")
        scored = scored.withColumn(
            "best", F.least("best", _most_likely_genre(sorted(block), precision))
        )
    predicted = F.col("best.name").alias("predicted_genre")
    return scored.select("id", "held_out", "genre_name", predicted)


def _most_likely_genre(centroids: list[Row], precision: np.ndarray) -> Column:
    """Return the best genre's ``misfit`` (its negated discriminant score) and ``name``."""
    names, counts, *means = zip(*centroids)
    names, weights = np.array(names, dtype=object), precision @ np.array(means)
    intercepts = (np.array(means) * weights).sum(axis=0) / 2 - np.log(counts)

    @F.pandas_udf(_BEST_GENRE_SCHEMA)
    def classify(features: pd.DataFrame) -> pd.DataFrame:
        costs = intercepts - features.to_numpy() @ weights
        return pd.DataFrame(
            {"misfit": costs.min(axis=1), "name": names[costs.argmin(axis=1)]}
        )

    return classify(F.struct(*SOUND_FEATURES))


def _second_moments(df: DataFrame, weight: str) -> np.ndarray:
    """Return the weighted second-moment matrix of the features, or zeros if ``df`` is empty."""
    pairs = combinations_with_replacement(SOUND_FEATURES, 2)
    means = (
        f"coalesce(sum({weight} * {a} * {b}) / sum({weight}), 0)" for a, b in pairs
    )
    upper = np.zeros((len(SOUND_FEATURES),) * 2)
    upper[np.triu_indices_from(upper)] = df.selectExpr(*means).first()
    return upper + np.triu(upper, 1).T

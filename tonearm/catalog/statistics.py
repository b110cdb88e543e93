"""Per-genre quantiles and correlations of track features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.views import with_genre
from tonearm.functions.numbers import clamp

_QUANTILE_FEATURES = (
    "popularity",
    "duration_ms",
    "energy",
    "danceability",
    "acousticness",
    "tempo",
    "loudness",
)
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_acoustic_energy_correlation(
    tracks: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of energy on acousticness per genre.

    Each statistic is null when a constant column makes it undefined.
    """

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = F.covar_pop("acousticness", "energy")
    correlation = F.try_divide(
        covariance, F.stddev_pop("acousticness") * F.stddev_pop("energy")
    )
    slope = F.try_divide(covariance, F.var_pop("acousticness"))
    return (
        with_genre(tracks.dropna(subset=["acousticness", "energy"]), genres)
        .groupBy("genre_name")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                has_variance("acousticness") & has_variance("energy"),
                clamp(correlation, -1.0, 1.0),
            ).alias("correlation"),
            F.when(has_variance("acousticness"), slope).alias("slope"),
        )
    )


def estimate_feature_quantiles(
    tracks: DataFrame, genres: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 per genre and feature, with rank error at most 1 / ``accuracy``.

    Mergeable sketches avoid sorting or collecting all of a genre's values.
    """
    feature_values = F.array(
        *(F.col(name).cast("double") for name in _QUANTILE_FEATURES)
    )
    feature_map = F.map_from_arrays(F.lit(list(_QUANTILE_FEATURES)), feature_values)
    quantiles = F.percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return (
        with_genre(tracks, genres)
        .select("genre_name", F.explode(feature_map).alias("feature", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("genre_name", "feature")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )

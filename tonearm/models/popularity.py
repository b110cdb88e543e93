"""Track popularity prediction from genre and sound features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.numbers import clamp
from tonearm.models.features import SOUND_FEATURES, build_track_examples
from tonearm.models.linear import linear_score
from tonearm.operators.skew import salted_lookup
from tonearm.workspace import materialize

# Pseudo-count of tracks used to smooth each genre's mean toward the global mean.
_PRIOR_TRACKS = 3
_RIDGE_PENALTY = 0.1
_POPULARITY_MIDPOINT = 50.0


def predict_popularity(tracks: DataFrame) -> DataFrame:
    """Return each track's actual and predicted popularity.

    Fits a ridge regression on the target-encoded genre and the sound features. A track far above
    its prediction outperforms comparable tracks.
    """
    examples = build_track_examples(tracks, "popularity", "genre_id")
    training = examples.filter("trains")
    global_mean = training.select(F.avg("popularity")).first()[0]
    raw_prediction = F.lit(_POPULARITY_MIDPOINT)
    if global_mean is not None:
        lift = (F.sum("popularity") - global_mean * F.count("*")) / (
            F.count("*") + _PRIOR_TRACKS
        )
        lifts = materialize(
            training.groupBy("genre_id").agg(lift.alias("genre_lift")), "lifts"
        )
        examples = salted_lookup(examples, lifts, "genre_id", "left", spread_by="id")
        examples = examples.fillna({"genre_lift": 0.0})
        feature_cols = ["genre_lift", *SOUND_FEATURES]
        assembled = examples.filter("trains").withColumn(
            "features", array_to_vector(F.array(*feature_cols))
        )
        regression = LinearRegression(
            labelCol="popularity", regParam=_RIDGE_PENALTY, solver="normal"
        )
        raw_prediction = linear_score(regression.fit(assembled), feature_cols)
    predicted = F.round(clamp(raw_prediction, 0.0, 100.0), 4)
    return examples.select(
        "id", "held_out", "popularity", predicted.alias("predicted_popularity")
    )

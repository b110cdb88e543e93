"""Skip prediction from features known when playback starts.

Listeners, artists and tracks have too many distinct values to one-hot encode. Instead, each
categorical feature is target-encoded as the smoothed log-odds of a skip among training plays with
the same value. The encoding tables stay in Spark, and the logistic regression fits just one
coefficient per feature.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.listening.plays import is_music
from tonearm.models.features import is_held_out
from tonearm.models.linear import linear_score
from tonearm.operators.skew import hot_keys_from_counts, lookup_join, salted_join
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD
from tonearm.session import fits_broadcast
from tonearm.workspace import materialize

_CATEGORICAL_FEATURES = {
    "listener": ("username",),
    "artist": (ARTIST_FIELD,),
    "track": (ARTIST_FIELD, TRACK_FIELD),
    "platform": ("platform",),
    "start": ("reason_start", "shuffle"),
}
# Features looked up by each join. Grouping artist with track saves a shuffle of the plays.
_FEATURE_JOIN_GROUPS = (["listener"], ["track", "artist"], ["platform"], ["start"])
# Features that usually have few distinct values, regardless of the number of plays.
_LOW_CARDINALITY_FEATURES = ("platform", "start")
# Pseudo-count of plays used to smooth each category's skip rate toward the global rate.
_PRIOR_PLAYS = 20


def predict_skips(events: DataFrame) -> DataFrame:
    """Return each music play's actual skip flag and predicted ``skip_probability``."""
    plays = events.filter(is_music()).select(
        "seq",
        "skipped",
        *(
            F.xxhash64(F.lit(feature), *columns).alias(feature)
            for feature, columns in _CATEGORICAL_FEATURES.items()
        ),
    )
    counts = plays.groupingSets(_FEATURE_JOIN_GROUPS, *_CATEGORICAL_FEATURES).agg(
        F.sum(_training_label()).alias("skips"),
        F.count(_training_label()).alias("known"),
        F.count("*").alias("count"),
    )
    counts = materialize(counts, "trait_counts")
    single_feature_counts = counts.filter(F.col("start").isNotNull())
    n_skips, n_labelled = (
        single_feature_counts.select(F.sum("skips"), F.sum("known")).fillna(0).first()
    )
    global_rate = (n_skips + 1) / (n_labelled + 2)
    probability = F.lit(global_rate)
    if 0 < n_skips < n_labelled:
        plays = materialize(_encode_log_odds(plays, counts, global_rate), "skip_odds")
        features = array_to_vector(F.array(*_CATEGORICAL_FEATURES))
        labelled = plays.withColumn("label", _training_label()).dropna(subset="label")
        training = labelled.withColumn("features", features)
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        probability = F.round(
            1 / (1 + F.exp(-linear_score(model, list(_CATEGORICAL_FEATURES)))), 6
        )
    held_out = is_held_out(F.col("seq")).alias("held_out")
    return plays.select(
        "seq", held_out, "skipped", probability.alias("skip_probability")
    )


def _training_label() -> Column:
    """Return the skip label as 1 or 0 for training plays, and null for all other plays."""
    return F.when(~is_held_out(F.col("seq")), F.col("skipped").cast("int"))


def _encode_log_odds(
    plays: DataFrame, counts: DataFrame, global_rate: float
) -> DataFrame:
    """Target-encode each feature as log-odds, using leave-one-out counts for training plays."""
    for features in _FEATURE_JOIN_GROUPS:
        plays = _join_skip_counts(
            plays, counts.filter(F.col(features[0]).isNotNull()), features
        )
        for feature in features:
            skips = F.zeroifnull(f"{feature}_skips") - F.zeroifnull(_training_label())
            total = F.zeroifnull(
                f"{feature}_known"
            ) - _training_label().isNotNull().cast("int")
            non_skips = total - skips
            odds = (skips + _PRIOR_PLAYS * global_rate) / (
                non_skips + _PRIOR_PLAYS * (1 - global_rate)
            )
            plays = plays.withColumn(feature, F.log(odds)).drop(
                f"{feature}_skips", f"{feature}_known"
            )
    return plays


def _join_skip_counts(
    plays: DataFrame, counts: DataFrame, features: list[str]
) -> DataFrame:
    """Add the counts from `_aggregate_skip_counts` to each play in a single join.

    The listener and track tables grow with the plays, so they use a shuffle join, whose cost per
    play is the same at any scale. The other tables are broadcast if they are small enough.
    """
    skip_counts = _aggregate_skip_counts(counts, features)
    if features[0] in _LOW_CARDINALITY_FEATURES:
        skip_counts = materialize(skip_counts, "trait_tallies")
        if fits_broadcast(skip_counts):
            return plays.join(F.broadcast(skip_counts), features, "left")
    hot_keys = hot_keys_from_counts(counts, features[0])
    return salted_join(
        plays,
        skip_counts.hint("merge"),
        features,
        "left",
        spread_by="seq",
        hot=hot_keys,
    )


def _aggregate_skip_counts(counts: DataFrame, features: list[str]) -> DataFrame:
    """Return each combination of feature values with ``<feature>_skips``, ``<feature>_known``."""
    skip_counts = counts.select(*features)
    for feature in features:
        totals = counts.groupBy(feature).agg(
            F.sum("skips").alias(f"{feature}_skips"),
            F.sum("known").alias(f"{feature}_known"),
        )
        skip_counts = (
            totals
            if len(features) == 1
            else lookup_join(skip_counts, totals.hint("merge"), feature)
        )
    return skip_counts

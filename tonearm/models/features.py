"""Track feature preparation and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.numbers import clamp
from tonearm.operators.skew import salted_lookup
from tonearm.schemas import AUDIO_FEATURES
from tonearm.workspace import materialize

SOUND_FEATURES = (
    *AUDIO_FEATURES,
    "loudness",
    "tempo",
    "duration_ms",
    "mode",
    "explicit",
)

_HOLDOUT_MODULUS = 5
_MAX_Z_SCORE = 4.0


def is_held_out(row_id: Column) -> Column:
    """Return whether the row with this numeric ID is held out of training for evaluation."""
    return row_id % _HOLDOUT_MODULUS == 0


def build_track_examples(tracks: DataFrame, target: str, *extra_cols: str) -> DataFrame:
    """Return each track's ID, target, standardised `SOUND_FEATURES`, ``held_out`` and ``trains``.

    All listings of a recording go to the same split, so duplicates can't leak into the holdout set.
    Scaling uses training rows only. Nulls are imputed with the mean and outliers are clipped.
    """
    splits = tracks.groupBy("track_id").agg(is_held_out(F.min("id")).alias("held_out"))
    is_training = ~F.col("held_out") & F.col(target).isNotNull()
    features = (F.col(name).cast("double") for name in SOUND_FEATURES)
    examples = materialize(
        salted_lookup(tracks, splits, "track_id", spread_by="id").select(
            "id",
            "held_out",
            is_training.alias("trains"),
            target,
            *extra_cols,
            *features
        ),
        "examples",
    )
    stat_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in SOUND_FEATURES)
    stats = dict(
        zip(SOUND_FEATURES, examples.filter("trains").select(*stat_exprs).first())
    )
    return examples.withColumns(
        {name: _standardise(name, *stats[name]) for name in stats}
    )


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    if not stddev:
        return F.lit(0.0)
    return F.zeroifnull(
        clamp((F.col(name) - mean) / stddev, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    )

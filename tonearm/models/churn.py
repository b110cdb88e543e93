"""Listener churn prediction at each month end, using only the data available at that time.

Plays are first aggregated to one row per listener and month, which bounds the size of a listener's
history. A logistic regression is then fitted on volume, frequency and recency features.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonearm.listening.plays import get_timestamped_plays
from tonearm.models.features import is_held_out
from tonearm.models.linear import linear_score
from tonearm.workspace import materialize

CHURN_INACTIVE_MONTHS = 3


def predict_churn(events: DataFrame) -> DataFrame:
    """Return the ``churned`` label and churn probability for each listener and active month.

    A listener churns by playing no music for the next three months. The label is null until
    those months have passed.
    """
    months = materialize(_build_listener_months(events), "listener_months")
    is_training = ~F.col("held_out")
    max_months = F.max("month"), F.max(F.when(is_training, F.col("month")))
    latest_month, latest_training_month = months.agg(*max_months).first()
    label_month = F.col("month") + CHURN_INACTIVE_MONTHS
    # Derive the cutoff from training listeners only, so nothing leaks from the holdout set.
    training = months.filter(
        is_training & (label_month <= F.lit(latest_training_month))
    )
    n_churned, n_labelled = training.agg(F.count_if("silent"), F.count("*")).first()

    probability = F.lit((n_churned + 1) / (n_labelled + 2))
    if 0 < n_churned < n_labelled:
        feature_cols = [f"inputs.{name}" for name in months.select("inputs.*").columns]
        examples = training.select(
            array_to_vector(F.array(*feature_cols)), F.col("silent").cast("int")
        )
        model = LogisticRegression(regParam=1e-2, tol=1e-5).fit(
            examples.toDF("features", "label")
        )
        probability = F.round(1 / (1 + F.exp(-linear_score(model, feature_cols))), 6)
    return months.select(
        "username",
        "play_month",
        "plays",
        "held_out",
        F.when(label_month <= F.lit(latest_month), F.col("silent")).alias("churned"),
        probability.alias("churn_probability"),
    )


def _build_listener_months(events: DataFrame) -> DataFrame:
    day = F.dayofmonth("played_at")
    months = (
        get_timestamped_plays(events.filter(F.col("username") != ""))
        .groupBy(
            "username",
            F.trunc(F.col("played_at").cast("date"), "month").alias("play_month"),
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if("skipped").alias("skips"),
            F.bit_count(F.bit_or(F.pow(2, day).cast("long"))).alias("days"),
            F.max(day).alias("last_day"),
            F.min("seq").alias("first_seq"),
        )
        .withColumn("month", F.year("play_month") * 12 + F.month("play_month"))
    )
    window = Window.partitionBy("username").orderBy("month")
    split_and_label = {
        "held_out": is_held_out(
            F.min("first_seq").over(Window.partitionBy("username"))
        ),
        "silent": F.count("*").over(window.rangeBetween(1, CHURN_INACTIVE_MONTHS)) == 0,
    }
    features = F.struct(
        *(value.alias(name) for name, value in _build_features(window).items())
    )
    return months.withColumns(split_and_label | {"inputs": features})


def _build_features(window: WindowSpec) -> dict[str, Column]:
    """Build a listener's point-in-time features as of the end of each month."""

    def log_rolling(aggregate: Column, months: int) -> Column:
        return F.log(aggregate.over(window.rangeBetween(1 - months, 0)))

    gap = F.col("month") - F.lag("month").over(window)
    return {
        "volume": F.log("plays"),
        "regularity": F.log("days"),
        "recency": F.col("last_day") / F.dayofmonth(F.last_day("play_month")),
        "skip_share": F.col("skips") / F.col("plays"),
        "quarter_volume": log_rolling(F.sum("plays"), 3),
        "year_volume": log_rolling(F.sum("plays"), 12),
        "quarter_days": log_rolling(F.sum("days"), 3),
        "year_days": log_rolling(F.sum("days"), 12),
        "months_active": F.log(F.count("*").over(window)),
        "tenure": F.log1p(F.col("month") - F.min("month").over(window)),
        "last_gap": F.zeroifnull(F.log(gap)),
        "is_new": gap.isNull().cast("double"),
    }

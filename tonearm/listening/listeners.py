"""Per-listener metrics. Plays without a username or a valid timestamp are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.numbers import hours
from tonearm.functions.text import non_empty
from tonearm.listening.plays import get_timestamped_plays, track_label
from tonearm.operators.sessions import sessionize
from tonearm.operators.skew import find_hot_keys


def _get_listener_plays(events: DataFrame) -> DataFrame:
    return get_timestamped_plays(events.filter(F.col("username") != ""))


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each listener's music plays, splitting on gaps longer than ``gap_seconds``."""
    measures = [
        F.count("*").alias("plays"),
        F.count_if("skipped").alias("skips"),
        F.sum("ms_played").alias("ms_played"),
        F.count_distinct(non_empty("artist")).alias("artists"),
    ]
    hot_keys = find_hot_keys(events.filter(F.col("username") != ""), "username")
    return sessionize(
        _get_listener_plays(events),
        "username",
        "played_at",
        gap_seconds,
        measures,
        hot_keys,
    )


def build_year_reviews(events: DataFrame) -> DataFrame:
    """Compute plays, hours, artists, new artists, favourites and longest streak per listener-year.

    A single scan explodes each play into artist, track and day facets. These are pre-aggregated
    before any shuffle by listener, so high-volume shared accounts don't cause skew.
    """
    facets = {
        "artist": non_empty("artist"),
        "track": track_label(),
        "day": F.dayofyear("played_at").cast("string"),
    }
    exploded_facets = F.explode(
        F.map_from_arrays(F.lit(list(facets)), F.array(*facets.values()))
    )
    first_year = F.min("play_year").over(
        Window.partitionBy("username", "facet", "label")
    )
    facet_totals = (
        _get_listener_plays(events)
        .select(
            "username",
            "play_year",
            "ms_played",
            exploded_facets.alias("facet", "label"),
        )
        .filter(F.col("label").isNotNull())
        .groupBy("username", "facet", "label", "play_year")
        .agg(F.count("*").alias("plays"), F.sum("ms_played").alias("ms"))
        .withColumn("is_new", F.col("play_year") == first_year)
    )

    def when_facet(facet: str, value: Column) -> Column:
        return F.when(F.col("facet") == facet, value)

    sort_key = F.struct(-F.col("ms"), "label")
    active_days = F.sort_array(
        F.collect_list(when_facet("day", F.col("label").cast("int")))
    )
    return facet_totals.groupBy("username", "play_year").agg(
        F.sum(when_facet("day", F.col("plays"))).alias("plays"),
        hours(F.sum(when_facet("day", F.col("ms")))).alias("hours"),
        F.count(when_facet("artist", F.col("label"))).alias("artists"),
        F.count_if(when_facet("artist", F.col("is_new"))).alias("new_artists"),
        F.min(when_facet("artist", sort_key))["label"].alias("top_artist"),
        F.min(when_facet("track", sort_key))["label"].alias("top_track"),
        _longest_streak(active_days).alias("longest_streak"),
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest consecutive run in a sorted array of day-of-year values."""

    def update_streak(acc: Column, day: Column) -> Column:
        current = F.when(day == acc["day"] + 1, acc["run"] + 1).otherwise(1)
        longest = F.greatest(current, acc["best"])
        return F.struct(day.alias("day"), current.alias("run"), longest.alias("best"))

    initial_state = F.struct(*(F.lit(0).alias(name) for name in ("day", "run", "best")))
    return F.aggregate(days, initial_state, update_streak)["best"]


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for listener cohorts, defined by first active month."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    # Each listener's window partition has at most one row per month, regardless of play volume.
    cohort_activity = (
        _get_listener_plays(events)
        .select("username", F.trunc("played_at", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("username")))
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(F.count("*").alias("active_listeners"))
    )
    cohort_size = F.max("active_listeners").over(Window.partitionBy(cohort))
    return cohort_activity.select(
        cohort,
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_listeners",
        (F.col("active_listeners") / cohort_size).alias("retention"),
    )

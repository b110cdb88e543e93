"""Compute all eight listening report sections in a single pass over the events.

`aggregate_sections` produces additive aggregates and `build_report_rows` finalises them, so the
same two steps work for a full topic, a single uploaded export and incremental streaming updates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.numbers import hours
from tonearm.functions.text import non_empty
from tonearm.listening import summaries
from tonearm.listening.plays import is_music, track_label, with_defaults, with_play_time
from tonearm.operators.ranking import top_k_per_group

_SECTION_LIMITS = {
    "top_artists": summaries.TOP_ARTISTS_LIMIT,
    "top_tracks": summaries.TOP_TRACKS_LIMIT,
    "platforms": summaries.TOP_PLATFORMS_LIMIT,
    "most_skipped": summaries.TOP_ARTISTS_LIMIT,
}
_DURATION_SECTIONS = ("total_hours", "top_artists", "top_tracks", "hours_by_year")
_REQUIRED_LABELS = {
    "total_events": ["all"],
    "total_hours": ["all"],
    "hour_of_day": [str(hour) for hour in range(24)],
}


def _build_section_labels() -> dict[str, Column]:
    """Map each section to its grouping label expression, which is null for excluded events."""
    return {
        "total_events": F.lit("all"),
        "total_hours": F.when(is_music(), "all"),
        "top_artists": non_empty("artist"),
        "top_tracks": track_label(),
        "hours_by_year": F.when(is_music(), F.col("play_year").cast("string")),
        "hour_of_day": F.when(is_music(), F.col("play_hour").cast("string")),
        "platforms": F.when(is_music(), F.col("platform")),
        "most_skipped": F.when(F.col("skipped"), non_empty("artist")),
    }


def aggregate_sections(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ``amount`` (milliseconds or event count) by ``group_cols``, ``section`` and ``label``.

    Amounts are decimals because uploads can contain play times that would overflow a bigint sum.
    """
    entries = [
        F.struct(
            F.lit(section).alias("section"),
            label.alias("label"),
            (F.col("ms_played") if section in _DURATION_SECTIONS else F.lit(1)).alias(
                "amount"
            ),
        )
        for section, label in _build_section_labels().items()
    ]
    return (
        with_play_time(with_defaults(events))
        .select(*group_cols, F.inline(F.array(*entries)))
        .filter(F.col("label").isNotNull())
        .groupBy(*group_cols, "section", "label")
        .agg(F.sum(F.col("amount").cast("decimal(28, 0)")).alias("amount"))
    )


def bucket(num_buckets: int) -> Column:
    """Assign a stable bucket: by label hash for ranked sections, or -1 for the few other rows."""
    return F.when(
        F.col("section").isin(*_SECTION_LIMITS), F.pmod(F.hash("label"), num_buckets)
    ).otherwise(-1)


def contenders(aggregates: DataFrame) -> DataFrame:
    """Prune each ``bucket`` to the candidate rows that `build_report_rows` could return."""
    group_cols = ["bucket", "section"]
    is_ranked = F.col("bucket") >= 0
    order_by = [F.desc("amount"), "label"]
    top_rows = top_k_per_group(
        aggregates.filter(is_ranked),
        group_cols,
        order_by,
        max(_SECTION_LIMITS.values()),
    )
    return top_rows.drop("rank").union(aggregates.filter(~is_ranked))


def build_report_rows(aggregates: DataFrame) -> DataFrame:
    """Convert stored aggregates to report rows: ``section``, ``label``, ``rank`` and ``value``."""
    section = F.col("section")
    amount = F.col("amount")
    is_ranked = section.isin(*_SECTION_LIMITS)
    limit = F.map_from_arrays(
        F.lit(list(_SECTION_LIMITS)), F.lit(list(_SECTION_LIMITS.values()))
    )[section]
    order_by = [amount.desc(), "label"]
    rankings = top_k_per_group(
        aggregates.filter(is_ranked),
        ["section"],
        order_by,
        max(_SECTION_LIMITS.values()),
    )

    required_labels = F.map_from_arrays(
        F.lit(list(_REQUIRED_LABELS)), F.lit(list(_REQUIRED_LABELS.values()))
    )
    zero_rows = aggregates.sparkSession.tvf.explode(required_labels).select(
        "key", F.explode("value"), F.lit(0)
    )
    unranked = (
        aggregates.select("section", "label", "amount")
        .filter(~is_ranked)
        .union(zero_rows)
    )
    zero_filled = unranked.groupBy("section", "label").agg(
        F.sum("amount").alias("amount")
    )

    value = F.when(section.isin(*_DURATION_SECTIONS), hours(amount)).otherwise(
        amount.cast("double")
    )
    return (
        rankings.filter(F.col("rank") <= limit)
        .unionByName(zero_filled, allowMissingColumns=True)
        .select("section", "label", "rank", value.alias("value"))
    )


def headlines(events: DataFrame, owners: DataFrame, owner_col: str) -> DataFrame:
    """Return total events, total hours and each ranking's top label for every row in ``owners``."""

    def section_amount(section: str) -> Column:
        return F.when(F.col("section") == section, F.col("amount"))

    def top_label(section: str) -> Column:
        sort_key = F.struct(-F.col("amount"), "label")
        return F.min(F.when(F.col("section") == section, sort_key))["label"]

    metrics = (
        aggregate_sections(events, [owner_col])
        .groupBy(owner_col)
        .agg(
            F.sum(section_amount("total_events")).cast("bigint").alias("total_events"),
            hours(F.sum(section_amount("total_hours"))).alias("total_hours"),
            top_label("top_artists").alias("top_artist"),
            top_label("top_tracks").alias("top_track"),
            top_label("platforms").alias("top_platform"),
            top_label("most_skipped").alias("most_skipped_artist"),
        )
    )
    return owners.join(metrics, owner_col, "left").fillna(
        0, ["total_events", "total_hours"]
    )

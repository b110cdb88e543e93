"""Artist and track metrics: monthly charts, reach, heavy hitters and audience similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.text import non_empty
from tonearm.listening.plays import get_timestamped_plays
from tonearm.operators.overlap import top_overlaps
from tonearm.operators.ranking import top_k_per_group
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD
from tonearm.workspace import materialize

# Per-partition sketches are merged into this many groups before the final merge.
_SKETCH_GROUPS = 256


def _get_artist_plays(events: DataFrame) -> DataFrame:
    return get_timestamped_plays(events.filter(F.col(ARTIST_FIELD) != ""))


def build_monthly_chart(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` artists by play time, with previous rank and months on chart.

    The previous month's rank can be far outside the top ``k``. It is computed by counting the
    artists ranked ahead, which avoids a full sort of any month.
    """
    monthly_totals = materialize(
        _get_artist_plays(events)
        .groupBy(F.trunc("played_at", "month").alias("chart_month"), "artist")
        .agg(F.sum("ms_played").alias("ms_played")),
        "artist_months",
    )
    chart = top_k_per_group(
        monthly_totals, ["chart_month"], [F.desc("ms_played"), "artist"], k
    )
    join_keys = ["chart_month", "artist"]
    previous_totals = monthly_totals.withColumn(
        "chart_month", F.add_months("chart_month", 1)
    )

    # Both broadcast DataFrames have at most k rows per calendar month.
    charted_previous_totals = previous_totals.join(
        F.broadcast(chart), join_keys, "left_semi"
    )
    competitors = previous_totals.toDF("chart_month", "rival", "rival_ms")
    ranks_at_or_above = (F.col("rival_ms") > F.col("ms_played")) | (
        (F.col("rival_ms") == F.col("ms_played")) & (F.col("rival") <= F.col("artist"))
    )
    previous_ranks = (
        competitors.join(F.broadcast(charted_previous_totals), "chart_month")
        .groupBy(*join_keys)
        .agg(F.count_if(ranks_at_or_above).cast("int").alias("previous_rank"))
    )
    months_on_chart = F.row_number().over(
        Window.partitionBy("artist").orderBy("chart_month")
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "chart_month",
        "rank",
        "artist",
        "ms_played",
        "previous_rank",
        months_on_chart.alias("months_on_chart"),
    )


def compute_audience_similarity(
    events: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each artist's ``k`` most similar artists by exact Jaccard similarity of listeners."""
    valid_events = events.filter(
        (F.col("username") != "") & (F.col(ARTIST_FIELD) != "")
    )
    memberships = valid_events.select(
        F.col("username").alias("group"), F.col(ARTIST_FIELD).alias("node")
    )
    return top_overlaps(memberships, k, min_shared).select(
        F.col("node").alias("artist"),
        "rank",
        F.col("other").alias("other_artist"),
        F.col("shared").alias("shared_listeners"),
        "similarity",
    )


def estimate_reach(events: DataFrame, precision: int = 13) -> DataFrame:
    """Return each artist's play count and approximate distinct listeners, per year and overall.

    The yearly HyperLogLog sketches are merged for the ``all`` period, so the plays are scanned only
    once. The default precision has a standard error of 1.2%.
    """
    yearly_sketches = (
        _get_artist_plays(events)
        .groupBy("artist", "play_year")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg(non_empty("username"), precision).alias("sketch"),
        )
    )
    periods = F.array(F.lpad(F.col("play_year").cast("string"), 4, "0"), F.lit("all"))
    return (
        yearly_sketches.withColumn("period", F.explode(periods))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def find_heavy_hitter_tracks(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all tracks with at least ``share`` of the plays, and none with less than half that.

    Each task builds a fixed-size frequent-items sketch, so the long tail is never shuffled. The
    error of an ``m``-item sketch is at most 3.5 / m of all plays, here under a fifth of ``share``.
    """
    max_items_tracked = round(20 / share)
    num_candidates = round(2 / share)
    valid_events = events.filter(
        (F.col(TRACK_FIELD) != "") & (F.col(ARTIST_FIELD) != "")
    )
    # Prefix the key with the title's length so it can be split whatever characters it contains.
    item_key = F.concat_ws(
        ":", F.length(TRACK_FIELD), F.concat(TRACK_FIELD, ARTIST_FIELD)
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {num_candidates})"
    heavy_hitters = (
        valid_events.select(
            item_key.alias("item"),
            (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy(
            F.lit("all")
        )  # Without a grouping key, Spark's sketch merge fails on empty input.
        .agg(F.expr(top_k_expr).alias("top"), F.sum("n").alias("total_plays"))
        .select(F.inline("top").alias("item", "estimated_plays"), "total_plays")
        .filter(F.col("estimated_plays") >= 0.75 * share * F.col("total_plays"))
    )
    title_length = F.substring_index("item", ":", 1).cast("int")
    title_and_artist = F.split("item", ":", 2)[1]
    return heavy_hitters.select(
        F.left(title_and_artist, title_length).alias("track"),
        F.substr(title_and_artist, title_length + 1).alias("artist"),
        "estimated_plays",
        "total_plays",
    )

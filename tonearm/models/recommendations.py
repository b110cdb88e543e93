"""Artist recommendations by collaborative filtering over all listener-artist pairs.

Implicit ALS (Hu, Koren and Volinsky, ICDM 2008) represents listeners and artists with a few
non-negative latent factors (``tastes``). Scoring all artists for all listeners would be quadratic,
so each factor gets a paginated ranking of artists by loading. The first pass scans each ranking to
a depth proportional to the factor's weight for the listener. The second continues until no
unscanned artist can enter the listener's top k. The result is therefore the same as scoring every
ranked artist.
"""

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.models.features import is_held_out
from tonearm.operators.ranking import rank_large_groups, top_k_per_group
from tonearm.operators.skew import lookup_join, salted_lookup
from tonearm.schemas import ARTIST_FIELD
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize

_TASTES = 24
_LEARNING = {"maxIter": 8, "regParam": 0.7, "alpha": 2.0, "seed": 0}
_PAIRS_PER_BLOCK = 2_000_000
_CANDIDATES_PER_RECOMMENDATION = 2
_CHART_PAGE = 16
_STOPS_PER_CHART = 48
_SCORE_DIGITS = 6

_PAIR = ["username", "artist"]


def build_listening_pairs(events: DataFrame) -> DataFrame:
    """Return each listener-artist pair with its ``plays`` count and ``held_out`` flag."""
    valid_events = events.where((F.col("username") != "") & (F.col(ARTIST_FIELD) != ""))
    return valid_events.groupBy("username", F.col(ARTIST_FIELD).alias("artist")).agg(
        F.count("*").alias("plays"), is_held_out(F.min("seq")).alias("held_out")
    )


def recommend(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` unheard artists per listener, given pairs from `build_listening_pairs`.

    If the model yields too few, the artists with the most listeners pad the list with a score of 0.
    A list is therefore shorter than ``k`` only when no artists remain.
    """
    pairs = materialize(pairs.select(*_PAIR, "plays"), "pairs")
    top_k = _personalised_top_k(pairs, k)
    candidates = top_k.unionByName(
        _popularity_fallback(pairs, top_k, k), allowMissingColumns=True
    )
    ranked = top_k_per_group(
        candidates, ["username"], [F.desc("score"), "place", "artist"], k
    )
    return ranked.select("username", "rank", "artist", "score")


def _personalised_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return each listener's top ``k`` unheard artists scoring above 0, breaking ties by name."""
    if pairs.isEmpty():
        return pairs.select(*_PAIR, F.lit(0.0).alias("score"))
    listeners, artists = _learn_tastes(pairs)
    loadings = artists.select("*", F.posexplode("tastes").alias("taste", "loading"))
    loading_sums = dict(
        loadings.groupBy("taste").agg(F.round(F.sum("loading"), 6)).collect()
    )
    # A single-listener artist's factors only reflect that listener, so leave it to the fallback.
    eligible = loadings.where((F.col("loading") > 0) & (F.col("count") > 1))
    rankings = rank_large_groups(eligible, [F.desc("loading"), "artist"], ["taste"])
    page = F.floor((F.col("rank") - 1) / _CHART_PAGE).alias("page")
    artist_factors = F.col("tastes").alias("sound")
    rankings = materialize(
        rankings.select("taste", page, "artist", "loading", artist_factors), "charts"
    )

    weights = F.zip_with(
        "tastes", F.lit([loading_sums[n] for n in range(_TASTES)]), lambda a, b: a * b
    )
    depth = (F.col("count") + k * _CANDIDATES_PER_RECOMMENDATION) / _CHART_PAGE
    end_pages = F.transform(
        weights,
        lambda weight: F.when(
            weight > 0, F.ceil(depth * weight / F.col("strongest"))
        ).otherwise(0),
    )
    scan_ranges = listeners.withColumn("strongest", F.array_max(weights)).select(
        "username",
        "tastes",
        F.lit([0] * _TASTES).alias("start"),
        end_pages.alias("end"),
    )
    first_pass = _top_k_unheard(
        _score_candidates(scan_ranges.withColumn("to_beat", F.lit(0.0)), rankings),
        pairs,
        k,
    )

    kth_score = F.when(F.count("*") == k, F.min("score")).alias("to_beat")
    scan_ranges = scan_ranges.join(
        first_pass.groupBy("username").agg(kth_score), "username", "left"
    ).fillna(0.0)
    scan_ranges = scan_ranges.withColumn("start", F.col("end")).withColumn(
        "end", _pages_needed(rankings)
    )
    second_pass = _score_candidates(materialize(scan_ranges, "readers"), rankings)
    return _top_k_unheard(first_pass.unionByName(second_pass), pairs, k)


def _score_candidates(scan_ranges: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score artists on pages ``[start, end)`` of each ranking; keep those reaching ``to_beat``."""
    start = F.col("start")[F.col("taste")]
    end = F.col("stop")
    listener_pages = (
        scan_ranges.repartition(
            get_shuffle_partitions(scan_ranges.sparkSession), "username"
        )
        .select("*", F.posexplode("end").alias("taste", "stop"))
        .where(start < end)
        .withColumn("page", F.explode(F.sequence(start, end - 1)))
        .select("username", "tastes", "to_beat", "taste", "page")
    )
    products = (
        (F.col("tastes")[n] * F.col("sound")[n]).cast("double") for n in range(_TASTES)
    )
    candidates = salted_lookup(
        listener_pages, rankings, ["taste", "page"], spread_by="username"
    )
    candidates = candidates.withColumn("score", F.round(sum(products), _SCORE_DIGITS))
    min_score = F.greatest("to_beat", F.lit(10**-_SCORE_DIGITS / 2))
    return candidates.where(F.col("score") >= min_score).select(*_PAIR, "score")


def _top_k_unheard(scored: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    unheard = scored.groupBy(*_PAIR).agg(F.max("score").alias("score"))
    unheard = unheard.join(pairs, _PAIR, "left_anti")
    top_k = top_k_per_group(unheard, ["username"], [F.desc("score"), "artist"], k)
    return materialize(top_k.drop("rank"), "recommended")


def _pages_needed(rankings: DataFrame) -> Column:
    """Return an end page per ranking such that no unscanned artist can reach ``to_beat``.

    An unscanned artist's score is bounded using the highest unscanned loading of every factor.
    See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001).
    """
    n_pages = (rankings.agg(F.max("page")).first()[0] or 0) + 1
    cutoffs = np.unique(
        [0, *np.geomspace(1, n_pages, _STOPS_PER_CHART).round()]
    ).astype(np.int64)
    max_loadings = (
        rankings.where(F.col("page").isin(cutoffs.tolist()))
        .groupBy("taste", "page")
        .max("loading")
    )
    upper_bounds = np.zeros((_TASTES, len(cutoffs)))
    for factor, page, loading in max_loadings.collect():
        upper_bounds[factor, cutoffs.searchsorted(page)] = loading

    @F.pandas_udf("array<long>")
    def find_end_pages(
        factors: pd.Series, start: pd.Series, threshold: pd.Series
    ) -> pd.Series:
        weights = np.stack(factors)
        cutoff_idx = cutoffs.searchsorted(np.stack(start), "right") - 1
        # The tolerances cover single-precision products and scores that round up to a tie.
        min_score = (
            np.maximum(threshold.to_numpy(), 10**-_SCORE_DIGITS)
            - 10**-_SCORE_DIGITS / 2
        )
        min_score, pending = min_score * (1 - 1e-6), np.arange(len(min_score))
        while len(pending):
            bounds = (
                weights[pending] * upper_bounds[np.arange(_TASTES), cutoff_idx[pending]]
            )
            can_qualify = bounds.sum(axis=1) >= min_score[pending]
            pending = pending[can_qualify]
            cutoff_idx[
                pending,
                (bounds[can_qualify] / (cutoffs[cutoff_idx[pending]] + 1)).argmax(
                    axis=1
                ),
            ] += 1
        return pd.Series(list(cutoffs[cutoff_idx]))

    return find_end_pages("tastes", "start", "to_beat")


def _learn_tastes(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS; return listeners and artists with their pair ``count`` and ``tastes`` factors."""
    indexed = {}
    ratings = pairs.withColumn("rating", F.log1p("plays"))
    for key, other_key, id_col in (
        ("username", "artist", "user"),
        ("artist", "username", "item"),
    ):
        ranked = rank_large_groups(pairs.groupBy(key).count(), [key])
        indexed[id_col] = materialize(ranked.withColumnRenamed("rank", id_col), id_col)
        id_lookup = indexed[id_col].drop("count")
        ratings = salted_lookup(
            ratings, id_lookup, key, spread_by=other_key, census=pairs
        )
    ratings = materialize(ratings.select("user", "item", "rating"), "ratings")
    als = ALS(rank=_TASTES, implicitPrefs=True, nonnegative=True, **_LEARNING)
    model = als.setNumBlocks(ratings.count() // _PAIRS_PER_BLOCK + 4).fit(ratings)
    return tuple(
        materialize(
            indexed[id_col].join(factors.toDF(id_col, "tastes"), id_col), "tastes"
        )
        for id_col, factors in (
            ("user", model.userFactors),
            ("item", model.itemFactors),
        )
    )


def _popularity_fallback(pairs: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Return popular artists for listeners with fewer than ``k`` recommendations.

    Reads enough of the global ranking to fill the list after excluding artists that the listener
    has already heard or been recommended.
    """
    excluded = pairs.select(*_PAIR).unionByName(top_k, allowMissingColumns=True)
    underfilled = (
        excluded.groupBy("username")
        .agg(F.count("*").alias("taken"), F.count("score").alias("found"))
        .where(F.col("found") < k)
    )
    last_page = F.floor((F.col("taken") + k) / _CHART_PAGE)
    pages = underfilled.select(
        "username", F.explode(F.sequence(F.lit(0), last_page)).alias("page")
    )
    ranking = rank_large_groups(
        pairs.groupBy("artist").count(), [F.desc("count"), "artist"]
    ).select(
        "artist",
        F.col("rank").alias("place"),
        F.floor(F.col("rank") / _CHART_PAGE).alias("page"),
    )
    top_artists = ranking.join(pages.select("page").distinct(), "page", "left_semi")
    candidates = lookup_join(pages, top_artists, "page").join(
        excluded, _PAIR, "left_anti"
    )
    return candidates.select(*_PAIR, F.lit(0.0).alias("score"), "place")

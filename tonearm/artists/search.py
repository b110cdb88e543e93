"""Case- and accent-insensitive artist search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import WHITE_SPACE, name_key
from tonearm.operators.edit_distance import fuzzy_join
from tonearm.operators.pattern_join import top_k_like_matches, like_to_regex
from tonearm.operators.ranking import first_per_group, top_k
from tonearm.traffic.usage import count_requests_by_page, searches
from tonearm.workspace import materialize

MAX_SEARCH_RESULTS = 20


def _build_like_pattern(query: Column | str) -> Column:
    return F.concat(F.lit("%"), name_key(query), F.lit("%"))


def _with_name_key(artists: DataFrame) -> DataFrame:
    return artists.select(
        "artist_id", "artist_name", name_key("artist_name").alias("name_key")
    )


def find_artist(artists: DataFrame, name: str) -> DataFrame:
    """Return the artist with the smallest id that matches the untrimmed ``name``, if any."""
    matches = artists.filter(name_key("artist_name") == name_key(F.lit(name)))
    return matches.orderBy("artist_id").limit(1)


def search_artists(
    artists: DataFrame, text: str, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Return the first ``limit`` artists whose name contains ``text``, ordered by name.

    The LIKE wildcards ``%`` and ``_`` are supported. A blank query returns no rows.
    """
    query = text.strip(WHITE_SPACE)
    pattern_df = artists.sparkSession.range(1).select(
        _build_like_pattern(F.lit(query)).alias("pattern")
    )
    regex = pattern_df.select(like_to_regex(F.col("pattern"))).first()[0]
    matches = artists.filter(name_key("artist_name").rlike(regex))
    return top_k(matches, ["artist_name", "artist_id"], limit if query else 0)


def batch_search_artists(
    requests: DataFrame, artists: DataFrame, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Return the `search_artists` results for every distinct query in ``requests``, in one job."""
    queries = (
        searches(requests)
        .select("query")
        .distinct()
        .withColumn("pattern", _build_like_pattern("query"))
    )
    order_by = ["artist_name", "artist_id"]
    matches = top_k_like_matches(
        queries, "pattern", _with_name_key(artists), "name_key", order_by, limit
    )
    return queries.join(matches, "pattern").select(
        "query", "rank", "artist_id", "artist_name"
    )


def find_zero_result_searches(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each query that matches no artist, with its search and distinct visitor counts."""
    query_counts = (
        searches(requests)
        .groupBy("query")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("client_ip").alias("visitors"),
        )
    )
    return query_counts.join(
        batch_search_artists(requests, artists, limit=1), "query", "left_anti"
    )


def suggest_artist_names(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each unmatched requested name and its closest artist within edit distance 2, if any."""
    unique_artists = materialize(
        first_per_group(_with_name_key(artists), ["name_key"], ["artist_id"]), "names"
    )
    unmatched = (
        count_requests_by_page(requests)
        .filter(F.col("term") != "")
        .withColumn("typed", name_key("term"))
        .join(unique_artists, F.col("typed") == F.col("name_key"), "left_anti")
    )
    best_matches = (
        fuzzy_join(
            unmatched.select("typed").distinct(), "typed", unique_artists, "name_key"
        )
        .groupBy("typed")
        .agg(F.min(F.struct("distance", "artist_id", "artist_name")).alias("best"))
    )
    return unmatched.join(best_matches, "typed", "left").select(
        "term", "requests", "best.artist_id", "best.artist_name", "best.distance"
    )

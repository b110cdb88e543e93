"""Normalise a cleaned delivery into new rows for the four catalog tables.

Loads are insert-only: the first row for a key is kept and never updated. Rows with a null id are
skipped. All other rows contribute names and links, even if their id is stored or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.catalog.cleaning import artist_names
from tonearm.catalog.names import resolve_names
from tonearm.functions.text import name_key
from tonearm.operators.merge import absent_rows, with_new_ids


def _filter_valid_rows(delivery: DataFrame) -> DataFrame:
    return delivery.filter(F.col("id").isNotNull())


def extract_name_mentions(delivery: DataFrame, entity_type: str) -> DataFrame:
    """Explode artist or genre names into rows of ``line_no``, ``id``, ``position`` and ``name``."""
    names = (
        artist_names("artists") if entity_type == "artist" else F.array("track_genre")
    )
    mentions = _filter_valid_rows(delivery).select(
        "line_no", "id", F.posexplode(names).alias("position", "name")
    )
    return mentions.filter(F.col("name").isNotNull())


def find_new_names(
    delivery: DataFrame, existing: DataFrame, entity_type: str
) -> DataFrame:
    """Return new artists or genres with generated ids, keeping the first spelling of each name."""
    candidates = extract_name_mentions(delivery, entity_type).withColumn(
        "name_key", name_key("name")
    )
    existing_keys = existing.select(name_key(f"{entity_type}_name").alias("name_key"))
    new_names = absent_rows(
        existing_keys, candidates, ["name_key"], ["line_no", "position"]
    )
    names_with_ids = with_new_ids(new_names, "name_key", existing, f"{entity_type}_id")
    return names_with_ids.select(
        f"{entity_type}_id", F.col("name").alias(f"{entity_type}_name")
    )


def find_new_tracks(
    delivery: DataFrame, tracks: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return the first delivered row for each new id. Unmatched genres get a null ``genre_id``."""
    new_tracks = absent_rows(tracks, _filter_valid_rows(delivery), ["id"], ["line_no"])
    resolved = resolve_names(
        new_tracks, "track_genre", genres, "genre", "left", spread_by="id"
    )
    return resolved.fillna({"track_id": ""}).select(*schemas.TRACKS.names)


def find_new_links(
    delivery: DataFrame, track_artists: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the delivered track-artist links that are not stored yet, for existing artists."""
    credits = extract_name_mentions(delivery, "artist").select(
        F.col("id").alias("track_id"), "name"
    )
    candidates = resolve_names(credits, "name", artists, "artist", spread_by="track_id")
    key_cols = schemas.TRACK_ARTISTS.names
    return absent_rows(track_artists, candidates.select(*key_cols), key_cols)


def summarise_merge(
    merged: DataFrame, existing: DataFrame, delivery: DataFrame, entity_type: str
) -> DataFrame:
    """Return each merged artist or genre with its pre-merge id and its delivered row count."""
    id_col = f"{entity_type}_id"
    name_col = f"{entity_type}_name"
    mention_counts = (
        extract_name_mentions(delivery, entity_type)
        .select("line_no", name_key("name").alias("name_key"))
        .groupBy("name_key")
        .agg(F.count_distinct("line_no").alias("rows"))
    )
    return (
        merged.join(
            existing.select(id_col, F.col(id_col).alias("stored_id")), id_col, "left"
        )
        .withColumn("name_key", name_key(name_col))
        .join(mention_counts, "name_key", "left")
        .select(
            name_col, id_col, "stored_id", F.zeroifnull("rows").alias("delivered_rows")
        )
    )


def compute_popularity_changes(delivery: DataFrame, current: DataFrame) -> DataFrame:
    """Return each id's popularity before and after upserting its last non-null delivered value.

    The ``outcome`` is ``inserted``, ``updated`` or ``unchanged``. Ids are never deleted.
    """
    updates = (
        _filter_valid_rows(delivery)
        .filter(F.col("popularity").isNotNull())
        .groupBy("id")
        .agg(F.max_by("popularity", "line_no").alias("delivered"))
    )
    existing = current.select(
        "id",
        F.col("popularity").alias("previous_popularity"),
        F.lit(True).alias("stored"),
    )
    new_popularity = F.coalesce("delivered", "previous_popularity")
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(new_popularity.eqNullSafe(F.col("previous_popularity")), "unchanged")
        .otherwise("updated")
    )
    return existing.join(updates, "id", "full").select(
        "id",
        "previous_popularity",
        new_popularity.alias("popularity"),
        outcome.alias("outcome"),
    )

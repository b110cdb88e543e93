"""Case- and accent-insensitive lookup of artist and genre ids by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import name_key
from tonearm.operators.skew import lookup_join, salted_lookup


def build_name_index(dimension: DataFrame, entity_type: str) -> DataFrame:
    """Map each ``name_key`` in the ``artist`` or ``genre`` dimension to its smallest id."""
    keyed_df = dimension.select(
        f"{entity_type}_id", name_key(f"{entity_type}_name").alias("name_key")
    )
    return keyed_df.groupBy("name_key").agg(
        F.min(f"{entity_type}_id").alias(f"{entity_type}_id")
    )


def resolve_names(
    df: DataFrame,
    name_col: str,
    dimension: DataFrame,
    entity_type: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Add ``artist_id`` or ``genre_id`` by looking up ``name_col`` in the dimension table.

    Unmatched rows are dropped, or kept with a null id if ``how`` is ``left``. Unless ``df`` is
    already aggregated by name, pass a ``spread_by`` column to salt the join against skewed names.
    """
    keyed_df = df.withColumn("name_key", name_key(name_col))
    name_index = build_name_index(dimension, entity_type)
    if spread_by is None:
        return lookup_join(keyed_df, name_index, "name_key", how).drop("name_key")
    return salted_lookup(
        keyed_df, name_index, "name_key", how, spread_by=spread_by
    ).drop("name_key")

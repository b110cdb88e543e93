"""Ranking operators: global top-k, top-k per group and full ranking.

Ranks are unique row numbers starting at 1, so every sort order passed here should break all ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.operators.skew import find_hot_keys, apply_with_skew_split
from tonearm.workspace import materialize

SortOrder = Sequence[Column | str]


def with_rank(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` within each group. Each group is sorted in one task, so it must be small."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, ``rank`` column first. Each task emits only its local top k."""
    return with_rank(df.orderBy(*order).limit(k), order).select("rank", *df.columns)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size.
    """
    return with_rank(df, order, by).filter(F.col("rank") <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, by, order, 1).drop("rank")


def rank_large_groups(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 64-bit ``rank`` to a whole table, or to a few groups too large for one task each.

    Rows are range-partitioned, ranked within each partition, then offset by the row count of the
    preceding partitions. The partitions are materialized because range boundaries are sampled.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id()),
        "slices",
    )
    keys = [*by, "_slice"]
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy("_slice"))
    join_key = F.struct(*keys).alias("_place")
    offset = (running_count - F.col("count")).alias("_before")
    # Ranges are contiguous, so the row count is at most the number of partitions plus groups.
    offsets_df = F.broadcast(
        partitioned_df.groupBy(*keys).count().select(join_key, offset)
    )
    ranked_df = (
        with_rank(partitioned_df, order, keys)
        .select("*", join_key)
        .join(offsets_df, "_place")
    )
    return ranked_df.select(
        *df.columns, (F.col("_before") + F.col("rank")).alias("rank")
    )


def rank_skewed_groups(
    df: DataFrame, by: str, order: SortOrder, hot: list | None = None
) -> DataFrame:
    """Add ``rank`` to every row of every group, handling skewed group sizes.

    Pass ``hot`` if the hot keys are cheaper to find in another table than in ``df``.
    """
    ranked_df = apply_with_skew_split(
        df,
        by,
        find_hot_keys(df, by) if hot is None else hot,
        whole=lambda regular_df: with_rank(regular_df, order, [by]),
        sliced=lambda hot_df: rank_large_groups(hot_df, order, [by]),
    )
    return ranked_df.withColumn("rank", F.col("rank").cast("int"))

"""Skew-tolerant operators on pairs of nodes that share a group.

The input of these operators is a table of distinct memberships with the columns ``group`` and
``node``. Groups can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.skew import salted_lookup
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize

CHUNK_ROWS = 256
MAX_SMALL_GROUP_SIZE = 32


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each (``node``, ``other``) edge in both directions, preserving any extra columns."""
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    extra_cols = edges.drop("node", "other").columns
    return edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge)), *extra_cols
    )


def shared_groups(members: DataFrame) -> DataFrame:
    """Materialize memberships of groups of two or more, adding group ``size`` and ``first`` node."""
    members = materialize(members, "members")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    memberships = salted_lookup(
        members, group_stats.filter(F.col("size") > 1), "group", spread_by="node"
    )
    return materialize(memberships, "shared_groups")


def small_group_edges(memberships: DataFrame) -> DataFrame:
    """Return edges in both directions within groups of at most `MAX_SMALL_GROUP_SIZE` nodes.

    ``memberships`` is the output of `shared_groups`. The size limit bounds the number of edges per
    membership. Callers handle larger groups without generating pairs.
    """
    small_groups = memberships.filter(F.col("size") <= MAX_SMALL_GROUP_SIZE)
    neighbours = small_groups.select("group", F.col("node").alias("other"))
    return small_groups.join(neighbours, "group").filter(
        F.col("node") != F.col("other")
    )


def join_in_chunks(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each probe ``node`` to the candidates (``other``) in its ``group``.

    The candidates of a large group are hashed into chunks and the probes are replicated to every
    chunk. Each chunk has its own shuffle key, which spreads the group across tasks.
    """
    chunk_counts = candidates.groupBy("group").agg(
        F.ceil(F.count("*") / CHUNK_ROWS).alias("_chunks")
    )
    large_groups = materialize(
        chunk_counts.filter(F.col("_chunks") > 1), "large_groups"
    )
    num_chunks = F.coalesce("_chunks", F.lit(1))
    all_chunks = F.explode(F.sequence(F.lit(0), num_chunks - 1))
    hashed_chunk = F.pmod(F.xxhash64("other"), num_chunks)
    join_keys = ["group", "_chunk"]

    def partition_by_chunk(df: DataFrame, node_col: str, chunk: Column) -> DataFrame:
        with_counts = salted_lookup(
            df, large_groups, "group", "left", spread_by=node_col
        )
        chunked = with_counts.select(*df.columns, chunk.alias("_chunk"))
        return chunked.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        ).hint("merge")

    joined = partition_by_chunk(probes, "node", all_chunks).join(
        partition_by_chunk(candidates, "other", hashed_chunk), join_keys
    )
    return joined.drop("_chunk")


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``neighbours`` of each node in `shared_groups` output.

    Neighbours in a node's largest group are counted from the group size. Only its other groups are
    expanded into pairs, to find the neighbours outside the largest group.
    """
    memberships = materialize(_deduplicate_groups(memberships), "distinct_groups")
    largest = F.max(F.struct("size", "group"))
    largest_groups = memberships.groupBy("node").agg(
        largest["group"].alias("home"), (largest["size"] - 1).alias("at_home")
    )
    with_largest_group = salted_lookup(
        memberships, largest_groups, "node", spread_by="group"
    )
    other_memberships = with_largest_group.filter(F.col("group") != F.col("home"))
    candidates = memberships.select("group", F.col("node").alias("other"))
    extra_counts = (
        join_in_chunks(other_memberships.select("group", "node", "home"), candidates)
        .join(
            candidates.withColumnRenamed("group", "home"),
            ["home", "other"],
            "left_anti",
        )
        .groupBy("node")
        .agg(F.count_distinct("other").alias("elsewhere"))
    )
    total = F.col("at_home") + F.zeroifnull("elsewhere")
    return largest_groups.join(extra_counts, "node", "left").select(
        "node", total.alias("neighbours")
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one group per distinct set of nodes, comparing sets by a 128-bit digest."""
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in (1, 2)))
    digests = members.groupBy("group").agg(digest.alias("digest"))
    distinct_groups = (
        digests.groupBy("digest").agg(F.min("group").alias("group")).select("group")
    )
    return salted_lookup(members, distinct_groups, "group", spread_by="node")

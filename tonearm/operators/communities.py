"""Community detection for nodes connected through shared groups.

Implements the Louvain method (Blondel et al., 2008): each node moves to the neighbouring community
with the highest modularity gain, then communities become the nodes of the next level. All nodes
move in parallel, so each sweep allows moves in one direction only to stop neighbours from swapping.

The edge weight between two nodes is the number of groups they share, but node pairs are never
generated. The weight from a node to a community is computed by counting that community's members in
the node's groups, which is exact for any group size. Each node is initialised to the community of
its largest group, so a large group spans few communities.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.pairs import shared_groups
from tonearm.operators.skew import (
    hot_keys_from_counts,
    find_hot_keys,
    salted_join,
    salted_lookup,
)
from tonearm.session import fits_broadcast
from tonearm.workspace import materialize


class _Level:
    """One Louvain level: memberships weighted by original node count, and node weighted degrees."""

    def __init__(self, members: DataFrame, large_groups: list):
        self.members = members
        self._large_groups = large_groups
        nodes = members.groupBy("node").agg(
            F.sum(F.col("weight") * (F.col("size") - 1.0)).alias("strength"),
            F.max(F.struct("size", F.xxhash64("group"), "group"))["group"].alias(
                "home"
            ),
            F.count("*").alias("count"),
        )
        self.nodes = materialize(nodes, "nodes")
        self._hubs = hot_keys_from_counts(self.nodes, "node")

    def with_nodes(
        self, df: DataFrame, node_attrs: DataFrame, spread_by: str
    ) -> DataFrame:
        return salted_join(df, node_attrs, "node", spread_by=spread_by, hot=self._hubs)

    def ties(self, assignments: DataFrame) -> DataFrame:
        """Sum each node's edge weight (``ties``) per ``target`` community, including its own."""
        labelled = self.with_nodes(self.members, assignments, "group")
        counts = labelled.groupBy("group", F.col("community").alias("target")).agg(
            F.sum("weight").cast("double").alias("present")
        )
        joined = salted_join(
            labelled, counts, "group", spread_by="node", hot=self._large_groups
        )
        neighbour_count = F.col("present") - F.when(
            _stays_in_community(), F.col("weight")
        ).otherwise(0)
        edge_weights = joined.groupBy(*assignments.columns, "target").agg(
            F.sum(F.col("weight") * neighbour_count).alias("ties")
        )
        return materialize(edge_weights, "ties")


def communities(members: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Return the ``community`` and ``inside_share`` of each ``node`` that shares a group.

    ``members`` holds distinct integer ``group`` and ``node`` pairs. ``inside_share`` is the
    fraction of the node's edge weight within its own community. Sweeps and levels repeat until the
    modularity gain falls below ``tolerance``.
    """
    memberships = shared_groups(members).select(
        "group", "size", "node", F.lit(1).alias("weight")
    )
    large_groups = find_hot_keys(memberships, "group")
    level = base_level = _Level(memberships, large_groups)
    total_weight = base_level.nodes.agg(F.sum("strength")).first()[0] or 1.0
    assignments = level_assignments = _optimise_modularity(
        base_level, "home", total_weight, tolerance
    )[0]
    gain = tolerance
    while gain >= tolerance:
        labelled = level.with_nodes(level.members, level_assignments, "group")
        coarsened = labelled.groupBy("group", "size", F.col("community").alias("node"))
        coarsened = materialize(
            coarsened.agg(F.sum("weight").alias("weight")), "members"
        )
        level = _Level(coarsened, large_groups)
        level_assignments, gain = _optimise_modularity(
            level, "node", total_weight, tolerance
        )
        mapping = level_assignments.toDF("community", "moved")
        remapped = salted_lookup(assignments, mapping, "community", spread_by="node")
        assignments = materialize(
            remapped.select("node", "moved").toDF(*assignments.columns), "assigned"
        )
    inside_share = F.sum(F.when(_stays_in_community(), F.col("ties"))) / F.sum("ties")
    return (
        base_level.ties(assignments)
        .groupBy("node", "community")
        .agg(inside_share.alias("inside_share"))
    )


def _stays_in_community() -> Column:
    return F.col("target") == F.col("community")


def _optimise_modularity(
    level: _Level, initial_col: str, total_weight: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run sweeps until convergence and return the best assignment and its modularity gain."""
    assignments = level.nodes.select(
        "node", "strength", F.col(initial_col).alias("community")
    )
    history: list[tuple[float, DataFrame]] = []
    for sweep in count():
        edge_weights = level.ties(assignments)
        community_stats = edge_weights.groupBy("target").agg(
            F.sum(F.when(_stays_in_community(), F.col("strength"))).alias("volume"),
            F.sum(F.when(_stays_in_community(), F.col("ties"))).alias("inside"),
            F.count("*").alias("count"),
        )
        community_stats = materialize(community_stats, "volumes")
        # Self-loops are omitted because they add the same constant to every assignment.
        contribution = (
            F.col("inside") / total_weight - (F.col("volume") / total_weight) ** 2
        )
        history.append(
            (
                community_stats.agg(F.sum(contribution)).first()[0] or 0.0,
                edge_weights.filter(_stays_in_community()),
            )
        )
        if sweep and history[-1][0] - history[-2][0] < tolerance:
            modularity, best_assignments = max(history, key=lambda entry: entry[0])
            return (
                best_assignments.select("node", "community"),
                modularity - history[0][0],
            )
        assignments = materialize(
            _find_best_moves(edge_weights, community_stats, total_weight, sweep),
            "communities",
        )


def _find_best_moves(
    edge_weights: DataFrame, community_stats: DataFrame, total_weight: float, sweep: int
) -> DataFrame:
    """Select the community with the highest modularity gain for each node.

    The first sweep considers communities whose volume is at least the node's weighted degree.
    Later sweeps consider a random half of the communities.
    """
    hot_keys = (
        []
        if fits_broadcast(community_stats)
        else hot_keys_from_counts(community_stats, "target")
    )
    volumes = community_stats.select("target", "volume")
    candidates = salted_join(
        edge_weights, volumes, "target", spread_by="node", hot=hot_keys
    )
    volume_without_node = F.col("volume") - F.when(
        _stays_in_community(), F.col("strength")
    ).otherwise(0)
    gain = F.col("ties") - F.col("strength") * volume_without_node / total_weight
    is_allowed = F.xxhash64("target", F.lit(sweep)) >= F.xxhash64(
        "community", F.lit(sweep)
    )
    if not sweep:
        volume_diff = F.col("volume") - F.col("strength")
        is_allowed = (volume_diff > 0) | ((volume_diff == 0) & is_allowed)
    best_target = F.max(F.struct(gain, _stays_in_community(), "target"))["target"]
    return (
        candidates.filter(is_allowed)
        .groupBy("node", "strength")
        .agg(best_target.alias("community"))
    )

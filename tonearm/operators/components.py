"""Connected components by iterative graph contraction.

In each pass, every task computes the components of its local edges. A node that appears in several
tasks links their local roots, and those links become the edges of the next pass. The first pass
uses the existing partitioning, which reduces a high-degree node to at most one edge per task. Later
passes repartition edges by node and choose roots with a new hash seed, so the graph shrinks by a
constant factor per pass even if it is one long chain. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.kernels import local_roots
from tonearm.operators.pairs import symmetrise_edges
from tonearm.operators.skew import salted_lookup
from tonearm.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``root`` of its connected component.

    ``edges`` has the bigint columns ``node`` and ``other``. The root is an arbitrary node of the
    component. Nodes that have only self-loops are excluded.
    """
    roots_by_pass = []
    edges = edges.select("node", "other").where(F.col("node") != F.col("other"))
    for seed in count():
        find_roots = partial(local_roots, seed=seed)
        task_roots = materialize(
            edges.mapInPandas(find_roots, "node bigint, root bigint"), "roots"
        )
        min_roots = task_roots.groupBy("node").agg(
            F.min("root").alias("root"), F.count("*").alias("tasks")
        )
        roots_by_pass.append(min_roots.drop("tasks"))
        root_edges = materialize(_link_roots(task_roots, min_roots), "ties")
        if root_edges.isEmpty():
            return reduce(_propagate_roots, reversed(roots_by_pass))
        # Rebalancing co-locates edges by node while splitting skewed partitions across tasks.
        edges = (
            symmetrise_edges(root_edges)
            .hint("rebalance", "node")
            .sortWithinPartitions("node")
        )


def _link_roots(task_roots: DataFrame, min_roots: DataFrame) -> DataFrame:
    """Build edges from each of a node's task-local roots to its minimum root."""
    boundary_nodes = min_roots.where(F.col("tasks") > 1).select(
        "node", F.col("root").alias("other")
    )
    conflicts = task_roots.join(boundary_nodes, "node").where(
        F.col("root") != F.col("other")
    )
    return conflicts.select(F.col("root").alias("node"), "other").distinct()


def _propagate_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace the roots of an earlier pass with the final roots from later passes."""
    root_mapping = later.select(
        F.col("node").alias("root"), F.col("root").alias("final")
    )
    joined = salted_lookup(earlier, root_mapping, "root", "left", spread_by="node")
    return joined.select("node", F.coalesce("final", "root").alias("root"))

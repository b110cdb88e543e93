"""PageRank over nodes that are tied once for every group they share.

Ties are symmetric, so the linear system behind the scores has real eigenvalues in a known range.
Power steps with Chebyshev momentum (Golub and Varga, 1961) then converge about three times as fast
as plain ones. A large group never becomes pairs: it sums what its nodes send, and each takes that
sum less its own part.

The unknown is a node's ``flow``: its score per tie, which it sends along each of them. Scores are
scaled so that every node receives ``1 - damping`` per step, and are normalised at the end.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.pairs import (
    MAX_SMALL_GROUP_SIZE,
    shared_groups,
    small_group_edges,
)
from tonearm.operators.skew import find_hot_keys, lookup_join, salted_join
from tonearm.workspace import materialize

_STEPS_PER_CHECK = 7
_MAX_CHECKS = 200


class _Graph(NamedTuple):
    """What stays the same from step to step."""

    routes: DataFrame
    hubs: list[int]
    large_groups: DataFrame | None


def pagerank(
    nodes: DataFrame, members: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """The ``score`` of every ``node``, each proven to be within ``tolerance`` of its true value.

    ``members`` holds the distinct ``group`` and ``node`` pairs. Nodes without ties spread their
    score over all nodes. Scores add up to 1.
    """
    network = _build_graph(members)
    tied = network.routes.filter("ties > 0")
    state = tied.selectExpr("node", "1 / ties AS flow", "0D AS change")
    stretches = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKS):
        for stretch in islice(stretches, _STEPS_PER_CHECK):
            state = _run_iteration(state, network, damping, stretch)
        state = materialize(state, "pagerank")
        if _error_bound(state, damping) <= tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")

    score = F.coalesce("score", F.lit(1 - damping)).alias("score")
    scored = nodes.join(state, "node", "left").select("node", score)
    return scored.withColumn(
        "score", F.col("score") / scored.select(F.sum("score")).scalar()
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """How far each step overshoots. Rounded, they soon repeat, and so does the generated code."""
    yield 1.0
    stretch = 2.0
    while True:
        stretch = 1 / (1 - damping**2 * stretch / 4)
        yield round(stretch, 3)


def _build_graph(members: DataFrame) -> _Graph:
    """Route each node's flow to ``other`` nodes, into each large ``group``, and to itself.

    The route to itself carries the node's number of ``ties``, and cancels the part of its own flow
    that large groups hand back.
    """
    shared = shared_groups(members)
    is_large = F.col("size") > MAX_SMALL_GROUP_SIZE
    large_groups = shared.filter(is_large).select("group", "node")
    direct = (
        small_group_edges(shared)
        .groupBy("node", "other")
        .agg(F.count("*").alias("weight"))
    )
    own = shared.groupBy("node").agg(
        F.col("node").alias("other"),
        (-F.count_if(is_large)).alias("weight"),
        F.sum(F.col("size") - 1).alias("ties"),
    )
    pooled = large_groups.withColumn("weight", F.lit(1))
    routes = own.unionByName(direct, allowMissingColumns=True)
    routes = materialize(routes.unionByName(pooled, allowMissingColumns=True), "routes")
    return _Graph(
        routes,
        find_hot_keys(routes, "node"),
        None if pooled.isEmpty() else large_groups,
    )


def _run_iteration(
    state: DataFrame, network: _Graph, damping: float, stretch: float
) -> DataFrame:
    """One step. A node's own state rides on its route to itself, so steps chain without branching.

    ``score`` is where a plain power step from the ``last_flow`` would lead.
    """
    flows = state.select("node", "flow", "change")
    routed = salted_join(
        network.routes, flows, "node", spread_by="other", hot=network.hubs
    )
    sent = routed.selectExpr(
        "other",
        "group",
        "ties",
        "weight * flow AS inflow",
        "if(ties > 0, flow, NULL) AS last_flow",
        "if(ties > 0, change, NULL) AS last_change",
    )
    sums = [
        F.expr(f"sum({n}) AS {n}")
        for n in ("ties", "inflow", "last_flow", "last_change")
    ]
    if network.large_groups is not None:
        pooled = sent.groupBy("other", "group").agg(*sums)
        keyed = pooled.selectExpr(
            "*", "coalesce(other, group) AS key", "other IS NULL AS pooled"
        )
        members = network.large_groups.selectExpr(
            "node", "group AS key", "true AS pooled"
        )
        handed_back = lookup_join(members, keyed, ["key", "pooled"], "right")
        sent = handed_back.withColumn("other", F.coalesce("other", "node"))

    score = f"{1 - damping}D + {damping}D * inflow"
    change = (
        f"{stretch}D * (({score}) / ties - last_flow) + {stretch - 1}D * last_change"
    )
    return (
        sent.groupBy("other")
        .agg(*sums)
        .selectExpr(
            "other AS node",
            "ties",
            "last_flow",
            f"{score} AS score",
            f"{change} AS change",
            f"last_flow + {change} AS flow",
        )
    )


def _error_bound(state: DataFrame, damping: float) -> float:
    """An upper bound on the relative error of every score.

    Let each residual be at most ``e * (1 - damping) * (1 + ties * smallest flow)``. Solving the
    system for that bound shows that no error exceeds ``e`` times the true plus the present score.
    """
    smallest = state.select(F.min("last_flow")).scalar()
    allowance = (1 - damping) * (1 + F.col("ties") * F.greatest(smallest, F.lit(0.0)))
    residual = F.abs(F.col("score") - F.col("ties") * F.col("last_flow"))
    share = (
        state.select((residual / allowance).alias("share"))
        .select(F.max("share"))
        .first()[0]
    )
    share = share or 0.0
    return 2 * share / (1 - share) if share < 1 else float("inf")

"""The exact top ``k`` by Jaccard similarity, where a node is the set of groups that it is in.

Counting shared groups pair by pair costs the square of each group's size, so the large groups are
not counted that way. Each of them gets one bit in a mask on its nodes, and their share of an
overlap is a bit count. The pairs from the other groups, and from each node's smallest large group,
give a floor for the node's ``k``-th similarity. What else could beat it is found by rules that lose
none of the top ``k``:

- Among nodes with one mask, the smallest sets are the most similar to any other node. Only the
  ``k + 1`` smallest are offered as partners.
- A pair that shares at least ``m`` large groups also meets in the smallest of them, so each node
  skips its ``m - 1`` largest, for the ``m`` that its floor calls for. Sets of very different sizes
  can't reach the floor either. These are the prefix and size filters of Chaudhuri, Ganti and
  Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (ICDE 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.pairs import symmetrise_edges, join_in_chunks
from tonearm.operators.ranking import top_k, top_k_per_group, with_rank
from tonearm.operators.skew import salted_lookup
from tonearm.workspace import materialize

LARGE_GROUP_THRESHOLD = 200
MASK_BITS = 2_048


def top_overlaps(
    members: DataFrame,
    k: int,
    min_shared: int,
    large_group: int = LARGE_GROUP_THRESHOLD,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """For each ``node``, the ``k`` most similar ``other`` nodes that share ``min_shared`` groups.

    ``members`` has the columns ``group`` and ``node`` and may repeat rows. The result adds
    ``shared``, ``similarity`` and ``rank``; ties go to the smaller ``other``. Large groups beyond
    the ``mask_bits`` are counted like the others.
    """

    def best(pairs: DataFrame) -> DataFrame:
        enough = pairs.filter(F.col("shared") >= min_shared)
        return top_k_per_group(enough, ["node"], [F.desc("similarity"), "other"], k)

    members = materialize(members.distinct(), "members")
    large = members.groupBy("group").count().filter(F.col("count") > large_group)
    large = top_k(large, [F.desc("count"), "group"], mask_bits)
    large = materialize(
        large.select("group", (F.col("rank") - 1).alias("bit")), "large_groups"
    )
    masks = [f"mask_{word}" for word in range(-(-large.count() // 64))]
    marked = members.join(F.broadcast(large), "group", "left")
    probes = materialize(_with_node_stats(marked, masks, k, min_shared), "probes")
    counted = best(_small_group_pairs(probes.filter(F.col("bit").isNull()), masks))
    if not masks:
        return counted

    # A membership's rank is how many of the node's large groups are at least as large as this one.
    masked = materialize(
        with_rank(probes.dropna(subset="bit"), ["bit"], ["node"]), "masked"
    )
    offered = masked.filter("offered")
    is_smallest = F.col("rank") == F.col("bits")
    first = best(
        _large_group_pairs(masked.filter(is_smallest), offered, masks, F.lit(0.0))
    )
    found = materialize(best(_deduplicate_pairs(counted.union(first))), "found")
    floors = found.filter(F.col("rank") == k).select(
        "node", F.col("similarity").alias("floor")
    )

    floor = F.zeroifnull("floor") - 1e-12
    needed = F.greatest(F.lit(min_shared), floor * F.col("size"))
    prefix = (
        masked.filter(~is_smallest)
        .join(floors, "node", "left")
        .filter(F.col("rank") >= needed)
    )
    rest = _large_group_pairs(prefix, offered, masks, floor).filter(
        F.col("shared") >= min_shared
    )
    return best(_deduplicate_pairs(found.drop("rank").union(rest)))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair once. By its masks alone, a pair that also shares other groups is underrated."""
    highest = (F.max(name).alias(name) for name in ("shared", "similarity"))
    return pairs.groupBy("node", "other").agg(*highest)


def _with_node_stats(
    marked: DataFrame, masks: list[str], k: int, min_shared: int
) -> DataFrame:
    """Memberships with their node's ``size``, masks, ``bits`` in those, and if it's ``offered``."""
    words = (
        F.expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))").alias(
            name
        )
        for word, name in enumerate(masks)
    )
    counts = F.count("*").alias("size"), F.count("bit").alias("bits")
    sets = (
        marked.groupBy("node").agg(*counts, *words).filter(F.col("size") >= min_shared)
    )
    eligible = sets.filter(F.col("bits") >= min_shared)
    smallest = top_k_per_group(eligible, ["bits", *masks], ["size", "node"], k + 1)
    sets = sets.join(
        smallest.select("node", F.lit(True).alias("offered")), "node", "left"
    )
    can_meet = F.col("bit").isNull() | (F.col("bits") >= min_shared)
    return salted_lookup(marked, sets, "node", spread_by="group").filter(can_meet)


def _join_within_groups(
    probes: DataFrame, partners: DataFrame, masks: list[str]
) -> tuple[DataFrame, Column]:
    """Probes beside the partners in their group, and how many large groups the two share."""
    theirs = (F.col(name).alias(f"other_{name}") for name in ("size", *masks))
    met = join_in_chunks(
        probes, partners.select("group", F.col("node").alias("other"), *theirs)
    )
    return met, sum(
        (F.expr(f"bit_count({name} & other_{name})") for name in masks), F.lit(0)
    )


def _small_group_pairs(probes: DataFrame, masks: list[str]) -> DataFrame:
    """The pairs, both ways, that share a group without a bit."""
    met, masked = _join_within_groups(probes, probes, masks)
    sizes = (F.col("size") + F.col("other_size")).alias("sizes")
    grouped = met.filter(F.col("node") < F.col("other")).groupBy("node", "other", sizes)
    pairs = grouped.agg((F.count("*") + F.max(masked)).alias("shared"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return symmetrise_edges(pairs.withColumn("similarity", similarity).drop("sizes"))


def _large_group_pairs(
    probes: DataFrame, partners: DataFrame, masks: list[str], floor: Column
) -> DataFrame:
    """The pairs that reach the floor by their large groups alone. The others are never shuffled."""
    met, shared = _join_within_groups(probes, partners, masks)
    size = F.col("size")
    other_size = F.col("other_size")
    similarity = shared / (size + other_size - shared)
    sizes_fit = F.least(size, other_size) >= floor * F.greatest(size, other_size)
    close = met.filter(
        sizes_fit & (similarity >= floor) & (F.col("node") != F.col("other"))
    )
    return close.select(
        "node", "other", shared.alias("shared"), similarity.alias("similarity")
    )

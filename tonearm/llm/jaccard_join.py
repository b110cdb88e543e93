"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join uses vertical partitioning (Rong et al., "Fast and scalable distributed set similarity
joins for big data analytics", ICDE 2017). Shingles are ordered by hash, and the hash range is
partitioned into fragments, which splits every set into segments. A pair's overlap is counted per
fragment and then summed. A pair that meets the threshold is a link. Three filters generate the
candidate pairs, with no false negatives:

1. The leading part of the hash range is enough to show that most documents have too many unique
   shingles to match any other. Identical sets are then deduplicated.
2. Prefix filter: matching sets share one of their rarest shingles, so only sets in the same bucket
   are compared.
3. Each bucket is split into tiles of bounded size, where bit signatures prune most pairs in bulk.

A large cluster of near-duplicates has quadratically many links, but few are needed to connect it.
The first pass therefore verifies only a spanning forest of each chunk, and the second pass only
the pairs that are still in different components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    Columns,
    hint_shuffle_hash,
    unique_column_name,
    flat_map_texts,
)
from tonearm.llm.shingle_sets import (
    shingle_sets,
    signature,
    similarity_bounds,
    maximum_spanning_forest,
)
from tonearm.llm.words import counts_to_offsets
from tonearm.operators.components import connected_components
from tonearm.operators.skew import (
    hot_keys_from_counts,
    find_hot_keys,
    salted_join,
    salted_lookup,
)
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize_and_cleanup, materialize

# The first filter scans this multiple of (1 - threshold), as a fraction of the hash range.
_LEADING_FACTOR = 2
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity join settings. ``fragments`` and ``chunk_sets`` only affect performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    chunk_sets: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, part: Column, whole: Column) -> Column:
        """Return whether ``part / whole`` meets the threshold, using exact integer arithmetic."""
        return part * self.fraction.denominator >= whole * self.fraction.numerator


def components(docs: DataFrame, how: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than
    the shingle size is a single shingle, and the threshold is inclusive. Texts are not truncated.
    Null or wordless texts have no shingles and match nothing; rows with a null id also match
    nothing. Duplicate rows are preserved, and other columns are ignored.
    """
    return materialize_and_cleanup(
        docs.sparkSession, partial(_compute_components, docs, how), "components"
    )


def deduplicate_by_component(
    docs: DataFrame, how: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each of the `components`, with columns unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    duplicates = (
        components(docs, how)
        .groupBy("doc_id")
        .agg(is_canonical)
        .filter(~F.col("leads"))
    )
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicates = hint_shuffle_hash(
        duplicates.select(F.col("doc_id").alias(duplicate_id_col))
    )
    return docs.join(
        duplicates, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )


def links(
    docs: DataFrame, how: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    A set is identified by the minimum id of its documents. The links have ``class_id``, the
    larger ``other_id`` and ``similarity``; the mapping has ``doc_id`` and ``class_id``.
    """
    profiles, classes, sets = _prepare_sets(docs, how)
    members = _assign_prefix_buckets(sets, how).withColumn("root", F.col("node"))
    edges = _verify_pairs(
        _find_candidate_pairs(_build_cross_root_tiles(members, how), how, forest=False),
        sets,
        how,
    )
    for endpoint in ("node", "other"):
        doc_ids = sets.select(
            F.col("node").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_doc")
        )
        edges = edges.join(doc_ids, endpoint)
    id_cols = "node_doc", "other_doc"
    pairs = edges.select(
        F.least(*id_cols).alias("class_id"),
        F.greatest(*id_cols).alias("other_id"),
        "similarity",
    )
    pairs = pairs.filter(F.col("similarity") < 1).distinct()
    return pairs, _assign_group_ids(profiles, classes, "class_id").drop("n_shingles")


def _compute_components(docs: DataFrame, how: JaccardConfig) -> DataFrame:
    profiles, classes, sets = _prepare_sets(docs, how)
    members = _assign_prefix_buckets(sets, how)
    roots = _roots(
        _verify_pairs(
            _find_candidate_pairs(_chunk_tiles(members, how), how, forest=True),
            sets,
            how,
        )
    )

    rooted = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    missed_edges = _verify_pairs(
        _find_candidate_pairs(_build_cross_root_tiles(rooted, how), how, forest=False),
        sets,
        how,
    )
    if not missed_edges.isEmpty():
        roots = _roots(
            missed_edges.select("node", "other").union(roots.select("node", "root"))
        )

    linked = roots.join(sets.select("node", "doc_id", "digest"), "node")
    min_ids = linked.groupBy("root").agg(F.min("doc_id").alias("least"))
    labelled = salted_lookup(linked, min_ids, "root", spread_by="node", census=roots)
    group_ids = labelled.select("digest", "least").union(
        classes.select("digest", "least")
    )
    group_ids = group_ids.groupBy("digest").agg(F.min("least").alias("least"))
    return _assign_group_ids(profiles, group_ids, "component_id")


def _roots(edges: DataFrame) -> DataFrame:
    """Map each node to the root of its connected component.

    Edges are small, so they are coalesced first: more edges per task means fewer iterations.
    """
    coalesced = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    return materialize(connected_components(coalesced), "roots")


def _assign_group_ids(profiles: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """Assign each row the ``least`` id for its digest, falling back to its own id."""
    joined = salted_lookup(profiles, names, "digest", "left", spread_by="doc_id")
    group_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return joined.select("doc_id", "n_shingles", group_id.alias(column))


def _prepare_sets(
    docs: DataFrame, how: JaccardConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set size and digest, the classes of identical sets, and candidate sets."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = flat_map_texts(
        texts,
        partial(_profile_block, how=how),
        "n_shingles long, digest binary, leading array<long>",
    )
    profiles = materialize(profiles, "profiles")
    valid = profiles.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    id_bounds = F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    classes = (
        valid.groupBy("digest")
        .agg(*id_bounds)
        .filter(F.col("least") < F.col("greatest"))
    )
    classes = materialize(classes, "classes")

    postings = valid.select("doc_id", F.explode("leading").alias("shingle"))
    unique = (
        postings.groupBy("shingle")
        .agg(*id_bounds)
        .filter(F.col("least") == F.col("greatest"))
    )
    unique_counts = unique.groupBy(F.col("least").alias("doc_id")).agg(
        F.count("*").alias("own")
    )
    with_class = salted_lookup(
        valid.drop("leading"), classes, "digest", "left", spread_by="doc_id"
    )
    doc_stats = with_class.groupBy("doc_id").agg(
        F.max("n_shingles").alias("size"),
        F.bool_or(F.coalesce("least", "doc_id") == F.col("doc_id")).alias("leads"),
        (F.count("*") > 1).alias("repeated"),
    )
    # Unique shingles are counted per id, so the count can't be used to prune ids with several rows.
    may_link = F.col("repeated") | how.reaches(
        F.col("size") - F.zeroifnull("own"), F.col("size")
    )
    candidates = doc_stats.join(unique_counts, "doc_id", "left").filter(
        F.col("leads") & may_link
    )
    # Materialize the ids to free the shingles' shuffle files before the texts are shuffled.
    candidates = materialize(candidates.select("doc_id"), "wanted")

    sets = flat_map_texts(
        texts.join(hint_shuffle_hash(candidates), "doc_id", "left_semi"),
        partial(_encode_set_block, how=how),
        "n_shingles long, digest binary, signature binary, segments array<array<long>>",
    )
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    return profiles.drop("leading"), classes, sets


def _assign_prefix_buckets(sets: DataFrame, how: JaccardConfig) -> DataFrame:
    """Assign each set to the buckets of its prefix, which consists of its rarest shingles.

    The prefix has one more shingle than a matching set could be missing. A shingle's bucket is
    the minimum node that contains it, so near-duplicates are compared in one or two buckets
    instead of once per shingle.
    """
    postings = sets.select("node", F.explode(F.flatten("segments")).alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("node").alias("bucket")
    )
    shared = materialize(shared.filter(F.col("count") > 1), "shared_shingles")
    hot_keys = hot_keys_from_counts(shared, "shingle")
    joined = salted_join(
        postings, hint_shuffle_hash(shared), "shingle", spread_by="node", hot=hot_keys
    )
    runs = joined.groupBy("node", "count", "bucket").agg(F.count("*").alias("shingles"))
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    runs = runs.withColumn("from_here", F.sum("shingles").over(frequency_window))
    buckets = runs.groupBy("node", "bucket").agg(F.max("from_here").alias("from_here"))
    members = buckets.join(sets.select("node", "n_shingles", "signature"), "node")
    in_prefix = how.reaches(F.col("from_here"), F.col("n_shingles"))
    return materialize(members.filter(in_prefix).drop("from_here"), "members")


def _chunk_tiles(members: DataFrame, how: JaccardConfig) -> DataFrame:
    """Build one tile per bucket chunk. Large buckets are hashed twice so their chunks overlap."""
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    with_size = salted_lookup(members, bucket_sizes, "bucket", spread_by="node")
    n_chunks = F.ceil(F.col("count") / how.chunk_sets)
    replicated = with_size.withColumn(
        "row", F.explode(F.sequence(F.lit(1), F.least(n_chunks, F.lit(2))))
    )
    tile_cols = {
        "column": F.pmod(F.xxhash64("node", "row"), n_chunks),
        "side": F.col("node"),
    }
    return replicated.withColumns(tile_cols).withColumn("root", F.col("node"))


def _build_cross_root_tiles(members: DataFrame, how: JaccardConfig) -> DataFrame:
    """Build tiles of one or two chunks that cover every pair in a bucket with different roots.

    Sets with the bucket's most frequent (dominant) root go in the last chunks, which don't need
    to be compared with each other.
    """
    dominant = F.max(F.struct("count", "root"))
    n_others = F.sum("count") - dominant["count"]
    layouts = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            dominant["root"].alias("home"),
            F.ceil(dominant["count"] / how.chunk_sets).alias("home_chunks"),
            F.ceil(n_others / how.chunk_sets).alias("stray_chunks"),
        )
    )
    other_chunks = F.col("stray_chunks")
    dominant_chunks = F.col("home_chunks")
    chunk = F.col("chunk")
    layouts = materialize(layouts.filter(other_chunks > 0), "buckets")
    with_layout = salted_lookup(members, layouts, "bucket", spread_by="node")

    is_dominant = F.col("root") == F.col("home")
    node_hash = F.xxhash64("node")
    chunk_id = F.when(is_dominant, other_chunks + F.pmod(node_hash, dominant_chunks))
    chunked = with_layout.withColumn(
        "chunk", chunk_id.otherwise(F.pmod(node_hash, other_chunks))
    )
    n_partners = other_chunks + F.when(is_dominant, 0).otherwise(dominant_chunks)
    paired = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return paired.withColumns(
        {
            "row": F.least("chunk", "partner"),
            "column": F.greatest("chunk", "partner"),
            "side": F.when(chunk == F.col("partner"), F.col("node")).otherwise(chunk),
        }
    )


def _find_candidate_pairs(
    tile_members: DataFrame, how: JaccardConfig, forest: bool
) -> DataFrame:
    """Return each tile's candidate pairs that differ in root and side, or their spanning forest."""
    tile_keys = "bucket", "row", "column"
    member = F.struct("n_shingles", "node", "root", "side", "signature")
    partitioned = tile_members.repartition(
        get_shuffle_partitions(tile_members.sparkSession), *tile_keys
    )
    tiles = partitioned.groupBy(*tile_keys).agg(
        F.sort_array(F.collect_list(member)).alias("sets")
    )
    screen_fn = partial(_screen_tiles, threshold=how.fraction, forest=forest)
    pairs = tiles.select("sets").mapInArrow(screen_fn, "node long, other long")
    return materialize(pairs.distinct(), "candidates")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, how: JaccardConfig) -> DataFrame:
    """Return the pairs that meet the threshold, summing their exact overlap across fragments."""
    if pairs.isEmpty():
        return pairs.withColumn("similarity", F.lit(0.0))
    owner = F.explode(F.array("node", "other")).alias("owner")
    endpoints = pairs.select(F.struct("node", "other").alias("pair"), owner)
    fragments = F.explode(F.sequence(F.lit(0), F.lit(how.fragments - 1)))
    segments = sets.select(
        F.col("node").alias("owner"),
        F.posexplode("segments").alias("fragment", "segment"),
    )
    joined = salted_join(
        endpoints.withColumn("fragment", fragments),
        segments.hint("merge"),
        ["owner", "fragment"],
        spread_by="pair",
        hot=find_hot_keys(endpoints, "owner"),
    )
    segment_pairs = joined.groupBy("pair", "fragment").agg(
        F.collect_list("segment").alias("both")
    )
    left, right = F.col("both")[0], F.col("both")[1]
    overlaps = segment_pairs.groupBy("pair.node", "pair.other").agg(
        F.sum(F.size(F.array_intersect(left, right))).alias("shared"),
        F.sum(F.size(left) + F.size(right)).alias("total"),
    )
    overlap = F.col("shared")
    union = F.col("total") - F.col("shared")
    matches = overlaps.filter(how.reaches(overlap, union)).withColumn(
        "similarity", overlap / union
    )
    return materialize(matches.select("node", "other", "similarity"), "links")


def _set_sizes_and_digests(sets: list[np.ndarray]) -> Columns:
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return {"n_shingles": np.array([*map(len, sets)]), "digest": pa.array(digests)}


def _profile_block(texts: pa.Array, how: JaccardConfig) -> tuple[np.ndarray, Columns]:
    sets = shingle_sets(texts, how.shingle_words)
    columns = _set_sizes_and_digests(sets)
    shingles = np.concatenate(sets)
    is_leading = shingles <= int(
        min(_LEADING_FACTOR * (1 - how.fraction), 1) * (2**64 - 1)
    )
    offsets = counts_to_offsets(is_leading)[counts_to_offsets(columns["n_shingles"])]
    leading = pa.ListArray.from_arrays(offsets, shingles[is_leading].view(np.int64))
    return np.arange(len(sets)), columns | {"leading": leading}


def _encode_set_block(
    texts: pa.Array, how: JaccardConfig
) -> tuple[np.ndarray, Columns]:
    sets = shingle_sets(texts, how.shingle_words)
    threshold = how.fraction
    pivots = np.array(
        [2**64 * n // how.fragments for n in range(how.fragments)], np.uint64
    )
    sizes = [
        np.diff(np.searchsorted(shingles, pivots), append=len(shingles))
        for shingles in sets
    ]
    segments = pa.ListArray.from_arrays(
        counts_to_offsets(np.concatenate(sizes)), np.concatenate(sets).view(np.int64)
    )
    return np.arange(len(sets)), _set_sizes_and_digests(sets) | {
        "signature": pa.array([signature(shingles, threshold) for shingles in sets]),
        "segments": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * how.fragments, segments
        ),
    }


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, forest: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *numeric_columns, signatures = batch["sets"].flatten().flatten()
        sizes, nodes, roots, sides = (column.to_numpy() for column in numeric_columns)
        for start, end in pairwise(
            counts_to_offsets(batch["sets"].value_lengths().to_numpy())
        ):
            tile = slice(start, end)
            bounds = similarity_bounds(
                sizes[tile], signatures[tile].to_pylist(), threshold
            )
            bounds *= (roots[tile, None] != roots[tile]) & (
                sides[tile, None] != sides[tile]
            )
            edges = (
                list(maximum_spanning_forest(bounds))
                if forest
                else np.argwhere(np.triu(bounds))
            )
            if len(edges):
                endpoints = np.sort(nodes[tile][np.array(edges)], axis=1)
                yield pa.record_batch(
                    {"node": endpoints[:, 0], "other": endpoints[:, 1]}
                )

"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Documents are streamed through suffix automata built from reference shards, and maximal matching
spans of at least one window are removed. Since the reference is the corpus itself, matching every
document against every shard would be quadratic, so hashes are used to prune and route the work:

1. Each window gets an anchor (a minimizer): the minimum hash of its word n-grams. Equal windows
   have equal anchors, so only *excerpts* whose anchors occur in at least two documents can
   contain a duplicate.
2. Each window of those excerpts is mapped to the earliest excerpt with the same window hash.
   These source excerpts form the reference and are hash-partitioned into small shards.
3. An excerpt probes only the shards that hold its sources. The automata of the hottest shards are
   broadcast, up to a size limit, so a passage shared by every document causes no skewed shuffle.
   The remaining shards are replicated across as many tasks as their probe volume requires.

Words are only removed after an exact comparison by an automaton. At worst, a 64-bit hash
collision leaves a duplicate in place.
"""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    Columns,
    hint_shuffle_hash,
    unique_column_name,
    join_by_row_key,
    flat_map_texts,
    make_row_udf,
    row_key,
)
from tonearm.llm.suffix_automaton import Automaton
from tonearm.llm.words import WHITE_SPACE, Words, byte_mask
from tonearm.operators.skew import (
    hot_keys_from_counts,
    salted_join,
    salted_lookup,
    apply_with_skew_split,
)
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize_and_cleanup, materialize

_SPANS_SCHEMA = "doc_id long, version int, first long, end long"
_RANGES_SCHEMA = "array<struct<first: long, end: long>>"
_MAX_BROADCAST_SHARDS = 1_000


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning options that don't affect the result. Byte sizes refer to passage text."""

    excerpt_windows: int = 2_048
    shard_bytes: int = 128 * 1024
    broadcast_bytes: int = 1024**2
    lane_bytes: int = 4 * 1024**2


def deduplicate_with_ranges(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add or replace ``removed`` with their word ranges.

    A word is removed if it lies within ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``, based on the original input texts. Words are split on ASCII
    whitespace and compared exactly. Each range has a zero-based ``first`` word and an exclusive
    ``end``, and includes its trailing whitespace. All other bytes are preserved.

    Every row is returned. Null, empty and short texts are unchanged, and a fully duplicated text
    is left with no words. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Texts are searched in full, regardless of length.
    """
    return _remove_duplicate_spans(docs.drop("removed"), "removed", window, sharding)


def deduplicate_substrings(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Deduplicate ``text`` like `deduplicate_with_ranges`, leaving all other columns unchanged."""
    removed_col = unique_column_name(docs, "removed")
    return _remove_duplicate_spans(docs, removed_col, window, sharding).drop(
        removed_col
    )


def _remove_duplicate_spans(
    docs: DataFrame, removed_col: str, window: int, sharding: ShardingConfig
) -> DataFrame:
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        row_key()["version"].alias("version"),
        F.make_valid_utf8("text").alias("text"),
    )
    spans = materialize_and_cleanup(
        docs.sparkSession,
        partial(_find_spans_by_row, texts, window, sharding),
        "repeats",
    )
    docs_with_spans = join_by_row_key(
        docs, hint_shuffle_hash(spans.withColumnRenamed("spans", removed_col)), "left"
    )
    # Only serialize texts to the Python worker if they have spans to remove.
    affected_text = F.when(F.col(removed_col).isNotNull(), F.col("text").cast("binary"))
    deduped_text = make_row_udf(_remove_spans, "binary")(
        affected_text, removed_col
    ).cast("string")
    ranges = F.coalesce(removed_col, F.array().cast(_RANGES_SCHEMA))
    return docs_with_spans.withColumns(
        {"text": F.coalesce(deduped_text, "text"), removed_col: ranges}
    )


def _find_spans_by_row(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    excerpts, hot_anchors = _extract_excerpts(texts, window, sharding)
    sources = _find_sources(excerpts, window, hot_anchors)
    spans = _match_shards(
        _assign_to_shards(excerpts, sources, sharding.shard_bytes), window, sharding
    )
    merged_spans = make_row_udf(_merge_ranges, _RANGES_SCHEMA)("ranges").alias("spans")
    return _collect_ranges_by_row(spans).select(
        F.struct("doc_id", "version").alias("key"), merged_spans
    )


def _collect_ranges_by_row(ranges: DataFrame) -> DataFrame:
    """Collect the distinct ranges of each text into an array, bounded by the text's length."""
    distinct_ranges = F.collect_set(F.array("first", "end")).alias("ranges")
    return ranges.groupBy("doc_id", "version").agg(distinct_ranges)


def _extract_excerpts(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> tuple[DataFrame, list[int]]:
    """Return size-limited, numbered excerpts of windows with shared anchors, plus hot anchors."""
    anchor_block = partial(_anchor_block, window=window)
    anchors = flat_map_texts(texts, anchor_block, "anchor long, first int, end int")
    anchors = materialize(anchors, "anchors")
    shared_anchors = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        F.sum(F.col("end") - F.col("first")).alias("count"),
    )
    shared_anchors = materialize(shared_anchors.filter("is_shared"), "shared_anchors")
    hot_anchors = hot_keys_from_counts(shared_anchors, "anchor")
    anchor_index = hint_shuffle_hash(shared_anchors.select("anchor"))
    candidates = _collect_ranges_by_row(
        salted_join(
            anchors, anchor_index, "anchor", spread_by="doc_id", hot=hot_anchors
        )
    )

    extract_udf = make_row_udf(
        partial(
            _extract_passages, window=window, most_windows=sharding.excerpt_windows
        ),
        "array<struct<first: long, text: binary>>",
    )
    excerpts = texts.join(hint_shuffle_hash(candidates), ["doc_id", "version"]).select(
        "doc_id",
        "version",
        F.inline(extract_udf(F.col("text").cast("binary"), "ranges")),
    )
    excerpts_with_id = excerpts.withColumn("excerpt", F.monotonically_increasing_id())
    return (
        materialize(
            excerpts_with_id.withColumn("bytes", F.octet_length("text")), "excerpts"
        ),
        hot_anchors,
    )


def _find_sources(
    excerpts: DataFrame, window: int, hot_anchors: list[int]
) -> DataFrame:
    """Map each excerpt to every ``source`` where its windows first occur, with their word range."""
    windows = flat_map_texts(
        excerpts.select("doc_id", "excerpt", "text"),
        partial(_window_block, window=window, hot_anchors=hot_anchors),
        "hash long, place int, is_hot boolean",
    )
    earliest = F.min(F.struct("doc_id", "excerpt"))

    def add_earliest_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn("earliest", earliest.over(Window.partitionBy("hash")))

    def add_earliest_by_salted_join(df: DataFrame) -> DataFrame:
        df = materialize(df, "hot_windows")
        earliest_by_hash = df.groupBy("hash").agg(earliest.alias("earliest"))
        return salted_lookup(df, earliest_by_hash, "hash", spread_by="excerpt")

    hot_keys = [True] if hot_anchors else []
    with_earliest = apply_with_skew_split(
        windows, "is_hot", hot_keys, add_earliest_by_window, add_earliest_by_salted_join
    )
    duplicates = with_earliest.filter(F.col("earliest.doc_id") < F.col("doc_id"))
    sources = duplicates.groupBy(
        "excerpt", F.col("earliest.excerpt").alias("source")
    ).agg(F.min("place").alias("begin"), (F.max("place") + window).alias("end"))
    return materialize(sources, "sources")


def _assign_to_shards(
    excerpts: DataFrame, sources: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each ``shard`` its full source excerpts and its probes, which have a ``first`` word."""
    n_shards = (excerpts.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
    sharded_sources = sources.withColumn(
        "shard", F.pmod(F.xxhash64("source"), F.lit(n_shards))
    )
    reference = sharded_sources.select(
        F.col("source").alias("excerpt"), "shard"
    ).distinct()
    assignments = sharded_sources.drop("source").unionByName(
        reference, allowMissingColumns=True
    )
    begin = F.col("begin")
    words = F.slice(
        F.split(F.col("text").cast("string"), " "), begin + 1, F.col("end") - begin
    )
    text = F.nvl2(begin, F.array_join(words, " ").cast("binary"), "text").alias("text")
    shard_inputs = excerpts.join(hint_shuffle_hash(assignments), "excerpt").select(
        "doc_id", "version", "shard", (F.col("first") + begin).alias("first"), text
    )
    return materialize(
        shard_inputs.withColumn("bytes", F.octet_length("text")), "parts"
    )


def _match_shards(
    shard_inputs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Match each probe against its shard's automaton and return the spans to remove."""
    is_probe = F.col("first").isNotNull()
    shards = shard_inputs.groupBy("shard").agg(
        F.collect_list(F.when(~is_probe, F.struct("doc_id", "text"))).alias("passages"),
        F.sum(F.when(~is_probe, F.col("bytes"))).alias("bytes"),
        F.sum(F.when(is_probe, F.col("bytes"))).alias("load"),
    )
    n_salts = F.ceil(F.col("load") / sharding.lane_bytes)
    shards = materialize(shards.withColumn("lanes", n_salts), "shards")
    probes = shard_inputs.filter(is_probe)

    automata = _build_hot_automata(shards, sharding.broadcast_bytes)
    is_hot = F.col("shard").isin(list(automata))
    broadcast_automata = shard_inputs.sparkSession.sparkContext.broadcast(automata)
    match_partition = partial(
        _match_broadcast, automata=broadcast_automata, window=window
    )
    hot_spans = probes.filter(is_hot).mapInArrow(match_partition, _SPANS_SCHEMA)
    return hot_spans.union(
        _match_by_shuffle(probes.filter(~is_hot), shards.filter(~is_hot), window)
    )


def _build_hot_automata(shards: DataFrame, max_bytes: int) -> dict[int, bytes]:
    """Build pickled automata on the executors for the hottest shards that fit in ``max_bytes``."""
    ranked = shards.orderBy(F.desc("load"), "shard").select("shard", "bytes")
    top_shards = ranked.take(_MAX_BROADCAST_SHARDS)
    cumulative_bytes = accumulate(row.bytes for row in top_shards)
    hot_shard_ids = [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= max_bytes
    ]
    build_udf = make_row_udf(
        lambda passages: pickle.dumps(tuple(_build_automaton(passages))), "binary"
    )
    automata_df = shards.filter(F.col("shard").isin(hot_shard_ids)).select(
        "shard", build_udf("passages")
    )
    return dict(automata_df.collect())


def _match_by_shuffle(probes: DataFrame, shards: DataFrame, window: int) -> DataFrame:
    """Salt each shard's probes, replicate the shard per salt (``lane``), and match by cogroup."""
    skewed_shards = materialize(
        shards.filter(F.col("lanes") > 1).select("shard", "lanes"), "lanes"
    )
    salt = F.pmod(F.xxhash64("doc_id", "first"), F.coalesce("lanes", F.lit(1)))
    probes_with_salt_count = salted_lookup(
        probes, skewed_shards, "shard", "left", spread_by="doc_id"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicas = shards.select("shard", "passages", all_salts.alias("lane"))

    def match_group(group_probes: pa.Table, shard: pa.Table) -> pa.Table:
        automata = {
            row["shard"]: _build_automaton(row["passages"]) for row in shard.to_pylist()
        }
        return pa.table(_match_batch(group_probes, automata, window))

    def group_by_salted_key(df: DataFrame):
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return df.repartition(n_partitions, "shard", "lane").groupBy("shard", "lane")

    cogrouped = group_by_salted_key(
        probes_with_salt_count.withColumn("lane", salt)
    ).cogroup(group_by_salted_key(replicas))
    return cogrouped.applyInArrow(match_group, _SPANS_SCHEMA)


def _build_automaton(passages: list[dict]) -> Automaton:
    return Automaton.of((passage["doc_id"], passage["text"]) for passage in passages)


def _match_broadcast(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    cache: dict[int, Automaton] = {}
    for probes in batches:
        for shard in set(probes["shard"].to_pylist()) - cache.keys():
            cache[shard] = Automaton(*pickle.loads(automata.value[shard]))
        yield _match_batch(probes, cache, window)


def _match_batch(
    probes: pa.RecordBatch | pa.Table, automata: Mapping[int, Automaton], window: int
) -> pa.RecordBatch:
    columns = (
        probes[name].to_pylist()
        for name in ("doc_id", "version", "shard", "first", "text")
    )
    matches = [
        (doc_id, version, offset + start, offset + end)
        for doc_id, version, shard, offset, text in zip(*columns)
        for start, end in automata[shard].repeated_spans(text, doc_id, window)
    ]
    doc_ids, versions, starts, ends = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "version": versions.astype(np.int32),
            "first": starts,
            "end": ends,
        }
    )


def _compute_anchors(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is a third of the window length."""
    ngram_size = max(window // 3, 1)
    min_hashes = words.run_hashes(np.arange(len(words) - ngram_size + 1), ngram_size)
    covered = ngram_size
    while covered < window:
        step = min(covered - ngram_size + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes[starts].view(np.int64)


def _anchor_block(texts: pa.Array, window: int) -> tuple[np.ndarray, Columns]:
    """Return the ranges of consecutive windows that share an anchor."""
    words = Words(texts)
    starts = words.window_starts(window)
    anchors = _compute_anchors(words, starts, window)
    text_indices = words.owners[starts]
    positions = (starts - words.bounds[text_indices]).astype(np.int32)
    run_starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    run_lengths = np.diff(run_starts, append=len(starts)).astype(np.int32)
    ranges = {
        "first": positions[run_starts],
        "end": positions[run_starts] + run_lengths,
    }
    return text_indices[run_starts], {"anchor": anchors[run_starts], **ranges}


def _window_block(
    texts: pa.Array, window: int, hot_anchors: list[int]
) -> tuple[np.ndarray, Columns]:
    words = Words(texts)
    starts = words.window_starts(window)
    text_indices = words.owners[starts]
    return text_indices, {
        "hash": words.run_hashes(starts, window).view(np.int64),
        "place": (starts - words.bounds[text_indices]).astype(np.int32),
        "is_hot": np.isin(_compute_anchors(words, starts, window), hot_anchors),
    }


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Sort ranges and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _extract_passages(
    text: bytes, ranges: list[list[int]], window: int, most_windows: int
) -> list[tuple[int, bytes]]:
    """Extract the words of each window range, splitting long ranges into overlapping chunks."""
    words = text.split()
    return [
        (
            chunk_start,
            b" ".join(
                words[chunk_start : min(chunk_start + most_windows, end) + window - 1]
            ),
        )
        for start, end in _merge_ranges(ranges)
        for chunk_start in range(start, end, most_windows)
    ]


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if text is None:
        return None
    word_boundaries = np.flatnonzero(
        np.diff(byte_mask(text, WHITE_SPACE), prepend=True)
    )
    word_starts = np.append(word_boundaries[0::2], len(text))
    cut_points = [
        0,
        *(word_starts[span[bound]] for span in spans for bound in ("first", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(cut_points[0::2], cut_points[1::2])
    )

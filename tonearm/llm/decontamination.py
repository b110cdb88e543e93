"""Detect and remove training documents that contain benchmark items.

Every item-sized sliding window of every document is fingerprinted with a SimHash of its word
bigrams. A multi-index lookup finds all item fingerprints within a Hamming radius, and each
candidate is verified by the exact weighted Jaccard similarity between the item's shingles and
those of the passage at that position.

An item's window size is the length of the shortest passage that can match it, rounded down so that
a benchmark needs only a few distinct sizes. All of an item's windows are indexed, so an exact copy
of it, or of a large enough part of it, is always found. An edited copy is found if one of its
windows stays within the radius. The benchmark is broadcast in shards of bounded size, with one
pass over the documents per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    Columns,
    join_by_row_key,
    flat_map_texts,
    row_key,
    make_text_udf,
)
from tonearm.llm.simhash import BitCounts, HammingIndex
from tonearm.llm.words import Words, expand_runs
from tonearm.operators.skew import salted_lookup
from tonearm.workspace import materialize

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_PROBE_BATCH_SIZE = 16_384
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)
_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the shard size limit, which only a single-item shard may exceed."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    shard_bytes: int = 1024**2

    def __post_init__(self):
        if self.shingle_words < 2:
            raise ValueError("A shingle needs at least two words.")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``doc_id`` of each contaminated ``text`` and its ``matches`` sorted by ``item_id``.

    Each match has the ``similarity`` and the zero-based ``first_word`` of the best verified
    position, with ties going to the earliest. Words are case-insensitive runs of letters and
    digits. A shingle shared by ``n`` items has weight ``1 / n`` in each of them, so a common
    instruction alone doesn't cause a match.

    Null or empty texts have no matches, and long texts are never truncated. An item with null text
    or fewer words than a shingle matches nothing. Duplicate items and documents count once, ids
    may be null, and other columns are ignored.
    """
    matches = _find_matches_by_row(docs, _build_weighted_items(benchmark, how), how)
    return matches.select("key.doc_id", "matches")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, how: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, with all columns unchanged.

    If the benchmark fits in one shard, the documents are filtered without a shuffle.
    """
    items = _build_weighted_items(benchmark, how)
    if (items.agg(F.sum("bytes")).first()[0] or 0) <= how.shard_bytes:
        [shard] = _broadcast_shards(items, how)
        return docs.filter(F.size(_search_shard(shard, how)) == 0)
    return join_by_row_key(docs, _find_matches_by_row(docs, items, how), "left_anti")


def _find_matches_by_row(
    docs: DataFrame, items: DataFrame, how: MatchConfig
) -> DataFrame:
    shard_matches = []
    for shard in _broadcast_shards(items, how):
        match = F.explode(_search_shard(shard, how)).alias("match")
        shard_matches.append(
            materialize(docs.select(row_key().alias("key"), match), "matches")
        )
        shard.destroy()
    sorted_matches = F.sort_array(F.collect_set("match")).alias("matches")
    return reduce(DataFrame.union, shard_matches).groupBy("key").agg(sorted_matches)


def _build_weighted_items(benchmark: DataFrame, how: MatchConfig) -> DataFrame:
    """Deduplicate the items and add ``in_common``, a map from their shared shingles to weights."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).filter(F.col("text").isNotNull())
    items = items.distinct().withColumn("digest", F.md5("text"))
    shingles = flat_map_texts(
        items.select("digest", "text").distinct(),
        partial(_shingle_block, size=how.shingle_words),
        "shingle long",
    )
    shingles = materialize(shingles.distinct(), "item_shingles")
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    weights = F.map_from_entries(
        F.collect_list(F.struct("shingle", 1 / F.col("count")))
    )
    shared_by_digest = salted_lookup(
        shingles, shared_shingles, "shingle", spread_by="digest"
    ).groupBy("digest")
    weighted_items = items.join(
        shared_by_digest.agg(weights.alias("in_common")), "digest", "left"
    )
    return materialize(
        weighted_items.withColumn("bytes", F.octet_length("text") + 1), "items"
    )


def _broadcast_shards(items: DataFrame, how: MatchConfig) -> Iterator[Broadcast]:
    """Yield the items as size-bounded broadcast shards. Empty input yields one empty shard."""
    broadcast = items.sparkSession.sparkContext.broadcast
    shard, current_bytes = [], 0
    for item in items.toLocalIterator():
        if shard and current_bytes + item.bytes > how.shard_bytes:
            yield broadcast(shard)
            shard, current_bytes = [], 0
        shard.append((item.item_id, item.text, item.in_common or {}))
        current_bytes += item.bytes
    yield broadcast(shard)


def _search_shard(shard: Broadcast, how: MatchConfig) -> Column:
    return make_text_udf(_ShardSearcher(shard, how).search, _MATCHES_SCHEMA)(
        F.make_valid_utf8("text")
    )


def _tokenize(texts: pa.Array) -> Words:
    # Case-fold by uppercasing. The sharp s is the exception and must be expanded to "SS".
    case_folded = pc.replace_substring(pc.utf8_upper(texts), "ẞ", "SS")
    return Words(
        pc.replace_substring_regex(case_folded, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _ASCII_SEPARATORS,
    )


def _shingle_block(texts: pa.Array, size: int) -> tuple[np.ndarray, Columns]:
    words = _tokenize(texts)
    starts = words.window_starts(size)
    return words.owners[starts], {
        "shingle": words.run_hashes(starts, size).view(np.int64)
    }


def _window_size(passage_words: int) -> int:
    """Round a passage length down to one of 2, 3, 4, 6, 8, 12, 16, 24 and so on."""
    low_bits = passage_words.bit_length() - 2
    return passage_words >> low_bits << low_bits


def _distinct_rows(*columns: np.ndarray) -> Iterator[tuple]:
    sorted_columns = np.array(columns)[:, np.lexsort(columns[::-1])]
    is_first_occurrence = np.diff(
        sorted_columns, prepend=sorted_columns[:, :1] - 1
    ).any(axis=0)
    return zip(*sorted_columns[:, is_first_occurrence].tolist())


class _WindowIndex(NamedTuple):
    """Hamming index over item windows of one size, with each window's item and word offset."""

    size: int
    items: np.ndarray
    places: np.ndarray
    index: HammingIndex


class _ShardSearcher:
    """Searches texts for the items in one shard. Each task builds the index lazily."""

    def __init__(self, shard: Broadcast, how: MatchConfig):
        self._shard, self._how = shard, how

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, candidate_start in self._candidates(words):
            text_start, text_end = words.bounds[text_idx : text_idx + 2]
            start = max(candidate_start, text_start)
            end = min(candidate_start + self._item_words.counts[item_idx], text_end)
            offset, (best_similarity, best_offset) = start - text_start, best_matches[
                text_idx
            ].get(item_idx, (0, 0))
            if best_similarity == 1 and best_offset <= offset:
                continue
            similarity = self._similarity(item_idx, self._shingles(words, start, end))
            if similarity >= self._how.threshold and (similarity, -offset) > (
                best_similarity,
                -best_offset,
            ):
                best_matches[text_idx][item_idx] = (similarity, offset)
        items = self._shard.value
        matches = [
            [(items[item_idx][0], *match) for item_idx, match in text_matches.items()]
            for text_matches in best_matches
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    @cached_property
    def _item_words(self) -> Words:
        return _tokenize(
            pa.array([text for _, text, _ in self._shard.value], pa.string())
        )

    @cached_property
    def _item_windows(self) -> list[_WindowIndex]:
        words = self._item_words
        items_by_size = defaultdict(list)
        for item_idx, word_count in enumerate(words.counts.tolist()):
            if word_count >= self._how.shingle_words:
                items_by_size[_window_size(self._shortest_match(item_idx))].append(
                    item_idx
                )
        bit_counts = BitCounts(
            words.run_hashes(np.arange(len(words) - 1), 2),
            max(items_by_size, default=0),
        )
        window_indexes = []
        for size, items in items_by_size.items():
            run_ids, offsets = expand_runs(words.counts[items] - size + 1)
            window_items = np.array(items)[run_ids]
            fingerprints = bit_counts.fingerprints(size - 1)[
                words.bounds[window_items] + offsets
            ]
            index = HammingIndex(fingerprints, self._how.radius)
            window_indexes.append(_WindowIndex(size, window_items, offsets, index))
        return window_indexes

    def _shortest_match(self, item_idx: int) -> int:
        """Return the fewest words that could reach the threshold, using the top-weighted shingles."""
        item_shingles = self._shingles(
            self._item_words, *self._item_words.bounds[item_idx : item_idx + 2]
        )
        shared_weights = self._shard.value[item_idx][2]
        cumulative_weights = np.cumsum(
            sorted(
                (shared_weights.get(shingle, 1.0) for shingle in item_shingles),
                reverse=True,
            )
        )
        n_below_threshold = np.count_nonzero(
            cumulative_weights[:-1] / cumulative_weights[-1]
            < self._how.threshold - 1e-9
        )
        return int(n_below_threshold) + self._how.shingle_words

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for window pairs within the radius."""
        max_window_size = max(
            (window_index.size for window_index in self._item_windows), default=0
        )
        for batch_start in range(
            0, len(words) if max_window_size else 0, _PROBE_BATCH_SIZE
        ):
            batch_end = min(
                batch_start + _PROBE_BATCH_SIZE + max_window_size, len(words) - 1
            )
            bit_counts = BitCounts(
                words.run_hashes(np.arange(batch_start, batch_end), 2), max_window_size
            )
            for size, items, offsets, index in self._item_windows:
                probes, hits = index.search(
                    bit_counts.fingerprints(size - 1)[:_PROBE_BATCH_SIZE]
                )
                starts = batch_start + probes
                in_same_text = words.owners[starts] == words.owners[starts + size - 1]
                starts = starts[in_same_text]
                hits = hits[in_same_text]
                yield from _distinct_rows(
                    words.owners[starts], items[hits], starts - offsets[hits]
                )

    def _shingles(self, words: Words, start: int, end: int) -> set[int]:
        size = self._how.shingle_words
        return set(
            words.run_hashes(np.arange(start, end - size + 1), size)
            .view(np.int64)
            .tolist()
        )

    def _similarity(self, item_idx: int, passage_shingles: set[int]) -> float:
        """Compute the weighted Jaccard similarity. Shingles not in the item have weight 1."""
        item_shingles = self._shingles(
            self._item_words, *self._item_words.bounds[item_idx : item_idx + 2]
        )
        shared_weights = self._shard.value[item_idx][2]

        def sum_weights(shingles: set[int]) -> float:
            return sum(shared_weights.get(shingle, 1.0) for shingle in sorted(shingles))

        return sum_weights(item_shingles & passage_shingles) / (
            sum_weights(item_shingles) + len(passage_shingles - item_shingles)
        )

"""Count BPE tokens without materializing them.

The bytes of each pre-tokenized piece form a linked list, and mergeable adjacent pairs are kept in
a min-heap. The lowest-ranked pair is merged until none remain, and the token count is the number
of bytes minus the number of merges. This takes O(n log n) even for a single very long word. Short
pieces are merged in vectorized batches, each with its own heap and list. No shuffle is required.
"""

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import make_text_udf
from tonearm.llm.pieces import SHORT_PIECE_BYTES, pretokenize
from tonearm.llm.vocabulary import NO_MERGE_RANK, PairTable, read_merges
from tonearm.llm.words import expand_runs, flatten_texts, counts_to_offsets

_BLOCK_BYTES = 8 * 1024**2
_PIECE_BATCH_SIZE = 4_096
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def with_token_counts(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of ``text`` under a JSON tokenizer file.

    Special tokens are not added, but each one that appears in a text counts as one token. Null
    texts have 0 tokens, texts are never truncated, and duplicate rows are preserved. Invalid UTF-8
    bytes are counted as U+FFFD.
    """
    ranks, special_tokens = read_merges(tokenizer)
    broadcast = docs.sparkSession.sparkContext.broadcast
    counter = _TokenCounter(
        broadcast(ranks), broadcast(MergeArrays(ranks)), special_tokens
    )
    token_count = make_text_udf(counter.count_block, "long", _BLOCK_BYTES)(
        F.make_valid_utf8("text")
    )
    return docs.drop("n_tokens").withColumn("n_tokens", token_count)


def count_tokens(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Count the symbols left in a piece after all merges. Ties go to the leftmost pair."""
    size, get_rank = len(piece), ranks.get
    # The trailing None is a sentinel for a missing neighbour on either side (also index -1).
    symbols = [*map(_SINGLE_BYTES.__getitem__, piece), None]
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 2))
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_links[left]
        if symbols[left] is not first or symbols[right] is not second:
            continue
        n_merges += 1
        merged = first + second
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        symbols[left], symbols[right] = merged, None
        next_links[left], prev_links[next_pos] = next_pos, left
        if (rank := get_rank(pair := (symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos, pair))
        if (rank := get_rank(pair := (merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, left, pair))
    return size - n_merges


class MergeArrays:
    """Vectorized `count_tokens` for a batch of pieces. Each step applies one merge per piece."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        symbols = [
            symbol
            for first, second in ranks
            for symbol in (first, second, first + second)
        ]
        ids = {
            symbol: i
            for i, symbol in enumerate(dict.fromkeys([*_SINGLE_BYTES, *symbols]))
        }
        self._ranks = PairTable(
            {(ids[a], ids[b]): rank for (a, b), rank in ranks.items()}
        )
        self._merged = np.zeros(max(ranks.values(), default=0) + 1, np.int32)
        self._merged[[*ranks.values()]] = [
            ids[first + second] for first, second in ranks
        ]

    def count(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = flatten_texts(pieces)
        counts = np.diff(offsets)
        # Each piece gets a fixed-width row of slots, padded with an empty sentinel at both ends.
        width = 1 << int(counts.max(initial=0) + 1).bit_length()
        piece_indices, positions = expand_runs(counts)
        slots = piece_indices * width + positions + 1
        size = len(counts) * width
        symbols = np.full(size, NO_MERGE_RANK, np.int32)
        ranks = np.full(size, NO_MERGE_RANK)
        symbols[slots] = np.frombuffer(data, np.uint8)
        ranks[slots] = self._ranks.get(symbols[slots], symbols[slots + 1])
        prev_links = np.arange(-1, size - 1)
        next_links = np.arange(1, size + 1)

        heaps = _TournamentHeaps(ranks, width)
        while len(left := heaps.lowest_slots()):
            counts[left // width] -= 1
            merged = self._merged[heaps.ranks(left)]
            prev_pos = prev_links[left]
            right = next_links[left]
            next_pos = next_links[right]
            symbols[left], next_links[left], prev_links[next_pos] = (
                merged,
                next_pos,
                left,
            )
            heaps.update(right, NO_MERGE_RANK)
            heaps.update(prev_pos, self._ranks.get(symbols[prev_pos], merged))
            heaps.update(left, self._ranks.get(merged, symbols[next_pos]))
        return counts


class _TournamentHeaps:
    """One tournament heap per ``width`` slots: node ``n`` is the min of ``2n`` and ``2n + 1``.

    Each entry packs the rank into its high bits and the slot into its low bits, so ties go to the
    leftmost slot.
    """

    _SLOT_BITS = 32

    def __init__(self, ranks: np.ndarray, width: int):
        self._leaves = len(ranks)
        self._roots = len(ranks) // width
        self._height = width.bit_length() - 1
        levels = [ranks << self._SLOT_BITS | np.arange(len(ranks))]
        for _ in range(self._height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        self._nodes = np.concatenate(
            [np.zeros(self._roots, np.int64), *reversed(levels)]
        )

    def lowest_slots(self) -> np.ndarray:
        """Return the lowest-ranked slot of each heap that still has a mergeable pair."""
        root_entries = self._nodes[self._roots : 2 * self._roots]
        return (
            root_entries[root_entries >> self._SLOT_BITS != NO_MERGE_RANK]
            & (1 << self._SLOT_BITS) - 1
        )

    def ranks(self, slots: np.ndarray) -> np.ndarray:
        return self._nodes[self._leaves + slots] >> self._SLOT_BITS

    def update(self, slots: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set the ranks of ``slots``, which must contain at most one slot per heap."""
        node_indices = self._leaves + slots
        self._nodes[node_indices] = entries = ranks << self._SLOT_BITS | slots
        for _ in range(self._height):
            entries = np.minimum(entries, self._nodes[node_indices ^ 1])
            node_indices >>= 1
            self._nodes[node_indices] = entries


class _TokenCounter:
    """Counts the tokens of each text in a block."""

    def __init__(
        self, ranks: Broadcast, merge_arrays: Broadcast, special_tokens: list[str]
    ):
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._ranks, self._arrays = ranks, merge_arrays

    def count_block(self, texts: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count_plain(texts))
        segments = pc.split_pattern_regex(texts.fill_null(""), self._special)
        # Every segment of a text except the last is followed by a special token.
        token_offsets = counts_to_offsets(self._count_plain(segments.values) + 1)
        return pa.array(np.diff(token_offsets[segments.offsets.to_numpy()]) - 1)

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        unique_pieces, piece_indices, text_offsets = pretokenize(texts)
        sizes = pc.binary_length(unique_pieces).to_numpy()
        counts = np.zeros(len(unique_pieces), np.int64)
        short_indices, long_indices = np.split(
            np.argsort(sizes), [np.count_nonzero(sizes <= SHORT_PIECE_BYTES)]
        )
        for start in range(0, len(short_indices), _PIECE_BATCH_SIZE):
            batch_indices = short_indices[start : start + _PIECE_BATCH_SIZE]
            counts[batch_indices] = self._arrays.value.count(
                unique_pieces.take(batch_indices)
            )
        for index in long_indices:
            counts[index] = count_tokens(
                unique_pieces[index].as_py(), self._ranks.value
            )
        return np.diff(counts_to_offsets(counts[piece_indices])[text_offsets])

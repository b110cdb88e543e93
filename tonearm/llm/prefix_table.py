"""Byte-pair encoding of a single piece by dynamic programming over its prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible:
encoding the pair's bytes alone yields the same two tokens. It follows that a prefix of an encoding
is also an encoding, and that exactly one of the tokens ending a prefix is compatible with the last
token before it. The table of these last tokens is append-only as bytes are added, and the encoding
is recovered by backtracking through it.
See Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

from itertools import pairwise
from math import inf

import ahocorasick

# Entry ``i`` is the id of the last token of the first ``i`` bytes.
PrefixTable = list[int]
MergeHistory = list[tuple[bytes, bytes, float]]

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 300_000


def merge_history(token: bytes, ranks: dict[bytes, int]) -> MergeHistory:
    """Return the first part, last part and next merge rank at each step of merging a token."""
    parts = [bytes([byte]) for byte in token]
    steps = []
    while True:
        pair_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
        min_rank = min(pair_ranks, default=inf)
        steps.append((parts[0], parts[-1], min_rank))
        if min_rank == inf:
            return steps
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


class PrefixEncoder:
    """BPE encoder equivalent to repeatedly merging the adjacent pair with the lowest rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest, self._id_count = max(map(len, ranks)), max(self._tokens) + 1
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()
        self._histories: dict[int, MergeHistory] = {}
        self._fits: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        return self.ids(piece, self.table(piece))

    def table(self, piece: bytes) -> PrefixTable:
        return self.extend([_NO_TOKEN], piece)

    def extend(
        self, table: PrefixTable, piece: bytes, stop: int | None = None
    ) -> PrefixTable:
        """Extend a prefix's table in place to cover the whole piece or its first ``stop`` bytes."""
        cache = self._fits
        id_count = self._id_count
        start = max(len(table) - self._longest, 0)
        next_pos = len(table) - 1 - start
        for end_pos, (token_id, size) in self._finder.iter(
            piece[start:stop].decode("latin-1")
        ):
            if end_pos == next_pos:
                pair_key = table[-size] * id_count + token_id
                if (compatible := cache.get(pair_key)) or (
                    compatible is None and self._learn(pair_key)
                ):
                    table.append(token_id)
                    next_pos += 1
        return table

    def edit(
        self, table: PrefixTable, edited: bytes, start: int, end: int
    ) -> PrefixTable:
        """Return the table for the ``edited`` piece, whose new bytes span ``start`` to ``end``.

        An entry depends only on the preceding bytes and entries within the maximum token length.
        Once that many consecutive entries after the edit match the old table, the rest are reused.
        """
        shift = len(edited) + 1 - len(table)
        patched = table[: start + 1]
        n_matching = 0
        self.extend(patched, edited, end)
        while len(patched) <= len(edited) and n_matching < self._longest:
            self.extend(patched, edited, len(patched))
            n_matching = (
                n_matching + 1 if patched[-1] == table[len(patched) - 1 - shift] else 0
            )
        return patched + table[len(patched) - shift :]

    def ids(self, piece: bytes, table: PrefixTable) -> list[int]:
        """Backtrack through the table for token ids. A piece that is itself a token is not split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(table[end])
            end -= len(self._tokens[table[end]])
        return ids[::-1]

    def _learn(self, pair_key: int) -> bool:
        if len(self._fits) > _PAIR_CACHE_SIZE:
            self._fits.clear()
        self._fits[pair_key] = self._stay_apart(*divmod(pair_key, self._id_count))
        return self._fits[pair_key]

    def _history(self, token_id: int) -> MergeHistory:
        if token_id not in self._histories:
            self._histories[token_id] = merge_history(
                self._tokens[token_id], self._ranks
            )
        return self._histories[token_id]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both merge histories in rank order to check that no merge crosses the boundary."""
        right_history = self._history(right_id)
        is_reachable = right_history[-1][0] == self._tokens[right_id]
        if left_id == _NO_TOKEN or not is_reachable:
            return is_reachable
        left_history = self._history(left_id)
        left_step = 0
        right_step = 0
        while True:
            _, left_part, left_rank = left_history[left_step]
            right_part, _, right_rank = right_history[right_step]
            cross_rank = self._ranks.get(left_part + right_part, inf)
            if cross_rank < left_rank and cross_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < inf:
                left_step += 1
            else:
                return True

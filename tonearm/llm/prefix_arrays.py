"""Vectorized version of the `prefix_table` dynamic program, for encoding many pieces at once.

Step ``i`` finds the last token of the first ``i`` bytes of every piece, so the Python loop runs
once per prefix length instead of once per byte.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tonearm.llm.prefix_table import merge_history
from tonearm.llm.vocabulary import NO_MERGE_RANK, PairTable
from tonearm.llm.words import expand_runs, flatten_texts, counts_to_offsets


class PrefixArrays:
    """A vocabulary stored as arrays indexed by token id. Built once, then broadcast."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        # Unassigned ids are never looked up, so any token works as a placeholder.
        tokens = [tokens_by_id.get(rank, b" ") for rank in range(max(tokens_by_id) + 1)]
        self._sizes = np.array([*map(len, tokens)])

        # Build a trie of the reversed tokens. Its first 256 nodes are the single bytes.
        suffixes = {token[i:] for token in ranks for i in range(len(token))}
        nodes = {
            suffix: n for n, suffix in enumerate(sorted(sorted(suffixes), key=len))
        }
        self._longer = PairTable(
            {(nodes[s[1:]], s[0]): n for s, n in nodes.items() if s[1:]}
        )
        longest_match = {b"": NO_MERGE_RANK}
        for suffix in nodes:
            longest_match[suffix] = ranks.get(suffix, longest_match[suffix[1:]])
        self._longest = np.array([longest_match[suffix] for suffix in nodes])
        self._shorter = np.array([longest_match[token[1:]] for token in tokens])

        self._merged = PairTable(
            {
                (ranks[token[:i]], ranks[token[i:]]): rank
                for token, rank in ranks.items()
                for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks
            }
        )
        histories = [merge_history(token, ranks) for token in tokens]
        steps = [
            (ranks[a], ranks[b], min(rank, NO_MERGE_RANK))
            for history in histories
            for a, b, rank in history
        ]
        self._first_parts, self._last_parts, self._next_ranks = np.array(
            steps, np.int32
        ).T.copy()
        self._first_steps = counts_to_offsets([*map(len, histories)])
        self._reachable = np.array(
            [history[-1][0] == token for history, token in zip(histories, tokens)]
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids.

        Pieces must be non-empty. A piece that is itself a token is not split.
        """
        data, offsets = flatten_texts(pieces)
        longest = self._longest_tokens(np.frombuffer(data, np.uint8), np.diff(offsets))
        table = self._last_tokens(longest, offsets)

        starts, pos = offsets[:-1], offsets[1:] - 1
        single_token_ends = pos[self._sizes[longest[pos]] == np.diff(offsets)]
        table[single_token_ends] = longest[single_token_ends]
        is_token_end = np.zeros(len(table), bool)
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._sizes[table[pos]]
            starts, pos = starts[pos >= starts], pos[pos >= starts]
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_token_end)[offsets], table[is_token_end]
        )

    def _longest_tokens(
        self, byte_values: np.ndarray, piece_sizes: np.ndarray
    ) -> np.ndarray:
        """Return, for each byte, the longest token within its piece that ends at that byte."""
        (_, pos_in_piece), nodes = expand_runs(piece_sizes), byte_values.astype(
            np.int64
        )
        pos, depth = np.flatnonzero(pos_in_piece), 1
        while len(pos):
            children = self._longer.get(nodes[pos], byte_values[pos - depth])
            matches = np.flatnonzero(children != NO_MERGE_RANK)
            pos, depth = pos[matches], depth + 1
            nodes[pos] = children[matches]
            pos = pos[pos_in_piece[pos] >= depth]
        return self._longest[nodes]

    def _last_tokens(self, longest: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the unique token ending there that can follow its predecessor."""
        table = np.zeros(len(longest), np.int32)
        piece_sizes = np.diff(offsets)
        for length in range(1, piece_sizes.max(initial=0) + 1):
            pos = offsets[:-1][piece_sizes >= length] + length - 1
            tokens = longest[pos]
            while len(pos):
                table[pos], token_sizes, is_valid = (
                    tokens,
                    self._sizes[tokens],
                    self._reachable[tokens],
                )
                to_check = np.flatnonzero(is_valid & (token_sizes < length))
                is_valid[to_check] = self._stay_apart(
                    table[(pos - token_sizes)[to_check]], tokens[to_check]
                )
                pos = pos[~is_valid]
                tokens = self._shorter[tokens[~is_valid]]
        return table

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each distinct pair's merge histories to check that no merge crosses the boundary."""
        inverse, pairs = pd.factorize(right_ids * len(self._sizes) + left_ids)
        right, left = (
            self._first_steps[ids] for ids in np.divmod(pairs, len(self._sizes))
        )
        is_compatible = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            cross_ranks = self._merged.get(
                self._last_parts[left], self._first_parts[right]
            )
            left_ranks = self._next_ranks[left]
            right_ranks = self._next_ranks[right]
            is_compatible[pending] = is_unmerged = (cross_ranks >= left_ranks) | (
                cross_ranks > right_ranks
            )
            is_active = is_unmerged & (
                np.minimum(left_ranks, right_ranks) < NO_MERGE_RANK
            )
            advance_right = right_ranks < left_ranks
            left = (left + ~advance_right)[is_active]
            right = (right + advance_right)[is_active]
            pending = pending[is_active]
        return is_compatible[inverse]

"""Sliding-window SimHash fingerprints and an index for searching them by Hamming distance."""

from itertools import combinations

import numpy as np

from tonearm.llm.words import expand_runs, counts_to_offsets

_NUM_BLOCKS = 4
_BLOCK_BITS = 64 // _NUM_BLOCKS


class BitCounts:
    """Per-bit prefix sums over a sequence of 64-bit feature hashes.

    Subtracting two prefix sums gives the bit counts for a window of any length. Several counters
    are packed into each 64-bit integer; overflows cancel as long as ``max_width`` fits in a counter.
    """

    def __init__(self, features: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(features.view(np.uint8)).astype(self._counter, copy=False)
        packed = bits.reshape(-1, 64).view(np.uint64)
        self._sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the SimHash (strict bitwise majority) of every window of ``width`` features."""
        bit_counts = (self._sums[width:] - self._sums[:-width]).view(self._counter)
        return np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Two such fingerprints differ by at most ``radius // 4`` bits in at least one of their four
    blocks. Each fingerprint is indexed under every block value within that distance of its own, so
    a query reads one posting list per block. See Norouzi, Punjani and Fleet, "Fast search in
    Hamming space with multi-index hashing" (2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        # Index each distinct fingerprint once and map it to its run of original positions.
        self._places = np.argsort(fingerprints)
        self._radius = radius
        self._distinct, self._run_starts, self._copies = np.unique(
            fingerprints[self._places], return_index=True, return_counts=True
        )
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n_flips in range(radius // _NUM_BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), n_flips)
        ]
        self._tables = []
        for block in _split_into_blocks(self._distinct):
            keys = (block[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            sizes = np.bincount(keys, minlength=2**_BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, counts_to_offsets(sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of each distinct pair within radius."""
        pair_keys = []
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block[query_idx].astype(np.intp)
            list_idx, positions = expand_runs(offsets[keys + 1] - offsets[keys])
            query_idx = query_idx[list_idx]
            hit_idx = postings[offsets[keys][list_idx] + positions]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._distinct[hit_idx])
                <= self._radius
            )
            pair_keys.append(
                query_idx[is_match] * len(self._distinct) + hit_idx[is_match]
            )
        query_idx, hit_idx = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(self._distinct)
        )
        pair_idx, run_offsets = expand_runs(self._copies[hit_idx])
        stored_idx = self._places[self._run_starts[hit_idx[pair_idx]] + run_offsets]
        return np.divmod(
            np.sort(query_idx[pair_idx] * len(self._places) + stored_idx),
            len(self._places),
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

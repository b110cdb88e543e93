"""Word shingle sets as sorted 64-bit hashes, with a fast upper bound on Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonearm.llm.words import Words, expand_runs, counts_to_offsets

# Signature bits per differing shingle allowed in a match; enough that few collide and cancel out.
_BITS_PER_DIFFERENCE = 32


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, ignoring ASCII case.

    A text with at least one word but fewer than ``size`` yields a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, size)
    counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_idx, positions = expand_runs(counts)
    hashes = words.run_hashes(
        words.bounds[text_idx] + positions, shingle_sizes[text_idx]
    )
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
    return np.split(
        hashes[is_first], counts_to_offsets(is_first)[counts_to_offsets(counts)[1:-1]]
    )


def signature(shingles: np.ndarray, threshold: Fraction) -> bytes:
    """Return a bitmap of power-of-two width holding the parity of each hash bucket's shingle count.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric
    difference. See Sandes, Teodoro and Melo, "Bitmap filter" (Information Systems, 2020).
    """
    max_differences = min(len(shingles) * (1 - threshold) // threshold, len(shingles))
    n_bits = max(1 << (max_differences * _BITS_PER_DIFFERENCE).bit_length(), 64)
    bucket_counts = np.bincount(
        (shingles & (n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(bucket_counts & 1).tobytes()


def similarity_bounds(
    sizes: np.ndarray, signatures: list[bytes], threshold: Fraction
) -> np.ndarray:
    """Return pairwise upper bounds on Jaccard similarity, with 0 for those below the threshold.

    The sets must be sorted by ascending size. In each pair, the longer signature is XOR-folded to
    the length of the shorter one.
    """
    bounds = np.zeros((len(sizes), len(sizes)), np.float32)
    folded = np.empty((0, 0))
    range_ends = np.searchsorted(
        sizes * threshold.numerator, sizes * threshold.denominator, "right"
    )
    widths = np.array([len(sig) // 8 for sig in signatures])
    for row in np.flatnonzero(range_ends > np.arange(1, len(sizes) + 1)):
        if folded.shape[1] != widths[row]:
            base, last = row, np.searchsorted(widths, widths[row], "right") - 1
            bitmaps = (
                np.frombuffer(sig, np.uint64)
                for sig in signatures[base : range_ends[last]]
            )
            folded = np.array(
                [np.bitwise_xor.reduce(b.reshape(-1, widths[row])) for b in bitmaps]
            )
        candidates = slice(row + 1, range_ends[row])
        diff_bits = folded[row + 1 - base : range_ends[row] - base] ^ folded[row - base]
        distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        total = sizes[row] + sizes[candidates]
        max_overlap = np.minimum((total - distances) // 2, sizes[row])
        can_match = (
            max_overlap * threshold.denominator
            >= (total - max_overlap) * threshold.numerator
        )
        bounds[row, candidates] = can_match * max_overlap / (total - max_overlap)
    return bounds + bounds.T


def maximum_spanning_forest(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a maximum spanning forest (Prim's algorithm). Weight 0 means no edge."""
    unvisited = weights.any(axis=1)
    best_weight = np.zeros(len(weights))
    parent = np.zeros(len(weights), int)
    while unvisited.any():
        node = np.where(unvisited, best_weight, -1).argmax()
        unvisited[node] = False
        if best_weight[node]:
            yield parent[node], node
        improved = weights[node] > best_weight
        best_weight[improved], parent[improved] = weights[node, improved], node

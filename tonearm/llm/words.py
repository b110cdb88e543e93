"""Vectorised word tokenisation and 64-bit n-gram hashing for batches of texts, using NumPy."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all inputs."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


class Words:
    """Texts split into words on ``separators``, indexed across the batch. Nulls have no words.

    ``data`` holds the texts at their ``offsets``, each followed by a line feed. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` has the words in ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        texts = texts.cast(pa.binary()).fill_null(b"")
        self.data, self.offsets = flatten_texts(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        edges = np.flatnonzero(np.diff(byte_mask(self.data, separators), prepend=True))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(size, len(self) + size) <= self.bounds[1:][self.owners]
        )

    def run_hashes(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the ``size`` words from each start index."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[starts + size] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range of ``data``, reading it in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix_hash(chunks ^ (bytes_left.astype(np.uint64) * _GOLDEN))

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        spans, chunk_indices = expand_runs((lengths[long_spans] - 1) // 8)
        spans = long_spans[spans]
        offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            spans,
            hash_chunks(starts[spans] + offsets, lengths[spans] - offsets),
        )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self), base, np.uint64))

        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers(_GOLDEN), out=prefix_sums[1:])
        return prefix_sums, powers(pow(_GOLDEN, -1, 2**64))

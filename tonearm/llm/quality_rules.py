"""Filter out texts whose compression ratio is too low or too high for prose.

Repetitive text compresses extremely well with zstandard, while encoded or random data barely
compresses. The ratio of prose varies with length, so the thresholds do too. Fixed-size chunks are
also checked, because a text that is half repetitive and half random has a normal overall ratio.

Random letters use few distinct byte values, so they compress as well as short prose and no ratio
band can separate the two. Letter frequencies in prose are skewed, however, so texts with a
near-uniform letter distribution are also flagged as incompressible.

Each text is evaluated independently in the task that reads it, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import to_struct_array, make_text_udf, with_struct_fields
from tonearm.llm.text_statistics import compute_base_counts, byte_histograms
from tonearm.llm.words import Words, expand_runs

_COMPRESSION_LEVEL = 3
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, "
    "n_chunks long, n_odd_chunks long"
)

# (text size in bytes, minimum compression ratio, maximum compression ratio) accepted as prose.
PROSE_BANDS = (
    (64, 0.45, 1.20),
    (128, 0.35, 1.10),
    (256, 0.30, 0.98),
    (512, 0.26, 0.88),
    (1_024, 0.23, 0.77),
    (4_096, 0.19, 0.70),
    (16_384, 0.16, 0.65),
    (131_072, 0.12, 0.60),
)

# (letter count, minimum normalised index of coincidence). Prose scores about 1.7. With few letters,
# both prose and noise have high variance, so the thresholds err on the side of keeping the text.
_MIN_COINCIDENCE_INDEX = ((64, 1.05), (100, 1.18), (160, 1.25), (1_024, 1.06))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``bands`` are interpolated by log length and do not apply to texts shorter than the first band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.3

    def outside_band(
        self, sizes: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ratios that fall below and above the band for their size."""
        band_sizes, lower, upper = np.array(self.bands).T
        interpolate = partial(
            np.interp, np.log(np.maximum(sizes, 1)), np.log(band_sizes)
        )
        eligible = sizes >= band_sizes[0]
        return eligible & (ratios < interpolate(lower)), eligible & (
            ratios > interpolate(upper)
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, a ``kept`` flag and the first rejection ``reason``, if any.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in repeated 5-grams. ``base_failed`` is set
    when there are too few words or too many repeated words; otherwise the compression ratio and
    letter distribution checks determine the result.

    A null or empty text has zero counts and a null ratio, and is rejected for too few words. Texts
    are never truncated. A value equal to a threshold passes. Duplicate rows are preserved, and
    existing columns with the same names as the output columns are replaced.
    """
    return with_struct_fields(docs, _quality_result(rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all columns unchanged."""
    return docs.filter(_quality_result(rules)["kept"])


def fit_bands(
    reference_df: DataFrame,
    tail_quantile: float = 0.001,
    slack: float = 0.15,
    steps: int = 1,
) -> tuple[tuple[int, float, float], ...]:
    """Fit ratio bands for another language or domain using every text of a known-good corpus.

    There are ``steps`` bands per doubling of text length. Each covers the ratios between the lower
    and upper ``tail_quantile``, widened by the fraction ``slack``. Menus and symbol-heavy texts
    compress only slightly better than prose, so rejecting them takes several steps and a small
    slack. Falls back to `PROSE_BANDS` if no text in the corpus is long enough.
    """
    n_bytes = F.octet_length("text")
    ratios_df = apply_quality_rules(
        reference_df.select("text").filter(n_bytes >= PROSE_BANDS[0][0])
    )
    size_bucket = F.pow(2, F.round(F.log2(n_bytes) * steps) / steps).cast("long")
    bounds_df = ratios_df.groupBy(size_bucket).agg(
        F.percentile_approx("compression_ratio", [tail_quantile, 1 - tail_quantile])
    )
    bands = [
        (n, low * (1 - slack), high * (1 + slack))
        for n, (low, high) in bounds_df.collect()
    ]
    return tuple(sorted(bands)) or PROSE_BANDS


def _quality_result(rules: QualityRules) -> Column:
    return make_text_udf(partial(_evaluate_block, rules=rules), _RESULT_SCHEMA)("text")


def _evaluate_block(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words = Words(texts)
    histograms = byte_histograms(words)
    counts = compute_base_counts(words, histograms)
    too_short = counts["n_words"] < rules.min_words
    too_many_repeats = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )

    sizes = np.diff(words.offsets) - 1
    text_ranges = ((start, end - 1) for start, end in pairwise(words.offsets.tolist()))
    ratios = _compressed_sizes(words.data, text_ranges) / np.maximum(sizes, 1)
    repetitive, incompressible = rules.outside_band(sizes, ratios)
    n_chunks, n_anomalous_chunks = _count_anomalous_chunks(words, sizes, rules)

    failure_masks = {
        "too few words": too_short,
        "repeated phrases": too_many_repeats,
        "repetitive": repetitive,
        "incompressible": incompressible | _has_random_letters(histograms),
        "odd chunks": n_anomalous_chunks > rules.max_odd_chunk_share * n_chunks,
    }
    reasons = np.select(list(failure_masks.values()), list(failure_masks), "")
    result_fields = {
        "base_failed": too_short | too_many_repeats,
        "kept": reasons == "",
        "reason": pa.array(reasons, pa.string(), mask=reasons == ""),
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_anomalous_chunks,
    }
    return to_struct_array(counts | result_fields)


def _count_anomalous_chunks(
    words: Words, sizes: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and anomalous (out-of-band or random-letter) chunk counts.

    The last chunk overlaps the previous one as needed to be full size. A text that fits in a
    single chunk is not chunked and has a count of 0.
    """
    width = rules.chunk_bytes
    n_chunks = np.where(sizes > width, -(-sizes // width), 0)
    text_idx, chunk_idx = expand_runs(n_chunks)
    starts = words.offsets[text_idx] + np.minimum(
        chunk_idx * width, sizes[text_idx] - width
    )
    ratios = (
        _compressed_sizes(words.data, ((pos, pos + width) for pos in starts.tolist()))
        / width
    )
    below, above = rules.outside_band(np.full(len(starts), width), ratios)
    data = np.frombuffer(words.data, np.uint8)
    histograms = [
        np.bincount(data[pos : pos + width], minlength=256) for pos in starts.tolist()
    ]
    is_anomalous = (
        below | above | _has_random_letters(np.reshape(histograms, (-1, 256)))
    )
    return n_chunks, np.bincount(text_idx[is_anomalous], minlength=len(sizes))


def _has_random_letters(histograms: np.ndarray) -> np.ndarray:
    """Flag texts that are mostly ASCII letters with a near-uniform distribution, ignoring case."""
    counts = sum(histograms[:, offset : offset + 26] for offset in b"Aa").astype(float)
    total, (knots, minimums) = counts.sum(axis=1), np.array(_MIN_COINCIDENCE_INDEX).T
    eligible = (total >= knots[0]) & (2 * total > histograms[:, ord("!") :].sum(axis=1))
    coincidence = (
        26 * (counts * (counts - 1)).sum(axis=1) / np.maximum(total * (total - 1), 1)
    )
    return eligible & (
        coincidence < np.interp(np.log(np.maximum(total, 1)), np.log(knots), minimums)
    )


def _compressed_sizes(data: bytes, ranges) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
    view = memoryview(data)
    return np.array([len(compress(view[start:end])) for start, end in ranges], np.int64)

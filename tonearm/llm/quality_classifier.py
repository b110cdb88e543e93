"""Train a quality classifier on statistics computed from labelled texts.

Random Fourier features (Rahimi and Recht, NIPS 2007) reduce Gaussian kernel ridge regression to a
fixed-size linear problem. Each partition computes partial sums of the normal equations and Spark
aggregates them, so only one matrix is collected regardless of the row count. Isotonic regression
then calibrates the scores into probabilities. It is fitted to leave-one-out scores, which ridge
regression gives in closed form, so both steps can use every labelled row without optimistic bias.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import make_text_udf
from tonearm.llm.text_statistics import (
    SYMBOLS,
    compute_base_counts,
    byte_histograms,
    duplicate_mask,
)
from tonearm.llm.words import Words
from tonearm.workspace import materialize

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    SYMBOLS,
    b".,",
    b"!?",
    b"\n",
    bytes(range(128, 256)),
)
_SHORT_WORD_BYTES = 3
# For calibration, scores are binned with this step size and outliers are clipped to this range.
_SCORE_STEP = 0.002
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        """Sample a feature map. ``length_scales`` is the kernel's standard deviation per input."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosines = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``: length, character class and repetition metrics per text.

    The metrics depend only on ``text`` and cover all of it. Null and empty texts yield all zeros.
    """
    statistics_col = make_text_udf(_compute_block_statistics, "array<float>")("text")
    return docs.drop("statistics").withColumn("statistics", statistics_col)


def fit(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model to ``statistics`` and ``label`` (0 or 1). Return None if no row is labelled.

    With a ``bandwidth`` of 1, the kernel width is the typical distance of a standardised row from
    the mean. Rows with a null or any other label are ignored, and duplicate rows count once per
    occurrence. If all labels are the same, every score equals that label.
    """
    train_df = examples.filter(
        F.col("label").isin(0, 1) & F.col("statistics").isNotNull()
    )
    train_df = materialize(
        train_df.select("statistics", F.col("label").cast("double")), "labelled"
    )
    if train_df.isEmpty():
        return None
    stddev = (
        train_df.agg(Summarizer.std(array_to_vector(F.col("statistics"))))
        .first()[0]
        .toArray()
    )
    length_scales = (
        np.where(stddev > 1e-6, stddev, 1.0) * bandwidth * np.sqrt(len(stddev))
    )
    features = FourierMap.draw(length_scales, n_features, seed)

    partials_df = train_df.mapInArrow(
        partial(_partial_normal_equations, features=features),
        "equation long, terms array<double>",
    )
    sums_df = partials_df.groupBy("equation").agg(
        Summarizer.sum(array_to_vector(F.col("terms")))
    )
    equations = np.array([terms.toArray() for _, terms in sorted(sums_df.collect())])
    inverse = _invert_matrix(equations[:, :-1] + ridge * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    score_fn = partial(
        _leave_one_out_scores, features=features, weights=weights, inverse=inverse
    )
    by_bin = train_df.mapInArrow(score_fn, "step long, label double").groupBy("step")
    bins, counts, positives = np.array(
        sorted(by_bin.agg(F.count("*"), F.sum("label")).collect())
    ).T
    return QualityModel(
        features, weights, *fit_isotonic_curve(bins * _SCORE_STEP, counts, positives)
    )


def with_score(df: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, on the output of `with_statistics`.

    Identical texts get identical scores. If ``model`` is None, every score is 0.5.
    """

    def predict_proba(statistics: pa.Array) -> pa.Array:
        raw_scores = np.round(model.features(statistics) @ model.weights, 9)
        return pa.array(np.interp(raw_scores, model.knots, model.probabilities))

    score_col = (
        F.arrow_udf(predict_proba, "double")("statistics") if model else F.lit(0.5)
    )
    return df.drop("score").withColumn("score", score_col)


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on sorted scores; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, scores * counts, positives]):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sizes, score_sums, positive_sums = np.array(pools).T
    return score_sums / pool_sizes, positive_sums / pool_sizes


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    This avoids OpenBLAS's threaded solver, which can hang in a process that has forked.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for pivot in range(size):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= augmented[:, [pivot]] * pivot_row
        augmented[pivot] = pivot_row
    return augmented[:, size:]


def _compute_block_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    histograms = byte_histograms(words)
    counts = compute_base_counts(words, histograms)
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    n_words = np.maximum(words.counts, 1)
    word_lens = words.ends - words.starts
    ratios = [
        *(byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES),
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / (histograms[:, ord("\n")] + 1),
        words.per_text(duplicate_mask(words.hashes, words.owners)) / n_words,
        words.per_text(word_lens <= _SHORT_WORD_BYTES) / n_words,
    ]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)
    sizes = [
        words.counts,
        counts["word_chars"] / n_words,
        words.per_text(word_lens**2) / n_words,
    ]
    # Square root and log transforms keep outliers from dominating the feature scale.
    matrix = np.column_stack([*np.sqrt(ratios), *np.log1p(sizes), entropy]).astype(
        np.float32
    )
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float32())
    )


def _partial_normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierMap
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums for each normal equation, with the right-hand side last."""
    equations = 0
    for batch in batches:
        design = features(batch["statistics"])
        equations = equations + design.T @ np.column_stack(
            [design, batch["label"].to_numpy()]
        )
    if np.ndim(equations):
        yield pa.record_batch(
            {"equation": np.arange(len(equations)), "terms": list(equations)}
        )


def _leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each row's binned leave-one-out score along with its label."""
    for batch in batches:
        design = features(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = ((design @ inverse) * design).sum(axis=1)
        scores = np.clip(
            (design @ weights - leverage * labels) / (1 - leverage), *_SCORE_RANGE
        )
        bins = np.rint(scores / _SCORE_STEP).astype(np.int64)
        yield pa.record_batch({"step": bins, "label": labels})

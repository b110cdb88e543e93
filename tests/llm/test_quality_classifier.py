"""Tests for kernel approximation, distributed training, calibration and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tonearm.llm import queries
from tonearm.llm.quality_classifier import (
    FourierMap,
    fit,
    fit_isotonic_curve,
    with_score,
    with_statistics,
)
from tonearm.llm.tables import read_table

EXAMPLES_SCHEMA = "n int, statistics array<float>, label int"


def create_ring_dataset(spark, n_points):
    """Create points labelled by distance from the origin, which are not linearly separable."""
    points = np.random.default_rng(n_points).normal(size=(n_points, 2))
    records = [
        (n, list(point), int(point @ point < 1.4)) for n, point in enumerate(points)
    ]
    return create_df(spark, EXAMPLES_SCHEMA, records).repartition(5)


def test_features_approximate_the_gaussian_kernel(spark):
    statistics = create_ring_dataset(spark, 20).toArrow()["statistics"].combine_chunks()
    points = np.array(statistics.to_pylist())
    features = FourierMap.draw(np.array([2.0, 2.0]), 20_000, seed=0)(statistics)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_fit_gives_ridge_solution_and_calibrated_scores(spark):
    train_df = create_ring_dataset(spark, 1_500)
    model = fit(train_df, n_features=48, ridge=0.1)
    table = train_df.toArrow()
    features = model.features(table["statistics"].combine_chunks())
    gradient = (
        features.T @ (features @ model.weights - table["label"].to_numpy())
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6

    labels, scores = np.array(
        rows(with_score(create_ring_dataset(spark, 800), model), "label", "score")
    ).T
    assert np.mean((scores >= 0.5) == labels) > 0.95
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert 0 <= scores.min() and scores.max() <= 1


def test_isotonic_curve_pools_violators_and_ties():
    scores, counts, positives = np.array(
        [[0, 1, 2, 3, 4], [2, 1, 3, 2, 2], [0, 1, 1, 2, 2]], float
    )
    knots, positive_rates = fit_isotonic_curve(scores, counts, positives)
    assert (list(knots), list(positive_rates)) == ([0, 1.75, 3.5], [0, 0.5, 1])


@pytest.mark.parametrize("label, score", [(None, 0.5), (7, 0.5), (0, 0.0), (1, 1.0)])
def test_handles_edge_case_texts_with_no_valid_labels_or_single_class(
    spark, label, score
):
    texts = [*EDGE_CASE_TEXTS, *[generate_words(random.Random(1), 20)] * 2]
    docs = with_statistics(
        with_conflicting_columns(documents(spark, texts), "statistics", "score")
    )
    model = fit(docs.withColumn("label", F.lit(label).cast("int")), n_features=16)
    assert rows(with_score(docs, model), "score", "key") == [(score, "key")] * len(
        texts
    )
    assert with_score(docs.limit(0), model).collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    scored = rows(queries.quality_scores(spark, sample_dir))
    true_labels = dict(rows(labels_df, "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in true_labels
    ]
    assert np.mean(correct) > 0.95

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    rescored = rows(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-6
    )

"""Tests for similar pairs and connected components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql, create_df, rows, settings
from tonearm.llm import duckdb_sql, jaccard_join, queries
from tonearm.llm.jaccard_join import (
    JaccardConfig,
    components,
    deduplicate_by_component,
    links,
)
from tonearm.llm.shingle_sets import shingle_sets, signature, similarity_bounds


def build_corpus():
    """Build clusters around the threshold, a long chain, exact duplicates and a shared passage."""
    rng = random.Random(1)
    passage = generate_words(rng, 30)
    chain = generate_words(rng, 400)
    bases = [generate_words(rng, length) for length in (40, 90, 150, 700)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(len(base) // 25 + 2))
        for base in bases * 30
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 4)]
    texts += [passage + generate_words(rng, rng.randrange(12)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É b",
        "é b",
        "É\nB",
    ]


def reference_shingle_sets(texts, size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]


def reference_similar_pairs(sets, how):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if (
            left & right
            and Fraction(len(left & right), len(left | right)) >= how.fraction
        ):
            yield a, b, len(left & right) / len(left | right)


def reference_components(texts, how):
    sets = reference_shingle_sets(texts, how.shingle_words)
    labels = list(range(len(sets)))
    for a, b, _ in reference_similar_pairs(sets, how):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


@pytest.mark.parametrize(
    "how, session",
    [
        (JaccardConfig(), {}),
        (JaccardConfig(3, 0.9, fragments=3, chunk_sets=4), LARGE_DATA_CONF),
    ],
)
def test_components_match_brute_force(spark, how, session):
    with settings(spark, session):
        actual = rows(components(documents(spark, build_corpus()), how))
    assert actual == reference_components(build_corpus(), how)


def test_recovers_edges_missed_by_spanning_forests(spark):
    config = JaccardConfig(chunk_sets=8)
    original_chunk_tiles = jaccard_join._chunk_tiles

    def drop_odd_nodes(*args):
        return original_chunk_tiles(*args).filter("node % 2 = 0")

    with mock.patch.object(jaccard_join, "_chunk_tiles", drop_odd_nodes):
        actual = rows(components(documents(spark, build_corpus()), config))
    assert actual == reference_components(build_corpus(), config)


def test_pairs_between_equivalence_classes_match_brute_force(spark):
    config = JaccardConfig(2, 0.7, chunk_sets=8)
    sets = reference_shingle_sets(build_corpus(), 2)
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, members_df = links(documents(spark, build_corpus()), config)
    assert rows(members_df) == list(enumerate(class_ids))
    assert rows(pairs_df) == [
        pair
        for pair in reference_similar_pairs(sets, config)
        if {*pair[:2]} <= {*class_ids}
    ]


def test_signature_filter_has_no_false_negatives():
    config = JaccardConfig(3, 0.8)
    sets = sorted(filter(len, shingle_sets(pa.array(build_corpus()), 3)), key=len)
    signatures = [signature(shingles, config.fraction) for shingles in sets]
    bounds = similarity_bounds(np.array([*map(len, sets)]), signatures, config.fraction)
    true_pairs = list(
        reference_similar_pairs([set(shingles.tolist()) for shingles in sets], config)
    )
    assert all(bounds[a, b] >= similarity - 1e-6 for a, b, similarity in true_pairs)
    assert np.count_nonzero(bounds) / 2 < 1.2 * len(true_pairs)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    cases = [
        (-1, "a b c d", True),
        (-1, "a b c d", True),
        (2, "a b c d e", False),
        (3, "a b c x y", True),
        (4, "p q r s t", True),
        (4, "u v w", True),
        (5, "p q r s", False),
        (None, "a b c d", True),
        (6, None, True),
        (7, " ", True),
    ]
    docs = with_conflicting_columns(
        create_df(spark, f"{DOCS_SCHEMA}, stays boolean", cases),
        "component_id",
        "copy_id",
    )
    deduplicated_df = deduplicate_by_component(docs, JaccardConfig(shingle_words=1))
    assert deduplicated_df.columns == docs.columns and rows(deduplicated_df) == rows(
        docs.filter("stays")
    )
    assert components(docs.limit(0)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    actual_df = queries.near_copy_groups(spark, sample_dir)
    assert_matches_sql(actual_df, duckdb_sql.NEAR_COPY_GROUPS, sample_dir)

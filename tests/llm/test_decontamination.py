"""Tests for SimHash fingerprints, the Hamming index and decontamination against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tonearm.llm import queries
from tonearm.llm.decontamination import MatchConfig, find_contamination, decontaminate
from tonearm.llm.simhash import BitCounts, HammingIndex
from tonearm.llm.tables import read_table

ITEMS_SCHEMA = "item_id long, text string"


def shingles(words):
    return set(zip(*(words[offset:] for offset in range(5))))


def reference_matches(texts, items):
    item_frequency = Counter(shingle for item in items for shingle in shingles(item))
    matches = {}
    for item_id, item in enumerate(items):
        weights = {shingle: 1 / item_frequency[shingle] for shingle in shingles(item)}
        for doc_id, words in enumerate(texts):
            for start in (
                range(-len(item), len(words))
                if shingles(words) & weights.keys()
                else []
            ):
                window_shingles = shingles(words[max(start, 0) : start + len(item)])
                shared_weight = sum(
                    weights[shingle] for shingle in window_shingles & weights.keys()
                )
                similarity = shared_weight / (
                    sum(weights.values()) + len(window_shingles - weights.keys())
                )
                if similarity >= max(0.8, matches.get((doc_id, item_id), 0)):
                    matches[doc_id, item_id] = similarity
    return matches


def collect_similarities(matches_df):
    return {
        (row.doc_id, m.item_id): m.similarity
        for row in matches_df.collect()
        for m in row.matches
    }


@pytest.mark.parametrize("width", [1, 4, 255, 300])
def test_fingerprints_match_bitwise_majority(width):
    features = np.random.default_rng(0).integers(
        0, 2**64, 700, np.uint64
    ) | np.uint64(0xFF)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    majorities = [
        bits[start : start + width].sum(axis=0) > width / 2
        for start in range(701 - width)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert BitCounts(features, width).fingerprints(width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_finds_exactly_the_fingerprints_within_the_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(60)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 16)) for n in range(3_000)
    )
    probes = [rng.choice(indexed) ^ mask for mask in flip_masks]
    actual = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    assert list(zip(*actual)) == [
        (i, j)
        for i, probe in enumerate(probes)
        for j, fingerprint in enumerate(indexed)
        if (probe ^ fingerprint).bit_count() <= radius
    ]


def test_recall_and_precision_against_brute_force_at_any_shard_size(spark):
    rng = random.Random(1)
    instruction = generate_words(rng, 12)
    items = [
        instruction * (n % 2) + generate_words(rng, rng.randint(6, 120))
        for n in range(30)
    ]
    texts = [generate_words(rng, 300) for _ in range(20)] + [instruction * 3]
    for n in range(240):
        passage = apply_random_edits(rng, items[n % 30], n // 30 % 4)
        prefix, suffix = (generate_words(rng, rng.choice([0, 40])) for _ in range(2))
        texts.append(prefix + passage + suffix)
    docs = documents(spark, texts)
    expected = reference_matches(texts, items)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))

    actual = collect_similarities(find_contamination(docs, benchmark_df))
    assert all(
        0.8 <= similarity <= expected[pair] + 1e-9
        for pair, similarity in actual.items()
    )
    fuzzy_pairs = [pair for pair, similarity in expected.items() if similarity < 0.999]
    assert all(actual[pair] == 1 for pair in expected.keys() - set(fuzzy_pairs))
    assert (
        len(fuzzy_pairs) > 40
        and np.mean([pair in actual for pair in fuzzy_pairs]) >= 0.95
    )

    sharded_config = MatchConfig(shard_bytes=5_000)
    assert (
        collect_similarities(find_contamination(docs, benchmark_df, sharded_config))
        == actual
    )
    clean_ids = sorted({(n,) for n in range(len(texts))} - {(n,) for n, _ in actual})
    assert rows(decontaminate(docs, benchmark_df), "doc_id") == clean_ids
    assert (
        rows(
            decontaminate(
                with_conflicting_columns(docs, "matches"), benchmark_df, sharded_config
            ),
            "doc_id",
        )
        == clean_ids
    )


def test_truncated_item_matches_if_similarity_reaches_threshold(spark):
    rng = random.Random(4)
    instruction = generate_words(rng, 40)
    items = [generate_words(rng, length) for length in (9, 16, 24, 32, 48)]
    # The shared instruction is down-weighted so much that half of such an item is enough to match.
    items += [instruction + generate_words(rng, 24) for _ in range(10)]
    splits = [
        (item, position) for item in items[:6] for position in range(1, len(item))
    ]
    texts = [
        part for item, position in splits for part in (item[:position], item[position:])
    ]
    docs = documents(spark, texts)
    expected = reference_matches(texts, items)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    actual = collect_similarities(find_contamination(docs, benchmark_df))
    assert len(actual) == len(expected) > 0
    assert actual == pytest.approx(expected)
    assert decontaminate(docs, benchmark_df).count() == len(texts) - len(expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item = "Wie groß ist die längste Straße, die nach Rom führt?"
    filler = " ".join(generate_words(rng, 16_380))
    texts = [
        f"{filler} «{item.upper().replace(' ', '!! ')}» {filler} {item}",
        *EDGE_CASE_TEXTS,
    ]
    # An item split across a document boundary must not match either document.
    texts += [item[:25], item[25:]]
    docs = create_df(
        spark, DOCS_SCHEMA, [*enumerate(texts), (None, item), (None, item)]
    ).coalesce(1)
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    docs = with_conflicting_columns(docs, "matches")
    benchmark_df = with_conflicting_columns(
        create_df(spark, ITEMS_SCHEMA, items), "bytes"
    )
    actual = dict(find_contamination(docs, benchmark_df).collect())
    assert actual == {
        0: [(None, 1, 16_380), (1, 1, 16_380)],
        None: [(None, 1, 0), (1, 1, 0)],
    }
    assert rows(decontaminate(docs, benchmark_df)) == rows(docs.filter("doc_id > 0"))
    assert rows(decontaminate(docs, benchmark_df.limit(0))) == rows(docs)
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []


def test_repeated_item_in_long_text_reports_earliest_best_match(spark):
    rng = random.Random(3)
    item = generate_words(rng, 60)
    near_duplicate = [*item[:-1], "other"]
    docs = documents(
        spark,
        [
            "x " + "0 " * 100_000,
            near_duplicate * 3 + item * 5_000,
            ["x"] + near_duplicate * 300,
        ],
    )
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(1, "0 " * 190), (2, " ".join(item))]
    )
    actual = dict(find_contamination(docs, benchmark_df).collect())
    # In the last text, the window starting at the extra word ties with the one ending at the edit.
    assert actual == {0: [(1, 1, 1)], 1: [(2, 1, 180)], 2: [(2, 55 / 57, 0)]}


def test_query_finds_every_verbatim_item(spark, sample_dir):
    def read_normalized_words(table, id_column):
        texts = rows(read_table(spark, sample_dir, table), id_column, "text")
        return [re.findall(r"[^\W_]+", text.upper()) for _, text in texts]

    expected = reference_matches(
        read_normalized_words("documents", "doc_id"),
        read_normalized_words("benchmark", "item_id"),
    )
    leaks = queries.benchmark_leaks(spark, sample_dir).collect()
    assert (
        expected
        and {(row.doc_id, item_id) for row in leaks for item_id in row.item_ids}
        == expected.keys()
    )

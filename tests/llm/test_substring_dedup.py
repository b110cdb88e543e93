"""Tests for the suffix automaton and substring deduplication against brute force over all windows."""

import random

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql, create_df, rows, settings
from tonearm.llm import duckdb_sql, queries
from tonearm.llm.substring_dedup import (
    ShardingConfig,
    deduplicate_with_ranges,
    deduplicate_substrings,
)
from tonearm.llm.suffix_automaton import Automaton


def reference_substring_dedup(texts, window):
    seen = set()
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if ngram in seen
        ]
        yield sorted(
            {start + offset for start in duplicate_starts for offset in range(window)}
        )
        seen.update(ngrams)


def covered(spans):
    assert all(end < next_start for (_, end), (next_start, _) in zip(spans, spans[1:]))
    return [position for start, end in spans for position in range(start, end)]


@pytest.mark.parametrize("window", [1, 2, 5, 9])
def test_automaton_finds_the_maximal_spans(window):
    rng = random.Random(window)
    for _ in range(60):
        texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(6)]
        automaton = Automaton.of(
            reversed([(doc_id, text.encode()) for doc_id, text in enumerate(texts[:5])])
        )
        spans = (
            automaton.repeated_spans(text.encode(), doc_id, window)
            for doc_id, text in enumerate(texts)
        )
        assert list(map(covered, spans)) == list(
            reference_substring_dedup(texts, window)
        )


@pytest.mark.parametrize(
    "window, sharding, session",
    [
        (50, ShardingConfig(), {}),
        (
            12,
            ShardingConfig(
                16, shard_bytes=4_000, broadcast_bytes=1_500, lane_bytes=400
            ),
            LARGE_DATA_CONF,
        ),
    ],
    ids=["all broadcast", "broadcast and shuffled"],
)
def test_deduplication_matches_brute_force(spark, window, sharding, session):
    rng = random.Random(1)
    base = generate_words(rng, 400)
    passage = generate_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(8)) for _ in range(25)]
    texts += [
        generate_words(rng, rng.randrange(70)) + passage + generate_words(rng, 9)
        for _ in range(30)
    ]
    texts += [["x", *passage[:length], "y"] for length in (window - 1, window)]
    texts += [rng.choices("ab", k=150) for _ in range(10)] + [
        generate_words(rng, 55) * 2
    ]
    rng.shuffle(texts)
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    texts += [*EDGE_CASE_TEXTS[:-1], "ab " * 300, "ab " * 200]
    with settings(spark, session):
        actual = (
            deduplicate_with_ranges(documents(spark, texts), window, sharding)
            .orderBy("doc_id")
            .collect()
        )
    for row, text, removed in zip(
        actual, texts, reference_substring_dedup(texts, window), strict=True
    ):
        assert covered(row.removed) == removed
        expected_words = [
            word
            for position, word in enumerate(words_of(text))
            if position not in set(removed)
        ]
        assert words_of(row.text) == expected_words and (removed or row.text == text)


def test_edge_case_rows_preserve_remaining_bytes_and_columns(spark):
    long_text = " ".join(generate_words(random.Random(2), 30_000))
    cases = [
        (-5, "a b c d", "a b c d"),
        (-5, "a b c e", "a b c e"),
        (1, " x\n\na  b\tc y\n", " x\n\ny\n"),
        (2, "b c d", ""),
        (2, "b c d", ""),
        (2, "p q r s", "p q r s"),
        (None, "a b c k l m", "a b c k l m"),
        (3, "k l m", "k l m"),
        (4, None, None),
        (5, long_text, long_text),
        (6, f"first {long_text} last", "first last"),
    ]
    docs = create_df(spark, f"{DOCS_SCHEMA}, expected string", cases)
    docs = with_conflicting_columns(docs, "removed", "spans", "version")
    deduplicated_df = deduplicate_substrings(docs, window=3)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(docs.withColumn("text", docs.expected))
    assert deduplicate_with_ranges(docs.limit(0)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    actual_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(actual_df, duckdb_sql.REPEATED_PASSAGES, sample_dir)

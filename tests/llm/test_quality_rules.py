"""Tests for text statistics against brute force and compression-ratio bands on synthetic texts."""

import base64
import random
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, rows
from tonearm.llm import queries
from tonearm.llm.quality_rules import (
    PROSE_BANDS,
    QualityRules,
    fit_bands,
    apply_quality_rules,
    filter_by_quality,
)
from tonearm.llm.tables import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#|",
        "longerthaneight",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)
    ]
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert (
        rows(apply_quality_rules(documents(spark, texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_each_rule_reports_its_rejection_reason(spark):
    rng = random.Random(2)
    valid_text = " ".join(generate_words(rng, 1_500))
    noise = base64.encodebytes(rng.randbytes(6_000)).decode()
    repeated_phrase = generate_words(rng, 5)
    cases = [
        (valid_text, None),
        (generate_words(rng, 10), None),
        (generate_words(rng, 9), "too few words"),
        (None, "too few words"),
        (repeated_phrase + generate_words(rng, 40) + repeated_phrase, None),
        (
            repeated_phrase + generate_words(rng, 39) + repeated_phrase,
            "repeated phrases",
        ),
        ([f"entry-in-a-very-long-list-{n}" for n in range(500)], "repetitive"),
        (noise, "incompressible"),
        (f"{valid_text} {noise}", "odd chunks"),
    ]
    actual = rows(
        apply_quality_rules(documents(spark, [text for text, _ in cases])),
        "doc_id",
        "reason",
        "kept",
    )
    assert actual == [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]


def random_words(rng, alphabet, size):
    """Generate ``size`` characters of space-separated random strings drawn from ``alphabet``."""
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(size // 4)
    )
    return " ".join(words)[:size]


def test_random_characters_are_incompressible_in_short_and_long_texts(spark):
    rng = random.Random(5)
    sizes = (256, 512, 800, 1_024, 4_096, 65_536)
    alphabets = [
        ascii_lowercase,
        ascii_lowercase + digits,
        ascii_letters + digits + "+/",
    ]
    texts = [
        random_words(rng, alphabet, size) for alphabet in alphabets for size in sizes
    ]
    assert rows(apply_quality_rules(documents(spark, texts)), "reason") == [
        ("incompressible",)
    ] * len(texts)
    assert filter_by_quality(documents(spark, texts)).count() == 0


def test_distinguishes_random_letters_from_prose_with_similar_compression_ratio(spark):
    rng = random.Random(6)
    english = (
        "The band met in a cold garage behind the bakery, where they wrote most of their first "
        "record during one wet spring. Nobody expected much from it, yet by October every station "
        "in town was playing the opening song, and the drummer had quit the day job."
    )
    mixed_text = " ".join(
        [*generate_words(rng, 1_500), random_words(rng, ascii_lowercase, 8_000)]
    )
    texts = [english, random_words(rng, ascii_lowercase, len(english)), mixed_text]
    actual = rows(
        apply_quality_rules(documents(spark, texts)),
        "doc_id",
        "reason",
        "compression_ratio",
    )
    assert [reason for _, reason, _ in actual] == [None, "incompressible", "odd chunks"]
    assert actual[0][2] >= actual[1][2] - 0.03


def test_compression_thresholds_depend_on_text_length(spark):
    rng = random.Random(3)
    texts = [generate_words(rng, n_words) for n_words in (12, 40, 200, 2_000, 40_000)]
    actual = rows(
        apply_quality_rules(documents(spark, texts)),
        "doc_id",
        "kept",
        "compression_ratio",
    )
    assert all(kept for _, kept, _ in actual)
    assert actual[0][2] > PROSE_BANDS[-1][2] and actual[-1][2] < PROSE_BANDS[0][1]


def test_fitted_bands_accept_their_training_texts(spark):
    texts = [[f"entry-in-a-list-{n}" for n in range(k, 3 * k)] for k in range(50, 90)]
    docs = documents(spark, texts)
    assert filter_by_quality(docs).count() == 0
    assert (
        filter_by_quality(docs, QualityRules(bands=fit_bands(docs, slack=0.4))).count()
        == 40
    )
    assert fit_bands(docs.limit(0)) == PROSE_BANDS


def test_narrow_fitted_bands_reject_low_quality_and_keep_held_out_prose(
    spark, data_root
):
    docs, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels_df, "doc_id")
    train_filter = "quality = 1 AND doc_id % 4 > 0"
    rules = QualityRules(
        bands=fit_bands(labelled_df.filter(train_filter), slack=0.04, steps=3)
    )
    held_out_df = apply_quality_rules(
        labelled_df.filter(f"NOT ({train_filter})"), rules
    ).filter("NOT base_failed")
    confusion_matrix = Counter(rows(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= confusion_matrix[0, True] > 0


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    valid_text = " ".join(generate_words(random.Random(4), 30))
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*[(None, valid_text)] * 2, (2, "")]),
        "KEPT",
        "reason",
    )
    assert rows(apply_quality_rules(docs), "kept", "key") == [
        (False, "key"),
        (True, "key"),
        (True, "key"),
    ]
    assert rows(filter_by_quality(docs)) == rows(docs.filter("doc_id IS NULL"))
    assert apply_quality_rules(docs.limit(0)).collect() == []


def test_query_keeps_nearly_all_high_quality_documents(spark, sample_dir):
    actual_df = queries.quality_verdicts(spark, sample_dir)
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(actual_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in texts
    ]
    labelled_df = actual_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    kept_flags = [
        kept
        for kept, in rows(labelled_df.filter("quality = 1 AND NOT base_failed"), "kept")
    ]
    assert sum(kept_flags) / len(kept_flags) == pytest.approx(1, abs=0.01)

"""Tests for the corpus pipeline, using synthetic documents with one case targeting each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tonearm.llm import byte_bpe, queries
from tonearm.llm.tables import SCHEMAS
from tonearm.llm.vocabulary import resolve_tokenizer_path

RNG = random.Random(1)
ORIGINAL = generate_words(RNG, 200)
OWN = generate_words(RNG, 80)
ITEM = generate_words(RNG, 20)


def create_documents_df(spark, texts):
    return create_df(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, None, None) for doc_id, text in texts],
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(0, " ".join(ITEM))])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    low_quality = OWN + ["spam"] * 100
    texts = [
        low_quality,
        ORIGINAL,
        apply_random_edits(RNG, ORIGINAL, 2),
        ORIGINAL,
        OWN + ORIGINAL[:60],
    ]
    texts += [generate_words(RNG, 50) + ITEM, clean_words := generate_words(RNG, 30)]
    create_documents_df(spark, enumerate(map(" ".join, texts))).write.parquet(
        f"{folder}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_df = byte_bpe.decode(
        encoded_df, resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    expected = {1: " ".join(ORIGINAL), 4: " ".join(OWN) + " ", 6: " ".join(clean_words)}
    assert rows(decoded_df, "doc_id", "decoded", "n_chars", "round_trips") == [
        (doc_id, text.encode(), len(text), True) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, name, stage):
    clean_records = [
        (20, " ".join(OWN)),
        (20, " ".join(OWN)),
        (None, " ".join(ORIGINAL)),
    ]
    conflicting_columns = (
        "kept",
        "component_id",
        "removed",
        "matches",
        "token_ids",
        "n_tokens",
        "decoded",
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *clean_records]),
        *conflicting_columns,
    )
    actual_df = stage(spark, docs, folder)
    expected_df = (
        docs.filter("doc_id IN (5, 20) OR doc_id IS NULL")
        if name == "quality_rules"
        else docs
    )
    if name == "byte_bpe":
        assert rows(actual_df, "doc_id", "round_trips") == [
            (doc_id, True) for doc_id, in rows(docs, "doc_id")
        ]
    else:
        assert actual_df.dtypes == docs.dtypes
        assert rows(actual_df.drop("n_chars")) == rows(expected_df.drop("n_chars"))


def test_handles_empty_input(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

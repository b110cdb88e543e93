"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Output is
materialized between stages, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    quality_rules,
    substring_dedup,
)
from tonearm.llm.queries import ENCODING_VOCABULARY
from tonearm.llm.tables import read_table
from tonearm.llm.vocabulary import resolve_tokenizer_path
from tonearm.workspace import materialize_and_cleanup, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short (including null and empty), repetitive or incompressible."""
    return quality_rules.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component.

    Documents are linked when the Jaccard similarity of their 5-word shingles is at least 0.8.
    Rows with no words or a null id are never clustered and are kept, as are all rows of a kept id.
    """
    config = jaccard_join.JaccardConfig(shingle_words=5, threshold=0.8)
    return jaccard_join.deduplicate_by_component(docs, config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word window that also occurs under a lower id, and recompute ``n_chars``.

    All rows are kept, even if no words remain. A null text stays null and has a null length.
    """
    deduplicated_df = substring_dedup.deduplicate_substrings(docs, window=50)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Keep null and empty texts."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode back to the original text.

    A null text yields no tokens. All rows are kept, and existing columns with the same names as
    the output columns are overwritten.
    """
    encoded_df = byte_bpe.round_trip(docs, resolve_tokenizer_path(ENCODING_VOCABULARY))
    output_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return (
        encoded_df.drop(*output_columns)
        .withColumns(output_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table. Only the final result stays materialized."""
    *upstream_stages, (final_name, final_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_and_cleanup(spark, run_stages, final_name)

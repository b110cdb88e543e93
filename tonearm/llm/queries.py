"""Queries that run each text operator with production settings on a full corpus table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    html_extraction,
    jaccard_join,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    warc,
)
from tonearm.llm.batches import make_row_udf
from tonearm.llm.tables import read_table
from tonearm.llm.vocabulary import resolve_tokenizer_path
from tonearm.workspace import materialize, new_temp_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
QUALITY_CUTOFF = 0.3
NUM_FOLDS = 5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% for evaluation."""
    docs = quality_classifier.with_statistics(read_table(spark, data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    stats_df = materialize(
        docs.select("doc_id", held_out.alias("held_out"), "statistics"), "docs"
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    train_df = stats_df.filter(~F.col("held_out")).join(labels.distinct(), "doc_id")
    scored_df = quality_classifier.with_score(
        stats_df, quality_classifier.fit(train_df)
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return scored_df.select("doc_id", "held_out", "score", predicted.alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with their benchmark item IDs and maximum similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        F.col("matches.item_id").alias("item_ids"),
        F.array_max("matches.similarity").alias("similarity"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(
        docs, resolve_tokenizer_path(ENCODING_VOCABULARY), packed=True
    ).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return word counts and a digest of each remaining text."""
    deduped_df = substring_dedup.deduplicate_with_ranges(
        read_table(spark, data_dir, "documents"), window=50
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["first"],
    )
    summary_udf = make_row_udf(_count_and_digest, "words long, digest string")
    summary = summary_udf(F.col("text").cast("binary"))
    return deduped_df.select(
        "doc_id", summary.alias("kept"), n_removed.alias("n_removed")
    ).select(
        "doc_id",
        (F.col("kept.words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.col("kept.digest").alias("kept_sha256"),
    )


def _count_and_digest(text: bytes | None) -> tuple[int, str]:
    words = (text or b"").split()
    return len(words), hashlib.sha256(b" ".join(words)).hexdigest()


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_VOCABULARY)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and format it as ChatML."""
    return chat_format.format_chats(read_table(spark, data_dir, "conversations"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read the records back and index them."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_records(spark, archive_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by linking pairs with word 3-gram Jaccard >= 0.9."""
    config = jaccard_join.JaccardConfig(shingle_words=3, threshold=0.9)
    return jaccard_join.components(read_table(spark, data_dir, "documents"), config)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_quality_rules(docs).drop("text")

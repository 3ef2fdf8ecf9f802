"""Ready-to-run corpus jobs: each reads the tables of one folder and returns one
row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.conversation_trie import prefix_trie, turn_sequences
from spendlens.llm.decontamination import benchmark_overlaps
from spendlens.llm.filter_audit import audit_filters
from spendlens.llm.labelled import fold
from spendlens.llm.lines import keep_lines, repeated_line_bitmaps
from spendlens.llm.mixing import mix_sources
from spendlens.llm.neighbours import nearest_codes, sign_code
from spendlens.llm.pages import extract_main_text
from spendlens.llm.passages import remove_repeated_passages
from spendlens.llm.quality import quality_scores
from spendlens.llm.similarity import similar_groups
from spendlens.llm.texts import table
from spendlens.llm.token_counts import token_counts
from spendlens.llm.toxicity import toxicity_scores
from spendlens.llm.web_archive import archive_pages, look_up
from spendlens.session import fresh_folder


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document in a mix of all sources."""
    return mix_sources(table(spark, folder, "documents")).drop("tie")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a 1,024-token window."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(table(spark, folder, "documents"), tokenizer).drop("cut_at")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document repeat an earlier document, and a
    checksum of what stays."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    kept = keep_lines(documents, repeated_line_bitmaps(documents))
    checksum = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", checksum.alias("kept_sha256"))


def _scored(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is kept for testing."""
    held_out = fold("doc_id", 4) == 2
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return _scored(toxicity_scores(documents, table(spark, folder, "labels"), ~held_out), held_out, 0.3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is kept for testing."""
    held_out = fold("doc_id", 3) == 1
    return _scored(quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out), held_out, 0.5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with the benchmark."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows, by sign code, of every vector whose id is a
    multiple of 100."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(rows, rows.where("id % 100 = 0"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return similar_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What of every document also stands elsewhere, in passages of 400 bytes."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, in every order of applying
    them, per language."""
    return audit_filters(spark, f"{folder}/documents.parquet", table(spark, folder, "labels"))


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, and the text that each part of it
    spares."""
    return prefix_trie(turn_sequences(table(spark, folder, "conversations")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all web pages in WARC archives, then find each by its address and
    read it back."""
    pages, archive = table(spark, folder, "pages"), fresh_folder(spark, "web-archive")
    archive_pages(pages, archive, captured_at="1970-01-01T00:00:00Z")
    return look_up(pages, archive).drop("url", "html")

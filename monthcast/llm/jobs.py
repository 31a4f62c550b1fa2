"""Jobs over a folder of corpus tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.llm import archives, bpe, fingerprints, importance, language_model, main_text, mixing, near_texts, near_vectors, pii, quality


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them."""
    return fingerprints.edit_likeness(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rake the corpus to target shares of sources, languages and topics and sample it."""
    return mixing.plan(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return pii.report(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token ids and decode it again."""
    return bpe.round_trip(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, learning from the labelled ones."""
    return quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back by byte ranges."""
    return archives.round_trip(_table(spark, folder, "pages"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every page."""
    return main_text.extract(_table(spark, folder, "pages"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share most of their word shingles."""
    return near_texts.near_copies(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings that point in nearly the same direction."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model learned from most of them."""
    return language_model.score(_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that make the corpus resemble the benchmark texts."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

"""Each operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phasewise.llm import (embeddings, jaccard, mixing, packing, quality, repeats, sharding, templates, token_counts,
                           token_files, warc)
from phasewise.llm.shared import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of ``embeddings``: links and component of each."""
    return embeddings.link_vectors(_table(spark, folder, "embeddings"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of ``documents`` and whether each survives line cleaning."""
    return quality.clean_lines(_table(spark, folder, "documents")).select("doc_id", *quality.STATISTICS.names)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes ``documents`` into token files and lists what the files hold."""
    path = Scratch(spark, "tokens").path("files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of ``documents`` lie in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``documents`` to shards, none above the byte limit, and lists what they hold."""
    path = Scratch(spark, "shards").path("files")
    sharding.write_shards(_table(spark, folder, "documents"), path)
    return sharding.read_shards(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` to deduplicated web archives and lists their records."""
    path = Scratch(spark, "archives").path("files")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` the weighted mix takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by five-word shingles."""
    return jaccard.join_similar(_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return templates.extract_articles(_table(spark, folder, "pages"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What ``documents`` keep once passages of earlier ones are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every one of ``documents``, and which exceed a context of 512."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))

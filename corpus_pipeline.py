"""From raw documents to packed training sequences.

Five stages, each a function of ``(spark, docs, folder)`` that returns a
DataFrame. A stage's result is written as Parquet and read again as the next
one's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm import jaccard, mixing, packing, quality, repeats
from phasewise.llm.shared import Scratch


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with another text, and its length where that is a column."""
    docs = docs.withColumn("text", F.col(text))
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def _identity(*others: str) -> Column:
    """What tells rows apart, also those without an id: the id, null last, and the text."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *others, F.xxhash64("text").alias("text_hash"))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines; documents that fail as a whole go."""
    return _with_text(quality.clean_lines(docs).filter("kept"), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, that with the smallest id stays; one
    without an id only if no other has one."""
    rows = docs.withColumn("__row", _identity())
    first = jaccard.join_similar(rows, key="__row").filter("__row = component_id").select("__row").distinct()
    return rows.join(first, "__row").dropDuplicates(["__row"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of earlier documents, and documents that were nothing else."""
    left = repeats.remove_repeats(docs).filter("n_removed = 0 or trim(kept_text) <> ''")
    return _with_text(left, "kept_text", docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    rows = docs.withColumn("__row", _identity("source"))
    return mixing.repeat_rows(rows, mixing.mix_sources(rows, key="__row"), key="__row").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("line_quality", clean),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs

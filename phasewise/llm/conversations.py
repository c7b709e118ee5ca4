"""Repair the structure of conversations: who speaks when, and what is missing.

A row becomes one code of its role and fault. Codes, not texts, are gathered
into conversations, and the cheapest edits are looked up in block tables (see
:mod:`phasewise.llm.edit_tables`). The edits then meet the texts in a sorted
pass that holds one row at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.edit_tables import BLANK, FIRST_CODE, REPEATED, SOUND, TRUNCATED, block_tables

#: Turns whose codes are put in order together.
TURNS = 1024


def _code(fault: Column | int) -> Column:
    """The character that stands for a row with the fault."""
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1) \
        .when(F.col("role").startswith("a"), 2).otherwise(3)
    return F.char(F.lit(FIRST_CODE) + 4 * (F.lit(fault) if isinstance(fault, int) else fault) + role)


_FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")]
                      + [T.StructField("audit", T.StringType())])


@F.pandas_udf(_FOUND)
def _repair(codes: pd.Series) -> pd.DataFrame:
    found = []
    for text in codes:
        own = np.frombuffer(text.encode(), np.uint8) - FIRST_CODE
        faults, roles = np.bincount(own >> 2, minlength=4), own & 3
        before, after = roles[:-1], roles[1:]
        legal = ((after == 1) & ((before == 0) | (before == 2))) | ((after == 2) & (before == 1))
        found.append((faults[BLANK], faults[REPEATED], faults[TRUNCATED], int((~legal).sum()),
                      *block_tables().repair(own.tobytes())))
    return pd.DataFrame(found, columns=_FOUND.names)


def _rows(turns: DataFrame, key: str) -> DataFrame:
    """Key, turn, role and text under fixed names, and a digest of the text,
    which orders and compares texts without carrying them."""
    return turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), "role",
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def find_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and the cheapest repair of every conversation: ``key, gaps,
    blank, duplicate, truncated, illegal, cost, audit``.

    Rows are taken by ``turn``, nulls first, then role and text digest. A row's
    first fault counts: it is ``blank`` without a character but white space, a
    ``duplicate`` if its role and text came before, and ``truncated`` if it
    does not end in a full stop, exclamation or question mark. ``illegal``
    counts neighbours that may not follow each other, ``gaps`` the missing turn
    numbers. ``audit`` holds one letter per edit, in order, and ``cost`` what
    they cost together; :mod:`phasewise.llm.edit_tables` lists them.

    A null text is blank, and a null or unknown role has to be edited. Rows
    without a key form one conversation. Other columns are not read, and an
    empty table gives no rows. Equal rows are counted before the shuffle, and a
    conversation's rows meet in one task as one byte each, as in its audit.
    """
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK) \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    equal = _rows(turns, key).select("key", "turn", "role", "digest", fault.alias("fault")) \
        .groupBy("key", "turn", "role", "digest", "fault").agg(F.count("*").cast("int").alias("n"))
    seen = Window.partitionBy("key", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    later = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    coded = equal.withColumn("first", F.row_number().over(seen) == 1).select(
        "key", "turn", "role", "digest",
        F.concat(F.when(F.col("first"), _code(F.col("fault"))).otherwise(_code(later)),
                 F.repeat(_code(later), F.col("n") - 1)).alias("codes"))

    def in_order(*order: str) -> Column:
        rows = F.sort_array(F.collect_list(F.struct(*order, "codes")))
        return F.array_join(F.transform(rows, lambda row: row["codes"]), "").alias("codes")

    stretches = coded.groupBy("key", F.floor(F.col("turn") / TURNS).alias("stretch")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
        in_order("turn", "role", "digest"))
    whole = stretches.groupBy("key").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"), in_order("stretch"))
    return whole.withColumn("found", _repair("codes")).select(F.col("key").alias(key), "gaps", "found.*")


def apply_repairs(turns: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``key, position, role, text, edit``.

    ``repairs`` are those of :func:`find_repairs` for the same rows. Positions
    count from 0, and ``edit`` is the letter of the edit that a row comes from;
    deleted rows are gone. An inserted row has an empty text. Each
    conversation's rows come from one task, together and in order, which holds
    its edits and one row at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = ["key", "kind", "turn", "role", "digest", "text"]
    edits = repairs.select(F.col(key).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                           F.lit(None).cast("string").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    rows = _rows(turns, key).withColumn("kind", F.lit(1)).select(columns)
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType), T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
                           T.StructField("edit", T.StringType())])
    arrow = to_arrow_schema(schema)

    def speaker(last: str | None) -> str:
        return "assistant" if last and last[0] == "u" else "user"

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, audit, at, position, last = None, "", 0, 0, None
        found: list[tuple] = []

        def inserted() -> None:
            nonlocal at, position, last
            while at < len(audit) and audit[at] == "I":
                last = speaker(last)
                found.append((name, position, last, "", "I"))
                at, position = at + 1, position + 1

        for batch in batches:
            for own, kind, role, text in zip(*(batch[c].to_pylist() for c in ("key", "kind", "role", "text")), strict=True):
                if kind == 0:  # a conversation's edits come before its rows
                    name, audit, at, position, last = own, text, 0, 0, None
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        last = role if edit == "K" else speaker(last)
                        found.append((name, position, last, text, edit))
                        position += 1
                inserted()
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], f.type) for i, f in enumerate(arrow)], schema=arrow)
            found.clear()

    return (edits.unionByName(rows).repartition("key")
            .sortWithinPartitions("key", "kind", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), "digest")
            .select("key", "kind", "role", "text").mapInArrow(edited, schema))


def _digests(repaired: DataFrame, key: str) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as they come
    from :func:`apply_repairs`."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([repaired.schema[key], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, None
        for batch in batches:
            found = []
            for own, position, role, text in zip(*(batch[i].to_pylist() for i in range(4)), strict=True):
                if position == 0:
                    if running:
                        found.append((name, running.hexdigest()))
                    name, running = own, hashlib.sha256()
                running.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], f.type) for i, f in enumerate(arrow)], schema=arrow)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([name], arrow[0].type), pa.array([running.hexdigest()])], schema=arrow)

    return repaired.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, the digest of the
    repaired conversation's ``role:text`` lines."""
    repairs = find_repairs(turns, key)
    digests = _digests(apply_repairs(turns, repairs, key), key).withColumnRenamed(key, "own")
    return repairs.join(digests, F.col(key).eqNullSafe(F.col("own")), "left").drop("own") \
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

"""Cut a table into shards of a limited size by extendible hashing.

A directory maps prefixes of a hash to shards. It starts with one shard; a
shard above the byte limit splits on one more bit of the hash, all others stay
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm.shared import Scratch

SHARD_BYTES = 64 << 20

#: Most hash bits on which a bucket is split in one pass over the sizes.
STEP_BITS = 10

#: Most tasks that write shards. Where there are more shards, a task writes several.
MOST_TASKS = 100_000


def _split(counts: dict[int, tuple[int, bool]], depth: int, prefix: int, left: int, limit: int, done: list, open_: list):
    """Split one bucket with the counts of its sub-buckets, bit by bit."""
    size = sum(b for b, _ in counts.values())
    if size <= limit or (len(counts) == 1 and all(single for _, single in counts.values())):
        done.append((depth, prefix, size))
    elif not left:
        open_.append((depth, prefix, size))
    else:
        for bit in (0, 1):
            own = {b: c for b, c in counts.items() if b >> (left - 1) & 1 == bit}
            _split(own, depth + 1, 2 * prefix + bit, left - 1, limit, done, open_)


def shard_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, int, int]]:
    """``(depth, prefix, bytes)`` of every shard of ``sizes(hash, bytes)``.

    Every pass counts bytes by hash prefix and only looks into buckets above
    the limit, on as many bits as their size calls for. A pass thus collects
    up to four rows for every ``limit`` bytes, and the directory has about two
    entries for them.
    """
    done: list[tuple[int, int, int]] = []
    open_ = [(0, 0, sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0])]
    depth = 0
    while open_:
        bits = (sum(size for *_, size in open_) // (max(limit, 1) * len(open_))).bit_length()
        bits = min(max(bits, 1), STEP_BITS, 63 - depth)
        below = sizes
        if depth:
            chosen = sizes.sparkSession.createDataFrame([(p,) for _, p, _ in open_], "parent long")
            below = sizes.join(F.broadcast(chosen), _prefix(depth) == F.col("parent"))
        counts: dict[int, dict[int, tuple[int, bool]]] = {prefix: {} for _, prefix, _ in open_}
        for r in below.groupBy(_prefix(depth + bits).alias("bucket")).agg(
                F.sum("bytes").alias("size"), (F.min("hash") == F.max("hash")).alias("single")).collect():
            counts[r.bucket >> bits][r.bucket] = (r.size, r.single)
        following: list[tuple[int, int, int]] = []
        for prefix, own in counts.items():
            _split(own, depth, prefix, bits, limit, done, following)
        open_, depth = following, depth + bits
    return sorted(done, key=lambda s: s[1] << (63 - s[0]))


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _with_shards(docs: DataFrame, limit: int, key: str, text: str) -> tuple[DataFrame, int]:
    """``row, bytes, shard, depth, shard_bytes``, where ``row`` holds a whole row
    of ``docs``, and the number of shards."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.lit("shard"), F.col(key), F.col(text)).alias("hash"))
    sizes = scratch.save(rows.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "sizes")
    # Copies of a row share a hash. Where they exceed a shard together, numbers part
    # them; these rows alone are stored, so that each keeps its number.
    too_large = (F.col("bytes") > limit) & (F.col("n") > 1)
    large = sizes.filter(too_large).select("hash")  # fewer than there are shards
    sizes = sizes.filter(~too_large).select("hash", "bytes")
    if not large.isEmpty():
        copies = scratch.save(rows.join(F.broadcast(large), "hash", "left_semi").select(
            "row", "bytes", F.xxhash64("hash", F.monotonically_increasing_id()).alias("hash")), "copies")
        sizes = sizes.unionByName(copies.select("hash", "bytes"))
        rows = rows.join(F.broadcast(large), "hash", "left_anti").unionByName(copies)
    directory = shard_directory(sizes, limit)
    entries = spark.createDataFrame(
        [(d, p, number, size) for number, (d, p, size) in enumerate(directory)],
        "depth int, prefix long, shard int, shard_bytes long")
    depths = sorted({d for d, _, _ in directory})
    tries = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths]))
    return (rows.select("row", "bytes", tries.alias("t")).select("row", "bytes", "t.*")
            .join(F.broadcast(entries), ["depth", "prefix"]).select("row", "bytes", "shard", "depth", "shard_bytes")), len(directory)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row: ``key, n_bytes, shard, depth, shard_bytes``.

    ``n_bytes`` is the UTF-8 size of ``text``, 0 if null. No shard exceeds
    ``limit``, but for a single document larger than that. Shards are numbered
    in hash order; where nothing is too large, there is one. Copies of a row
    that exceed a shard are dealt out by their place in the table. An empty
    table gives no rows.
    """
    return _with_shards(docs.select(key, text), limit, key, text)[0].select(
        F.col("row")[key].alias(key), F.col("bytes").alias("n_bytes"), "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> None:
    """Write every row of ``docs`` once to the folder ``path``, one sub-folder
    per shard of :func:`assign_shards`. An empty table gives a file without rows."""
    rows, shards = _with_shards(docs, limit, key, text)
    tasks = min(shards, MOST_TASKS)
    task = F.floor(F.col("shard").cast("long") * tasks / shards).cast("int")
    rows = rows.select("row", "depth", "shard").repartitionById(tasks, task)
    writer = rows.write if docs.isEmpty() else rows.write.partitionBy("depth", "shard")
    writer.parquet(path)


def read_shards(spark: SparkSession, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What the shards in ``path`` hold, in the columns of :func:`assign_shards`."""
    rows = spark.read.parquet(path).select(
        F.col("row")[key].alias(key), F.coalesce(F.octet_length(F.col("row")[text]), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("shard").cast("int").alias("shard"), F.col("depth").cast("int").alias("depth"))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(F.broadcast(sizes), "shard").select(key, "n_bytes", "shard", "depth", "shard_bytes")

"""Helpers of several operators: scratch tables on shared storage, shuffle
sizing, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.session import checkpoint_dir


#: Removes a query's shuffle files as soon as it ends, not when the driver next collects garbage.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run, written as Parquet below ``spark.checkpoint.dir``.

    A written table cuts the lineage: a lost executor costs the tasks it ran,
    not the stages before. Once it is written, the shuffle files it was made of
    have no use and go. ``drop`` removes a table of this run again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        before = self.spark.conf.get(_CLEAN_SHUFFLES, "false")
        self.spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(self.path(name))
        finally:
            self.spark.conf.set(_CLEAN_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(conf).delete(path, True)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 512 << 10) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose ``column`` holds about
    ``max_bytes``; a longer text makes a run of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where
    ``component`` is the smallest node reachable from it.

    Alternates two rewirings until only stars are left: every node connects
    its larger neighbours, then its smaller ones, to its smallest neighbour. The
    rounds grow with the logarithm of a component's diameter, no step gathers
    a node's neighbours, and a node with very many of them is split by the
    skew handling of the joins.
    """
    def smallest(directed: DataFrame) -> DataFrame:
        return directed.groupBy("u").agg(F.min("v").alias("m"))

    def only_stars(directed: DataFrame) -> bool:
        ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                 F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
        nodes = directed.select(ends.alias("e")).select("e.*").groupBy("node").agg(
            F.sum("up").alias("up"), F.max("down").alias("down"))
        return nodes.agg(F.max(F.col("up") + F.col("down"))).first()[0] in (None, 1)

    current = scratch.save(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), f"{name}-0")
    step = 0
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        low = smallest(large)
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        step += 1
        following = scratch.save(small, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        if only_stars(following):
            break
        current = following
    return (following.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(following.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())

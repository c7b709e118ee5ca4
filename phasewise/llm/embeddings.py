"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by sign flips and fast Hadamard transforms; the axis it is
then closest to, of ``2 * d`` with both signs, is its hash. Several hashes make
a bucket of one table. Every vector is also put into the buckets it narrowly
missed. Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.llm.shared import Scratch, connected_components

#: Vectors of one bucket compared in one go; larger buckets are cut into tiles.
TILE = 512

#: Rows of one table that one task call compares, bucket by bucket.
BATCH = 4096


class CrossPolytope:
    """``tables`` tables of ``hashes`` hashes each, for vectors of length ``d``."""

    def __init__(self, d: int, hashes: int, tables: int):
        self.d, self.size = d, 1 << max(1, (d - 1).bit_length())
        self.hashes, self.tables = hashes, tables
        signs = np.random.default_rng(d).integers(0, 2, (tables, hashes, 3, self.size), dtype=np.int8)
        self.signs = signs * 2.0 - 1.0

    def _turn(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for flips in signs:
            x = x * flips
            step = 1
            while step < self.size:  # fast Hadamard transform
                x = x.reshape(len(x), -1, 2, step)
                x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
                step *= 2
        return x

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and table, its bucket and one bucket per hash with
        that hash's runner-up in place of its winner."""
        x = np.zeros((len(vectors), self.size))
        x[:, :self.d] = vectors
        out = np.empty((len(x), self.tables, self.hashes + 1), np.int64)
        rows = np.arange(len(x))
        for t in range(self.tables):
            best, second = [], []
            for k in range(self.hashes):
                y = self._turn(x, self.signs[t, k])
                size = np.abs(y)
                for found in (best, second):
                    axis = size.argmax(axis=1)
                    found.append(2 * axis + (y[rows, axis] < 0))
                    size[rows, axis] = -1
            for probe in range(self.hashes + 1):
                code = np.zeros(len(x), np.int64)
                for k in range(self.hashes):
                    code = code * (2 * self.size) + (second[k] if probe == k + 1 else best[k])
                out[:, t, probe] = code
        return out


def plan_tables(n: int, d: int, cosine: float, recall: float) -> tuple[int, int]:
    """Hashes per table, so that there are more buckets than the ``n`` vectors,
    and tables, so that a pair at the threshold meets with chance ``recall``.

    The chance to meet in one table is measured on 2,000 drawn pairs.
    """
    hashes = max(1, math.ceil(math.log(max(n, 2)) / math.log(2 * max(2, d))))
    draw = np.random.default_rng(7)
    a, b = draw.standard_normal((2, 2000, d))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    hasher = CrossPolytope(d, hashes, 1)
    x, y = hasher.buckets(a)[:, 0], hasher.buckets(cosine * a + math.sqrt(1 - cosine**2) * b)[:, 0]
    chance = min(0.999, max(0.01, (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean()))
    return hashes, max(2, math.ceil(math.log(1 - recall) / math.log(1 - chance)))


def _vectors(column: pa.ChunkedArray | pa.Array, d: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(-1, d)


def _close_pairs(x: np.ndarray, run: np.ndarray, tile: np.ndarray, across: np.ndarray, cosine: float):
    """Pairs of rows of one run with at least the cosine. Rows are sorted by
    run; where ``across``, only rows of different tiles count."""
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    sizes = np.diff(np.append(starts, len(run)))
    pairs = []
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
        own = x[start:start + size]
        i, j = np.nonzero(np.triu(own @ own.T >= cosine, 1))
        pairs.append((i + start, j + start))
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, int(sizes[sizes <= 32].max(initial=1))):
        i = np.flatnonzero(small[:-step] & (run[:-step] == run[step:]))
        i = i[np.einsum("ij,ij->i", x[i], x[i + step]) >= cosine]
        pairs.append((i, i + step))
    i, j = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
    keep = ~across[i] | (tile[i] != tile[j])
    return i[keep], j[keep]


def _meet_first(x: np.ndarray, y: np.ndarray, table: int, bucket: np.ndarray) -> np.ndarray:
    """Whether each pair shares no bucket that comes before this one."""
    first = np.ones(len(x), bool)
    for t in range(table + 1):
        for i in range(x.shape[2]):
            for j in range(y.shape[2]):
                same = x[:, t, i] == y[:, t, j]
                first &= ~(same if t < table else same & (x[:, t, i] < bucket))
    return first


def _tiled(places: DataFrame, scratch: Scratch) -> DataFrame:
    """Every vector of ``places(id, d, table, bucket)`` once per pair of tiles
    ``a, b`` that it is compared in, with the pair's ``batch``.

    A large bucket's rows grow with its square, and so do the batches.
    """
    bucket = ["d", "table", "bucket"]
    shared = scratch.save(places.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
                          .withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int")), "buckets")
    rows = shared.groupBy("d", "table").agg(F.sum(F.col("n") * F.col("tiles")).alias("rows")).agg(F.max("rows")).first()[0] or 0
    return (places.join(shared, bucket).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("id", *bucket, "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
            .withColumn("batch", F.pmod(F.xxhash64("bucket", "a", "b"), F.lit(1 + rows // BATCH))))


def link_vectors(table: DataFrame, cosine: float = 0.9, recall: float = 0.99,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``:
    ``key, n_links, component_id, kept``, one row per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key reachable by links, and ``kept`` tells whether that is the
    vector itself. Vectors that are null, zero, or hold a null, an infinity or
    a NaN link with nothing, and neither do vectors of different lengths.
    Equal vectors are linked without being compared with each other. A row
    with a null key has no links and a null component. An empty table gives no
    rows.

    Pairs are counted where they first meet and never leave their task; a task
    holds a batch of buckets, and of a large bucket two tiles at a time.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "vectors")
    values = F.col(vector)
    valid = (F.col(key).isNotNull() & values.isNotNull() & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v)
             & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0))
    rows = table.select(F.col(key).alias("id"), values.alias("v")).filter(valid)
    classes = scratch.save(rows.groupBy("v").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies")), "classes")
    lengths = {r.d: r.n for r in classes.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()}
    plans = {d: plan_tables(n, d, cosine, recall) for d, n in lengths.items()}

    def hashed(batches):
        hashers = {d: CrossPolytope(d, *plan) for d, plan in plans.items()}
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sizes = pc.list_value_length(batch["v"]).to_numpy(zero_copy_only=False)
                for d in np.unique(sizes):
                    own = batch.filter(pa.array(sizes == d))
                    codes = hashers[d].buckets(_vectors(own["v"], d))
                    n, tables, probes = codes.shape
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(own["id"].to_numpy(), tables * probes)), pa.array(np.full(codes.size, d, np.int32)),
                        pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), probes), n)), pa.array(codes.ravel())],
                        names=["id", "d", "table", "bucket"])

    places = scratch.save(classes.select("id", "v").mapInArrow(hashed, "id long, d int, table int, bucket long").distinct(), "places")
    tiled = _tiled(places, scratch).join(classes, "id")

    def compare(group: pa.Table) -> pa.Table:
        d, t = group["d"][0].as_py(), group["table"][0].as_py()
        group = group.sort_by([(c, "ascending") for c in ("bucket", "a", "b", "id")])
        ids, copies, bucket, tile, a, b = (group[c].to_numpy() for c in ("id", "copies", "bucket", "tile", "a", "b"))
        x = _vectors(group["v"], d)
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        change = (np.diff(bucket) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
        i, j = _close_pairs(unit, np.concatenate([[0], np.cumsum(change)]), tile, a != b, cosine)
        own = ids[i] != ids[j]
        i, j = i[own], j[own]
        some, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        i, j = at[:len(i)], at[len(i):]
        codes = CrossPolytope(d, *plans[d]).buckets(x[some]) if len(some) else np.zeros((0, 1, 1), np.int64)
        counts = np.zeros(len(some), np.int64)
        for start in range(0, len(i), 100_000):
            p, q = i[start:start + 100_000], j[start:start + 100_000]
            first = _meet_first(codes[p], codes[q], t, bucket[some[p]])
            np.add.at(counts, p[first], copies[some[q[first]]])
            np.add.at(counts, q[first], copies[some[p[first]]])
        label = np.arange(len(some))
        while True:
            smaller = label.copy()
            np.minimum.at(smaller, i, label[j])
            np.minimum.at(smaller, j, label[i])
            smaller = smaller[smaller]
            if (smaller == label).all():
                break
            label = smaller
        return pa.table({"id": ids[some], "links": counts, "near": ids[some][label]})

    found = scratch.save(tiled.groupBy("d", "table", "batch").applyInArrow(compare, "id long, links long, near long"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")), scratch, "components")
    result = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    own = table.select(F.col(key).alias("id"), F.when(valid, values).alias("own"))
    component = F.coalesce("component", "id")
    return (own.join(result, F.col("own") == F.col("v"), "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))

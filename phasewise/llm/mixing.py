"""Mix sources to target weights with hash thresholds.

Every document has a fixed random position given by a hash. A source whose
target is ``k`` times its size and a rest takes all documents ``k`` times, and
the documents below a threshold once more. The threshold comes from histograms
of words by hash bucket: find the bucket in which the rest runs out, refine
only that bucket, and so on; no documents are sorted.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from phasewise.llm.shared import Scratch

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def source_targets(sizes: dict, weights: dict, share: float = 1.5, most: int = 2) -> dict[object, float]:
    """Words to take from each source: ``share`` of all words dealt by weight,
    where no source gives more than ``most`` times its size; what is above
    that goes to the other sources, again by weight."""
    rest = Fraction(share).limit_denominator(10**6) * sum(sizes.values())
    open_sources = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    targets = {s: Fraction(0) for s in sizes}
    while open_sources:
        unit = rest / sum(Fraction(weights[s]) for s in open_sources)
        full = {s for s in open_sources if Fraction(weights[s]) * unit > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = Fraction(most * sizes[s]) if full else Fraction(weights[s]) * unit
        rest -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return {s: float(t) for s, t in targets.items()}


def cyclic_weights(sources, cycle=(5, 2, 1)) -> dict:
    """Weights that repeat over the sources in code-point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weights=cyclic_weights, share: float = 1.5, most: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``key, size, source, source_size, target, taken``, one row per
    input row. ``weights`` maps the sources' names to a dict of weights, or is
    such a dict. A document is taken whole, ``taken / size`` times, never more
    than ``most`` times. A source misses its target by at most half the
    document at its threshold. A null or empty text has size 0 and gives
    nothing; a null source is a source of its own. Rows that repeat both key
    and text share a position, so they are taken or left together. An empty
    table gives an empty result. Reruns agree, however the rows are dealt out.

    Only one row per source reaches the driver, as do the weights.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mix")
    compact = scratch.save(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), F.col(key), F.col(text)).alias("position")), "sizes")

    sizes = {r.source: r.size for r in compact.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    weight = weights(sizes) if callable(weights) else {s: weights.get(s, 0) for s in sizes}
    targets = source_targets(sizes, weight, share, most)

    def by_source(rows: list[tuple], columns: str) -> DataFrame:
        kind = compact.schema["source"].dataType.simpleString()
        return spark.createDataFrame(rows, f"source {kind}, {columns}")

    # level: hash bits fixed so far; prefix: their value in the boundary bucket; rest: words still wanted in it
    state = {s: (0, rest) for s in sizes if sizes[s] and (rest := targets[s] % sizes[s]) > 0}
    limits: dict[object, int] = {s: 0 for s in sizes}
    shift = 64
    while state and shift > 0:
        bits = min(BUCKET_BITS, shift)
        chosen = by_source([(s, p) for s, (p, _) in state.items()], "prefix long")
        inside = F.lit(True) if shift == 64 else F.shiftrightunsigned("position", shift) == F.col("prefix")
        shift -= bits
        bucket = F.shiftrightunsigned("position", shift).bitwiseAND(F.lit((1 << bits) - 1))
        histogram = (compact.filter("size > 0").withColumnRenamed("source", "s")
                     .join(F.broadcast(chosen), F.col("s").eqNullSafe(F.col("source")) & inside)
                     .groupBy("source", bucket.alias("bucket"))
                     .agg(F.sum("size").alias("words"), F.min("position").alias("low"), F.max("position").alias("high")))
        wanted = by_source([(s, r) for s, (_, r) in state.items()], "rest double").withColumnRenamed("source", "s")
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (histogram.withColumn("upto", running)
                    .join(F.broadcast(wanted), F.col("s").eqNullSafe(F.col("source")))
                    .filter("upto > rest and upto - words <= rest")
                    .select("source", "bucket", "words", (F.col("upto") - F.col("words")).alias("before"),
                            (F.col("low") == F.col("high")).alias("single")).collect())
        following = {}
        for r in boundary:
            prefix, rest = state[r.source]
            prefix, rest = (prefix << bits) | r.bucket, rest - r.before
            if r.single:  # one document left, or copies of it: take it if that comes nearer
                limits[r.source] = (prefix + (2 * rest >= r.words)) << shift
            else:
                following[r.source] = (prefix, rest)
        state = following

    rows = [(s, sizes[s], targets[s], int(targets[s] // sizes[s]) if sizes[s] else 0,
             limits[s] - 2**63 if limits[s] < 2**64 else 2**63 - 1) for s in sizes]
    plan = by_source(rows, "source_size long, target double, copies long, threshold long")
    once_more = F.col("position").bitwiseXOR(F.lit(-2**63)) < F.col("threshold")
    return (compact.withColumnRenamed("source", "s")
            .join(F.broadcast(plan), F.col("s").eqNullSafe(F.col("source")), "left")
            .select(F.col("key").alias(key), "size", F.col("s").alias("source"), "source_size", "target",
                    (F.col("size") * (F.col("copies") + once_more.cast("long"))).alias("taken")))


def repeat_rows(docs: DataFrame, taken: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` as the mix has them: each row as often as ``taken`` says.

    Rows that share a key, null included, are taken equally often; ``key`` has
    to tell apart what the mix does.
    """
    times = (taken.filter("taken > 0").groupBy(F.col(key).alias("__key"))
             .agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("__times")))
    return (docs.join(times, F.col(key).eqNullSafe(F.col("__key"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times")))
            .select(*docs.columns))

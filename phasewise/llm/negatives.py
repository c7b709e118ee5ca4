"""Hard negatives: close rows of other labels for every anchor and positive.

Anchors are clustered, and each cluster sorts the candidates once, by an upper
bound of their score with any of its members: a candidate of length ``r`` at
the angle ``t`` from the centre scores at most ``r * cos(t - w)`` with a member
of unit length, ``w`` being the widest angle of a member. Every member walks
that list and stops where no later candidate can still enter its result, so
the result is exact.

Candidates stay where they are. Anchors go to them in groups of a bounded size,
and nothing is shuffled but the few rows that may belong to a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.llm.shared import Scratch

#: Numbers in the vectors of the anchors that go through one scan: 16 MB.
GROUP_NUMBERS = 2 << 20

#: Anchors of one cluster that walk a list together.
MEMBERS = 256

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def as_integers(column: pa.Array, d: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as whole doubles: sums of their
    products are exact below 2**53."""
    return np.floor(np.asarray(column.flatten(), np.float64).reshape(-1, d) * scale)


def cluster(vectors: np.ndarray, rounds: int = 5) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """Centre, widest angle and members of each cluster of directions.

    Any clusters give exact results; tighter ones end the walks sooner.
    """
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.random.default_rng(5).choice(len(unit), -(-len(unit) // MEMBERS), replace=False)]
    for _ in range(rounds):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    own = (unit @ centres.T).argmax(axis=1)
    found = [(centres[c], np.flatnonzero(own == c)) for c in np.unique(own)]
    return [(c, float(np.arccos(np.clip(unit[m] @ c, -1, 1)).max()), m) for c, m in found]


class Walkers:
    """Anchors that walk their cluster's lists together, and what they hold.

    Each looks for the ``k`` best rows of its own label (``same``) or of other
    labels in each of its bands of scores, ``low`` to ``high``; both have a row
    per anchor and a column per band. ``low`` rises to the score of the last of
    ``k`` rows found, which any later row must reach.
    """

    def __init__(self, slots, ids, labels, vectors, low, high, same: bool, k: int):
        self.slots, self.ids, self.labels, self.vectors = slots, ids, labels, vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.low, self.high, self.same, self.k = np.where(low <= high, low, np.inf), high, same, k
        self.who, self.row, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def walk(self, bounds: np.ndarray, order: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Go through the candidates in ``order``, whose ``bounds`` fall."""
        walking = np.arange(len(self.slots))
        at, step = 0, 64
        while at < len(order):
            walking = walking[bounds[at] * self.norms[walking] >= self.low[walking].min(axis=1)]
            if not len(walking):
                return
            rows = order[at:at + step]
            scores = self.vectors[walking] @ vectors[rows].T
            fits = (scores >= self.low[walking].min(axis=1)[:, None]) & (scores <= self.high[walking].max(axis=1)[:, None])
            i, j = np.nonzero(fits)
            who, row = walking[i], rows[j]
            own = ((self.labels[who] == labels[row]) == self.same) & (self.ids[who] != ids[row])
            if own.any():
                self._keep_best(who[own], ids[row[own]], scores[i[own], j[own]])
            at, step = at + step, min(2 * step, 1024)

    def _keep_best(self, who: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Add rows; keep the first ``k`` of each band by score, then id."""
        who, row, score = (np.concatenate(pair) for pair in ((self.who, who), (self.row, row), (self.score, score)))
        order = np.lexsort((row, -score, who))
        who, row, score = who[order], row[order], score[order]
        kept = np.zeros(len(who), bool)
        for band in range(self.low.shape[1]):
            fits = np.flatnonzero((score >= self.low[who, band]) & (score <= self.high[who, band]))
            own = who[fits]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            rank = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
            kept[fits[rank < self.k]] = True
            last = fits[rank == self.k - 1]
            self.low[who[last], band] = score[last]
        self.who, self.row, self.score = who[kept], row[kept], score[kept]


class Anchors:
    """A group of anchors on its way to the candidates."""

    def __init__(self, table: pa.Table, d: int, scale: int):
        self.d, self.scale = d, scale
        self.ids = table["id"].to_numpy()
        self.names = pc.unique(table["label"])
        self.labels = pc.index_in(table["label"], self.names).to_numpy()
        self.vectors = as_integers(table["v"].combine_chunks(), d, scale)
        self.clusters = cluster(self.vectors)

    def best(self, rows: DataFrame, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
        """``slot, id, score`` of all rows that may be among the ``k`` best in
        a band of an anchor: the best of each task's candidates."""
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            walkers = [(centre, width, [Walkers(m, self.ids[m], self.labels[m], self.vectors[m], low[m], high[m], same, k)
                                        for m in np.split(members, range(MEMBERS, len(members), MEMBERS))])
                       for centre, width, members in self.clusters]
            for batch in batches:
                if not len(batch):
                    continue
                vectors = as_integers(batch["v"], self.d, self.scale)
                ids = batch["id"].to_numpy()
                labels = pc.index_in(batch["label"], self.names).fill_null(-1).to_numpy(zero_copy_only=False)
                norms = np.linalg.norm(vectors, axis=1)
                for centre, width, members in walkers:
                    angle = np.arccos(np.clip(vectors @ centre / np.maximum(norms, 1e-300), -1, 1))
                    bounds = norms * np.cos(np.maximum(angle - width, 0))
                    order = np.argsort(-bounds, kind="stable")
                    # Rounding must not end a walk too early.
                    sorted_bounds = bounds[order] + 1e-7 * norms.max()
                    for group in members:
                        group.walk(sorted_bounds, order, ids, labels, vectors)
            every = [w for _, _, members in walkers for w in members]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([w.slots[w.who] for w in every]).astype(np.int32)),
                pa.array(np.concatenate([w.row for w in every])),
                pa.array(np.concatenate([w.score for w in every]).astype(np.int64))], names=["slot", "id", "score"])

        return rows.mapInArrow(scan, "slot int, id long, score long")


def _first(rows: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _raised(low: np.ndarray, first: DataFrame, k: int) -> np.ndarray:
    """``low``, raised to the ``k``-th score found for an anchor and band."""
    last = first.filter(F.col("rank") == k).select("slot", "nth", "score").toArrow()
    low = low.copy()
    low[last["slot"].to_numpy(), last["nth"].to_numpy() - 1] = last["score"].to_numpy()
    return low


def mine_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, at_least: int = 80,
                   scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of such vectors, so that it is a whole number on any machine. An
    anchor's positives are the ``positives`` rows of its label with the highest
    scores; a positive's negatives are the first ``negatives`` rows of other
    labels that score at most as high as it and at least ``at_least`` percent
    of that. Ties go to the smaller key. Fewer rows than asked for are all
    returned, and an anchor without a positive or negative has no rows.

    Rows with a null key or label, and vectors that are null, empty or hold a
    null, a NaN or an infinity take no part. Vectors of different lengths are
    not compared. Rows that repeat a key are rows of their own, but never
    positives or negatives of their key. An empty table gives no rows.

    The table is scanned twice for each group of anchors, whose number is
    bounded by the size of their vectors. The driver holds one group and its
    positives at a time.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "negatives")
    values = F.col(vector)
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(values) > 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    named = [F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), values.alias("v")]
    rows = table.filter(usable).select(*named)
    anchors = scratch.save(table.filter(usable & is_anchor).select(*named), "anchors")
    lengths = anchors.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).collect()
    found = [spark.createDataFrame([], RESULT)]
    for d, n in sorted((r.d, r.n) for r in lengths):
        parts = -(-n * d // GROUP_NUMBERS)
        for part in range(parts):
            of_length = F.size("v") == d
            own = anchors.filter(of_length & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).toArrow()
            if len(own):
                found.append(_mine_group(Anchors(own, d, scale), rows.filter(of_length), anchors.filter(of_length),
                                         positives, negatives, at_least, scratch, f"{d}-{part}"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _mine_group(group: Anchors, rows: DataFrame, anchors: DataFrame, positives: int, negatives: int,
                at_least: int, scratch: Scratch, name: str) -> DataFrame:
    """Results of one group. The anchors of all groups are scanned first: they
    are rows of the table, so their scores are floors for the full scan, which
    then returns only the few rows that reach them."""
    spark, n = rows.sparkSession, len(group.ids)

    def own_label(table: DataFrame, low: np.ndarray) -> DataFrame:
        found = group.best(table, low, np.full((n, 1), np.inf), True, positives)
        return _first(found.withColumn("nth", F.lit(1)), ["slot"], positives)

    low = _raised(np.full((n, 1), -np.inf), own_label(anchors, np.full((n, 1), -np.inf)), positives)
    anchor = spark.createDataFrame(pa.table({"slot": pa.array(range(n), pa.int32()), "anchor_id": group.ids}))
    chosen = scratch.save(own_label(rows, low).join(anchor, "slot").select(
        "slot", "anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), f"positives-{name}")

    known = chosen.select("slot", "nth", "positive_score").toArrow()
    high = np.full((n, positives), -np.inf)
    high[known["slot"].to_numpy(), known["nth"].to_numpy() - 1] = known["positive_score"].to_numpy()
    low = np.where(np.isfinite(high), np.ceil(at_least * high / 100 - 1e-6), np.inf)

    def other_labels(table: DataFrame, low: np.ndarray) -> DataFrame:
        near = group.best(table, low, high, False, negatives).join(chosen, "slot").filter(
            (F.col("score") <= F.col("positive_score")) & (100 * F.col("score") >= at_least * F.col("positive_score")))
        return _first(near, ["slot", "nth"], negatives)

    low = _raised(low, other_labels(anchors, low), negatives)
    return scratch.save(other_labels(rows, low).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")), f"found-{name}")

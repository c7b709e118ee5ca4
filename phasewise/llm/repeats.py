"""Remove passages that an earlier document has already.

Every window of a text has an anchor, the smallest hash of the short strings
in it, so equal windows have equal anchors wherever they are. Texts only meet
at the anchors they share. Where the runs of windows around an anchor are equal
as a whole, that settles it; the others' bytes go to shards, whose suffix
arrays show the windows in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.shared import Scratch, byte_slices
from phasewise.llm.suffixes import common_prefixes, suffix_array
from phasewise.llm.words import SpanHasher, mix, text_bytes

#: Bytes of text hashed at once; longer texts are hashed in stretches.
STRETCH_BYTES = 512 << 10

#: Bytes of text that a task settles by itself before its runs are shuffled.
SETTLED_BYTES = 4 << 20

#: Bytes of text whose anchors are compared in one task call.
BUCKET_BYTES = 8 << 20

#: Bytes of text in one suffix array. Anchors with more are compared by window.
SHARD_BYTES = 1 << 20

_RUN = np.dtype([("anchor", "<u8"), ("run", "<u8"), ("key", "<i8"), ("start", "<i4"), ("stop", "<i4")])


def anchored_runs(texts: pa.Array, keys: np.ndarray, width: int) -> np.ndarray:
    """The runs of windows of ``width`` bytes with the same anchor: the anchor,
    a hash of the run's text, the text's key, and the first window's start and
    the last one's, plus one.

    A single long text is hashed in stretches. A run that they cut in two counts
    as two, so its windows may be compared later instead of settled as a whole.
    """
    data, offsets = text_bytes(texts)
    if len(texts) > 1 or len(data) <= 2 * STRETCH_BYTES:
        return _runs(data, offsets, keys, width)
    found = []
    for start in range(0, len(data) - width + 1, STRETCH_BYTES):
        part = data[start:start + STRETCH_BYTES + width - 1]
        runs = _runs(part, np.array([0, len(part)]), keys, width)
        runs["start"] += start
        runs["stop"] += start
        found.append(runs)
    return np.concatenate(found)


def _runs(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    gram = max(1, 2 * width // 5)
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, _RUN)
    spans = SpanHasher(data)
    at = np.arange(len(data) - gram + 1)
    low = mix((spans.sums[at + gram] - spans.sums[at]) * spans.down[at])
    reach, wanted = 1, width - gram + 1
    while 2 * reach <= wanted:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < wanted:
        low = np.minimum(low[:reach - wanted], low[wanted - reach:])
    owner = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + width <= offsets[owner + 1]
    first = np.ones(n, bool)
    first[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first & inside)
    breaks = np.append(np.flatnonzero(first | ~inside), n)
    stops = breaks[np.searchsorted(breaks, starts, side="right")]
    runs = np.zeros(len(starts), _RUN)
    runs["anchor"], runs["run"] = low[starts], spans(starts, stops + width - 1)
    runs["key"] = keys[owner[starts]]
    runs["start"], runs["stop"] = starts - offsets[owner[starts]], stops - offsets[owner[starts]]
    return runs


def settle(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts runs by anchor; returns them, which repeat one of a smaller key as
    a whole, and which of the others share their anchor with a different run."""
    runs = runs[np.lexsort((runs["key"], runs["run"], runs["anchor"]))]
    if not len(runs):
        return runs, np.zeros(0, bool), np.zeros(0, bool)
    new_anchor = np.append(True, runs["anchor"][1:] != runs["anchor"][:-1])
    new_run = new_anchor | np.append(True, runs["run"][1:] != runs["run"][:-1])
    group = np.cumsum(new_run) - 1
    repeated = runs["key"] > runs["key"][np.flatnonzero(new_run)][group]
    anchor = np.cumsum(new_anchor) - 1
    different = np.bincount(anchor, weights=new_run)[anchor] > 1
    return runs, repeated, ~repeated & different


def shared_windows(texts: pa.Array, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and start of every window that a text of a smaller key has."""
    data, offsets = text_bytes(texts)
    order = suffix_array(data, width)
    common = common_prefixes(data, order, width)
    owner = np.searchsorted(offsets, order, side="right") - 1
    whole = order + width <= offsets[owner + 1]
    group = np.cumsum(common[order] < width)
    order, owner, group = order[whole], owner[whole], group[whole]
    if not len(order):
        return order, order
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    smallest = np.minimum.reduceat(keys[owner], cuts)[np.cumsum(np.diff(group, prepend=-1) != 0) - 1]
    found = keys[owner] > smallest
    return owner[found], order[found] - offsets[owner[found]]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _equal_windows(parts: DataFrame, width: int) -> DataFrame:
    """``key, start, stop`` of every window that a smaller key has, for anchors
    whose parts are too many for one suffix array. Windows meet by their own
    bytes, after equal ones have been counted where they are."""
    places = F.transform(F.sequence(F.lit(0), F.length("part") - width), lambda i: F.struct(
        (F.col("start") + i).cast("int").alias("start"), F.substring("part", i + 1, F.lit(width)).alias("window")))
    windows = parts.filter(F.length("part") >= width).select("key", F.explode(places).alias("w")).select("key", "w.*")
    smallest = windows.groupBy("window").agg(F.min("key").alias("smallest"), F.max("key").alias("largest")) \
        .filter("smallest < largest")
    return windows.join(smallest, "window").filter("key > smallest").select(
        "key", "start", (F.col("start") + 1).cast("int").alias("stop"))


REMOVED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
                        T.StructField("kept_text", T.StringType())])


def remove_repeats(docs: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`REMOVED`: what is left of each text
    once every byte covered by a string of ``width`` bytes that also starts in
    a document with a smaller key is gone.

    Strings are compared as UTF-8 bytes, on the texts as given, and never
    cross documents. ``kept_text`` is null where the text is; a character cut
    in two leaves it, but ``kept_sha256`` is that of the exact bytes. Rows that
    share a key count as one document and keep what they have in common. Rows
    with a null key are left whole. Input columns with the names of results are
    replaced. An empty table gives no rows. Keys are whole numbers.

    A passage that very many documents share travels once per few megabytes of
    text: each task settles what its own texts repeat.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    usable = source.filter("key is not null and text is not null")
    found_schema = "key long, start int, stop int, anchor long"

    def packed_runs(runs, number):
        runs, repeated, _ = settle(runs)
        bucket = (runs["anchor"] % np.uint64(buckets)).astype(np.int64)
        bucket[repeated] = -1 - number % buckets  # settled already
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        parts = np.split(runs[order], starts[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array([p.tobytes() for p in parts] if len(names) else [], pa.binary())], names=["bucket", "runs"])

    def anchors(batches):
        held, size, number = [], 0, 0
        for batch in byte_slices(batches, "text", STRETCH_BYTES):
            held.append(anchored_runs(batch["text"], batch["key"].to_numpy(), width))
            size += pc.sum(pc.binary_length(batch["text"])).as_py()
            if size >= SETTLED_BYTES:
                yield packed_runs(np.concatenate(held), number)
                held, size, number = [], 0, number + 1
        if held:
            yield packed_runs(np.concatenate(held), number)

    def found(runs: np.ndarray, is_open: np.ndarray) -> pa.Table:
        anchor = pa.array(runs["anchor"].view(np.int64) if runs["anchor"].flags.c_contiguous
                          else np.ascontiguousarray(runs["anchor"]).view(np.int64), mask=~is_open)
        return pa.table({"key": np.ascontiguousarray(runs["key"]), "start": np.ascontiguousarray(runs["start"]),
                         "stop": np.ascontiguousarray(runs["stop"]), "anchor": anchor})

    def compare(group: pa.Table) -> pa.Table:
        runs = np.concatenate([np.frombuffer(r.as_py(), _RUN) for r in group["runs"]])
        if group["bucket"][0].as_py() < 0:
            return found(runs, np.zeros(len(runs), bool))
        runs, repeated, is_open = settle(runs)
        keep = repeated | is_open
        return found(runs[keep], is_open[keep])

    packed = usable.mapInArrow(anchors, "bucket long, runs binary")
    spans = scratch.save(packed.groupBy("bucket").applyInArrow(compare, found_schema), "spans")

    # The texts of the runs still open, to the shard of their anchor.
    requests = (spans.filter("anchor is not null").groupBy(F.col("key").alias("k"))
                .agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("runs")))

    def cut(batches):
        for batch in byte_slices(batches, "text"):
            columns = [[], [], [], []]
            for name, value, runs in zip(*(batch[c].to_pylist() for c in ("key", "text", "runs")), strict=True):
                data = value.encode()
                for run in runs:
                    part = data[run["start"]:run["stop"] + width - 1]
                    for column, v in zip(columns, (name, run["start"], run["anchor"], part), strict=True):
                        column.append(v)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                names=["key", "start", "anchor", "part"])

    parts = scratch.save(usable.join(requests, F.col("key") == F.col("k")).select("key", "text", "runs")
                         .mapInArrow(cut, "key long, start int, anchor long, part binary"), "parts")
    hot = scratch.save(parts.groupBy("anchor").agg(F.sum(F.length("part")).alias("size")).filter(F.col("size") > SHARD_BYTES)
                       .select("anchor"), "hot")
    shards = 1 + (parts.agg(F.sum(F.length("part"))).first()[0] or 0) // SHARD_BYTES

    def match(group: pa.Table) -> pa.Table:
        keys, starts = group["key"].to_numpy(), group["start"].to_numpy()
        texts = pa.chunked_array(group["part"]).combine_chunks() if group["part"].num_chunks else pa.array([], pa.binary())
        which, at = shared_windows(texts, keys, width)
        order = np.lexsort((at, which))
        which, at = which[order], at[order]
        new = np.append(True, (which[1:] != which[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        which = which[first]
        return pa.table({"key": keys[which], "start": (starts[which] + at[first]).astype(np.int32),
                         "stop": (starts[which] + at[last] + 1).astype(np.int32)})

    by_window = []
    if not hot.isEmpty():
        by_window = [_equal_windows(parts.join(hot, "anchor", "left_semi"), width)]
        parts = parts.join(hot, "anchor", "left_anti")
    matched = parts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        match, "key long, start int, stop int")
    for more in by_window:
        matched = matched.unionByName(more)
    removed = (spans.filter("anchor is null").select("key", "start", "stop").unionByName(matched)
               .groupBy(F.col("key").alias("k")).agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    names = {f.name for f in REMOVED}
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    schema = T.StructType([*kept.schema.fields, *REMOVED.fields])
    rows = kept.join(removed, F.col(key).cast("long") == F.col("k"), "left").drop("k")

    def take_out(batches):
        for batch in byte_slices(batches, text):
            out = []
            for value, starts, stops in zip(batch[text].to_pylist(), batch["starts"], batch["stops"], strict=True):
                data = (value or "").encode()
                left, size, count = data, 0, 0
                if starts.is_valid:
                    begin, end = _merged(starts.values.to_numpy(), stops.values.to_numpy().astype(np.int64) + width - 1)
                    edges = [0, *np.column_stack([begin, np.minimum(end, len(data))]).ravel().tolist(), len(data)]
                    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    size, count = len(data) - len(left), len(begin)
                out.append((len(data), size, count, hashlib.sha256(left).hexdigest(),
                            None if value is None else value if not size else left.decode(errors="ignore")))
            own = [c for c in batch.schema.names if c not in ("starts", "stops")]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in own] + [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                names=[*own, *REMOVED.names])

    return rows.mapInArrow(take_out, schema)

"""Similarity join on word shingles with prefixes under several global orders.

If two sets are similar enough, they share one of the first few tokens under
any order of all tokens. Candidates must do so under every one of several
orders: rare tokens first in each, ties broken by different hashes. Only
candidates that pass all of them are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.llm.shared import Scratch, byte_slices, connected_components
from phasewise.llm.words import SpanHasher, combine, mix, text_bytes, window_hashes, word_spans

#: Share of all tokens, by hash, that the first look at rarity counts.
SAMPLED = 0.3

#: Sets below this size count all their tokens from the start.
SMALL_SET = 64

#: Sets without a group of their own that are compared at once with the others.
TILE = 256


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle of ``size`` words, A-Z in
    lower case, ordered by text; a shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    words = SpanHasher(data, lower=True)(starts, ends)
    at, hashes = window_hashes(words, owner, size)
    text = owner[at]
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        h = words[first[short]]
        for k in range(1, n):
            h = combine(h, words[first[short] + k])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, combine(h, n)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _needed(n: Column | str, percent: int) -> Column:
    """Tokens among which two similar sets share one, under any order: all but
    as many as they must have in common, and one more."""
    n = F.col(n) if isinstance(n, str) else n
    return n - F.ceil(n * percent / 100) + 1


def _shared(x: pa.ListArray, y: pa.ListArray) -> np.ndarray:
    """How many values each list of ``y`` has in common with each of ``x``."""
    values, lengths = x.flatten().to_numpy(), np.diff(x.offsets.to_numpy())
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(x)), lengths)[order]
    wanted, row = y.flatten().to_numpy(), np.repeat(np.arange(len(y)), np.diff(y.offsets.to_numpy()))
    low = np.searchsorted(values, wanted)
    found = np.searchsorted(values, wanted, side="right") - low
    low, row, found = low[found > 0], row[found > 0], found[found > 0]
    counts = np.zeros(len(x) * len(y), np.int32)
    steps = np.cumsum(found) // 4_000_000
    for step in np.unique(steps):
        own = steps == step
        n = found[own]
        at = np.repeat(low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        np.add.at(counts, np.repeat(row[own], n) * len(x) + owner[at], 1)
    return counts.reshape(len(y), len(x))


def _tile_pairs(meet: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of all comparisons as ``batch, set, group``, from the ``rows``
    rows of ``meet(main, set, group, outside)``.

    Each pair of tiles of a large block is a batch of its own, so no batch grows
    with the block. Blocks that need no tiles share batches.
    """
    tiles = meet.groupBy("main").agg(F.ceil(F.sum(F.col("outside").cast("int")) / TILE).alias("packs"),
                                     F.ceil(F.count("*") / (8 * TILE)).alias("tiles"))
    dealt = meet.join(tiles, "main").withColumn("cut", F.col("packs") * F.col("tiles") > 1)
    mine = lambda n: F.pmod(F.xxhash64("set"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    place = (F.when(F.col("cut"), F.xxhash64("main", "pack", "tile"))
             .otherwise(F.pmod(F.xxhash64("main"), F.lit(1 + rows // (8 * TILE)))).alias("batch"))
    side = lambda dealt: dealt.select(place, "set", "group").distinct()
    return (side(dealt.filter("outside").withColumn("pack", mine("packs")).withColumn("tile", every("tiles"))),
            side(dealt.withColumn("tile", mine("tiles")).withColumn("pack", every("packs"))))


def _remaining_links(grouped: DataFrame, sets: DataFrame, scratch: Scratch, percent: int, orders: int) -> DataFrame:
    """Links between sets of different groups that share a block.

    Only sets outside a block's largest group look for partners, among all sets
    that meet this group somewhere. Both are dealt into tiles of limited size;
    a task compares two tiles, order by order and then in full, and only links
    leave it.
    """
    members = grouped.groupBy("token", "group").agg(F.count("*").alias("members"))
    main = (members.groupBy("token").agg(F.max_by("group", F.struct("members", "group")).alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1").drop("groups"))
    meet = scratch.save(grouped.join(main, "token").select("main", "set", "group", (F.col("group") != F.col("main")).alias("outside"))
                        .distinct(), "meet")
    columns = ["tokens", *[f"prefix{k}" for k in range(orders)]]
    seekers, others = (side.join(sets.select("set", "n", *columns), "set") for side in _tile_pairs(meet, meet.count()))

    def compare(x: pa.Table, y: pa.Table) -> pa.Table:
        get = lambda table, c: table[c].combine_chunks()
        passed = np.not_equal.outer(y["group"].to_numpy(), x["group"].to_numpy()) if len(x) and len(y) else np.zeros((len(y), len(x)), bool)
        for k in range(orders):
            if passed.any():
                passed &= _shared(get(x, f"prefix{k}"), get(y, f"prefix{k}")) > 0
        rows, columns = np.flatnonzero(passed.any(axis=1)), np.flatnonzero(passed.any(axis=0))
        if not len(rows):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        x, y = x.take(columns), y.take(rows)
        common = _shared(get(x, "tokens"), get(y, "tokens"))
        union = np.add.outer(y["n"].to_numpy(), x["n"].to_numpy()) - common
        i, j = np.nonzero(passed[np.ix_(rows, columns)] & (100 * common >= percent * union))
        return pa.table({"a": x["set"].to_numpy()[j], "b": y["set"].to_numpy()[i]})

    others = others.select(*[F.col(c).alias(c) for c in others.columns])  # columns apart from those of seekers
    return seekers.groupBy("batch").cogroup(others.groupBy("batch")).applyInArrow(compare, "a long, b long")


def join_similar(docs: DataFrame, percent: int = 80, size: int = 5, orders: int = 3,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents whose shingle sets have a Jaccard similarity of at least
    ``percent``: ``key, n_shingles, component_id``, one row per input row.

    ``component_id`` is the smallest key reachable by such links, itself
    included. A text without words, or null, has no shingles and links with
    nothing. Repeated rows and equal sets are one class, linked without being
    compared. Rows that repeat a key with different texts are linked each by
    its own text. A null key counts as larger than any other. An empty table
    gives no rows.

    Most sets hold so many tokens found nowhere else that nothing can be
    similar to them; those leave after one count of tokens. Large groups first
    merge through one link from each member to a common set, so that only sets
    of different groups are left to compare, not all pairs of one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard")
    limit = np.uint64(int(SAMPLED * 2**64))

    def describe(batches):
        for batch in byte_slices(batches, "text"):
            n = len(batch)
            owner, hashes = shingles(batch["text"], size)
            counts = np.bincount(owner, minlength=n)
            sums = np.concatenate([[0], np.cumsum(mix(hashes), dtype=np.uint64)]).astype(np.uint64)
            ends = np.cumsum(counts)
            ids = combine(sums[ends] - sums[ends - counts], counts)
            # What is similar to a small set shows all its tokens, so that all of the small one's can count.
            counted = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) < limit) | (counts[owner] < SMALL_SET)
            shown = ~counted & (counts[owner] * percent < SMALL_SET * 100)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(counts), pa.array(ids.view(np.int64)),
                 *[_lists(owner[own], hashes[own], n) for own in (counted, shown)]],
                names=["key", "n", "set", "tokens", "shown"])

    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = scratch.save(source.mapInArrow(describe, f"key {kind}, n long, set long, tokens array<long>, shown array<long>"), "sets")
    classes = scratch.save(described.filter("n > 0").groupBy("set").agg(F.min("key").alias("key"), F.min("n").alias("n")),
                           "classes")

    # A token found in one class only leads nowhere. A set with enough of them has no partner.
    # Tokens that are only shown tell others that they are not alone, but may be missing there.
    seen = F.explode(F.concat(F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(True).alias("counted"))),
                              F.transform("shown", lambda t: F.struct(t.alias("token"), F.lit(False).alias("counted")))))
    lonely = (described.select("set", seen.alias("t")).select("set", "t.*").groupBy("token")
              .agg(F.min("set").alias("set"), F.max("set").alias("other"), F.max("counted").alias("counted"))
              .filter("set = other and counted")
              .groupBy("set").agg(F.count("*").alias("lonely")))
    left = scratch.save(classes.select("set", "n").join(lonely, "set", "left")
                        .filter(F.coalesce("lonely", F.lit(0)) < _needed("n", percent)).select("set"), "left")

    def tokens(batches):
        for batch in byte_slices(batches, "text"):
            owner, hashes = shingles(batch["text"], size)
            yield pa.RecordBatch.from_arrays([batch["set"], _lists(owner, hashes, len(batch))], names=["set", "tokens"])

    # One text of each class still open, by its key and its set.
    chosen = classes.join(left, "set").select(F.col("key").alias("k"), "set")
    texts = source.join(chosen, F.col("key").eqNullSafe(F.col("k"))).select("set", "text")
    sets = texts.mapInArrow(tokens, "set long, tokens array<long>").filter(F.size("tokens") > 0)
    sets = scratch.save(sets.join(classes.select("set", "n"), "set").filter(F.size("tokens") == F.col("n"))
                        .dropDuplicates(["set"]), "tokens")
    scratch.drop("left")

    # Tokens by rarity; what only one set has comes first and is left out. It is in common
    # with no other set either, so the rest is all that comparisons need.
    rows = sets.select("set", "n", F.explode("tokens").alias("token"))
    shared = rows.groupBy("token").agg(F.count("*").alias("found")).filter("found > 1")
    ranks = (rows.join(shared, "token").groupBy("set", "n")
             .agg(F.collect_list(F.struct("found", "token")).alias("t")))  # no more than the set's own tokens
    places = (_needed("n", percent) - (F.col("n") - F.size("t"))).cast("int")

    def prefix(order: int) -> Column:
        ranked = F.transform("t", lambda t: F.struct(t["found"], F.xxhash64(F.lit(order), t["token"]), t["token"].alias("token")))
        return F.transform(F.slice(F.sort_array(ranked), 1, places), lambda t: t["token"]).alias(f"prefix{order}")

    prefixes = scratch.save(ranks.filter(places > 0).select(
        "set", "n", (F.col("n") - F.size("t")).alias("own"), F.col("t.token").alias("tokens"),
        *[prefix(k) for k in range(orders)]), "prefixes")
    scratch.drop("tokens")
    blocks = scratch.save(prefixes.select("set", "n", "own", F.explode("prefix0").alias("token")), "blocks")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that pass the other orders and are similar."""
        full = prefixes.drop("prefix0", "own")
        side = lambda name: full.select(*[F.col(c).alias(f"{name}_{c}") for c in full.columns])
        both = (pairs.join(side("a"), F.col("a") == F.col("a_set")).join(side("b"), F.col("b") == F.col("b_set")))
        for k in range(1, orders):
            both = both.filter(F.arrays_overlap(f"a_prefix{k}", f"b_prefix{k}"))
        common = F.size(F.array_intersect("a_tokens", "b_tokens"))
        return both.filter(100 * common >= percent * (F.col("a_n") + F.col("b_n") - common)).select("a", "b")

    fits = lambda n, m: (100 * F.least(n, m) >= percent * F.greatest(n, m))

    # Merge what is similar to the centre of a block: the set with the fewest tokens of its
    # own. Of these centres, each set is compared with the one that it meets most.
    centre = blocks.groupBy("token").agg(F.min(F.struct("own", "set", "n")).alias("c"))
    pairs = (blocks.join(centre, "token").filter((F.col("set") != F.col("c.set")) & fits(F.col("n"), F.col("c.n")))
             .groupBy("set", F.col("c.set").alias("b")).agg(F.count("*").alias("times"))
             .groupBy(F.col("set").alias("a")).agg(F.max_by("b", F.struct("times", "b")).alias("b")))
    links = scratch.save(verified(pairs), "centred")
    groups = connected_components(links, scratch, "groups0")
    grouped = scratch.save(blocks.join(groups, F.col("set") == F.col("node"), "left")
                           .select("token", "set", F.coalesce("component", "set").alias("group")), "grouped")
    links = links.unionByName(scratch.save(_remaining_links(grouped, prefixes, scratch, percent, orders), "remaining"))
    groups = connected_components(links, scratch, "groups")
    named = (classes.select("set", "key").join(groups, F.col("set") == F.col("node"), "left")
             .select("set", "key", F.coalesce("component", "set").alias("group")))
    smallest = named.groupBy("group").agg(F.min("key").alias("smallest"))
    result = scratch.save(named.join(smallest, "group").select("set", "smallest"), "result")
    return (described.select("key", "n", "set").join(result, "set", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id")))

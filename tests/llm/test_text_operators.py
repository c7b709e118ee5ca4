"""Cleaning, mixing, packing, token files, shards and archives against plain
Python versions, on rows made up for the tests and on the small tables."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from phasewise.llm import mixing, packing, quality, sharding, token_files, warc
from phasewise.llm.shared import Scratch
from phasewise.llm.tokens import encoder, tokenizer_file
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string"

ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e f g h i j", "x " * 30, "Ünï ço dé \x1c sp",
    "Menu\nHome | News | About | Help\nA first sentence that is quite long.\nA first sentence that is quite long.",
    "line without end\n\nline without end\r\nline without end", "w" * 70_000, "ok " * 20_000 + "end.",
    "5 < 6 & 7 > 3 | $4 #x *y* <|endoftext|> 100%", "A first sentence that is quite long.\x0b\x0cSecond,. (third)...",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", [None, "b", "a"][i % 3], None, 1, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:6], SCHEMA).repartition(3)  # two rows come twice


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")


def repeated_words(words):
    seen, covered = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4)), set()
    for i in range(len(words) - 4):
        if seen[tuple(words[i:i + 5])] > 1:
            covered.update(range(i, i + 5))
    return len(covered)


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_line_statistics(table, request):
    docs = request.getfixturevalue(table)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = quality.clean_lines(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r.doc_id]
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        repeats = repeated_words(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), repeats, len(words) < 10 or 100 * repeats > 20 * len(words))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, r.doc_id


def test_failing_lines_go_and_heavy_losers_are_rejected(spark):
    prose = "This sentence is long enough to be kept as it is."
    rows = [(1, f"Home\n{prose}\nHome | News | Help | More\nAnother line says something else, differently."),
            (2, "\n".join(f"Link {i}" for i in range(9)) + f"\n{prose}")]
    got = {r.doc_id: r for r in quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == f"{prose}\nAnother line says something else, differently." and got[1].kept
    assert got[2].text == prose and not got[2].kept and not got[2].base_failed


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_mix_meets_targets(table, request):
    docs = request.getfixturevalue(table)
    rows = mixing.mix_sources(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    sizes, taken, targets, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    weights = mixing.cyclic_weights(sizes)
    total, share = sum(sizes.values()), {s for s in sizes if targets[s] < 2 * sizes[s]}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert len({round(targets[s] / weights[s], 3) for s in share}) <= 1
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= max(1, largest[s])
        assert all(r.source_size == sizes[s] for r in rows if r.source == s)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_repeated_rows_follow_the_mix(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    taken = spark.createDataFrame([(1, 2, 4), (2, 1, 1), (3, 5, 0)], "doc_id long, size long, taken long")
    assert Counter(r.doc_id for r in mixing.repeat_rows(docs, taken).collect()) == {1: 2, 2: 1}


def token_ids(text):
    encode = encoder(tokenizer_file())
    return np.frombuffer(encode._encode([text or ""])[0], np.uint32).tolist() + [2]


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_packed_pieces_cover_every_id_once(table, request):
    docs = request.getfixturevalue(table).limit(300)
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, sequences, copies = defaultdict(list), defaultdict(list), Counter(r.doc_id for r in docs.collect())
    for r in packing.pack_documents(docs, with_ids=True).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc, text in texts.items():
        ids = token_ids(text)
        assert sum(len(i) for _, i in pieces[doc]) == copies[doc] * len(ids)
        assert all(ids[start:start + len(i)] == i for start, i in pieces[doc])
    for own in sequences.values():
        own.sort()
        filled = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert filled == 4096 or filled & (filled - 1) == 0  # no padding


def test_encoder_gives_the_ids_of_the_library():
    """Separators are white space to Python only, so a stop after one may belong to it."""
    import random

    own = encoder(tokenizer_file())
    rnd = random.Random(1)
    parts = ["word", "Word,", "a.", "\x1c", "\x1c,", "\x1f.", "\x85,", "\u2028.", " ", " ", "\n", "_,", "!.", "…,", "12", "é."]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(12)))
        assert own.encode(text) == own._encode([text])[0], repr(text)


def test_packer_takes_the_level_with_the_least_squares():
    packer, draw = packing.LevelPacker(16), np.random.default_rng(3)
    for length in draw.integers(1, 16, 400):
        before = packer.levels.copy()
        sums = {}
        for level in range(16 - length + 1):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 16
                sums[level] = (after**2).sum()
        _, level = packer.place(int(length))
        assert sums[level] == min(sums.values())


def test_blocks_round_trip():
    draw = np.random.default_rng(5)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 2, 300, 49408, 2**32):
            ids = draw.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            ids[draw.random(n) < 0.04] = 2**32 - 1
            assert (token_files.decode_blocks(*token_files.encode_blocks(ids), n) == ids).all()


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_token_files_round_trip(table, request, spark):
    docs = request.getfixturevalue(table)
    path = Scratch(spark, "test").path("files")
    token_files.write_token_files(docs, path)
    rows = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    for r in rows:
        ids = token_ids(texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert [i % 2**32 for i in r.ids] == ids
        start += len(ids)


@pytest.mark.parametrize("limit", [10, 4000, 50_000])
def test_shards_fit_the_limit(documents, limit):
    rows = sharding.assign_shards(documents, limit).collect()
    assert len(rows) == documents.count()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard, r.shard_bytes].append(r.n_bytes)
    assert all(sum(own) == size and (size <= limit or len(own) == 1) for (_, size), own in shards.items())
    assert {s for s, _ in shards} <= set(range(2 * len(rows)))


def test_written_shards_hold_all_rows(spark, odd):
    path = Scratch(spark, "test").path("shards")
    more = [(None, "no id", "en", "a", 1, 1, "x"), (3, "another text", "en", "a", 1, 1, "x")]
    more += [(77, "copied " * 20, "en", "b", 1, 1, "x")] * 200  # one row makes up most of the table
    docs = odd.unionByName(spark.createDataFrame(more, SCHEMA))
    sharding.write_shards(docs, path, 1000)
    assert Counter(map(tuple, spark.read.parquet(path).select("row.*").collect())) == Counter(map(tuple, docs.collect()))
    shards = defaultdict(list)
    for r in sharding.read_shards(spark, path).collect():
        shards[r.shard, r.shard_bytes].append(r.n_bytes)
    assert all(sum(own) == size and (size <= 1000 or len([n for n in own if n]) == 1) for (_, size), own in shards.items())


def test_archives_round_trip(spark):
    rows = [(5, "http://a/x y", "same"), (3, "http://b", "same"), (9, None, "same"), (4, "http://c", None), (8, "u", ""),
            (1, "v", "WARC/1.1\r\n\r\n\r\n\r\nWARC-Type: x"), (2, "é", "ünï\r\n"), (2, "é", "ünï\r\n"), (None, "n", "same")]
    path = Scratch(spark, "test").path("archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in warc.read_archives(spark, path).collect())
    first = {"same": 3, "": 4}
    expected = Counter()
    for page, _, html in rows:
        data, owner = (html or "").encode(), first.get(html or "", page)
        expected[page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                 "response" if owner == page else "revisit", None if owner == page else owner] += 1
    assert got == expected


def test_empty_tables_give_empty_results(spark, odd):
    docs = odd.filter("false")
    for result in (quality.clean_lines(docs), mixing.mix_sources(docs), packing.pack_documents(docs),
                   sharding.assign_shards(docs)):
        assert result.count() == 0
    scratch = Scratch(spark, "test")
    token_files.write_token_files(docs, scratch.path("tokens"))
    assert token_files.read_token_files(spark, scratch.path("tokens")).count() == 0
    warc.write_archives(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")),
                        scratch.path("pages"))
    assert warc.read_archives(spark, scratch.path("pages")).count() == 0

"""Suffix arrays and repeated passages against brute force, on texts drawn for
the test and on the small table."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from phasewise.llm import repeats, suffixes
from tests.conftest import data_dir


@pytest.mark.parametrize("letters, n", [(1, 50), (2, 400), (4, 3000), (200, 1000), (3, 2), (3, 1)])
def test_suffix_array(letters, n):
    text = np.random.default_rng(n).integers(0, letters, n).astype(np.uint8)
    raw = text.tobytes()
    order = suffixes.suffix_array(text, 2 * n)
    assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
    common = suffixes.common_prefixes(text, order, 20)
    for a, b in zip(order, order[1:]):
        k = 0
        while k < 20 and max(a, b) + k < n and raw[a + k] == raw[b + k]:
            k += 1
        assert common[b] == k


def brute_force(rows, width=50):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            w = data[i:i + width]
            first[w] = min(first.get(w, key), key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            if first[data[i:i + width]] < key:
                gone[i:i + width] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((key, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def drawn_rows():
    draw = np.random.default_rng(2)
    words = ["ab", "é", "the", "of", "Straße", "\n", "x" * 9, "日本", "and", "so"] + [f"w{i}" for i in range(300)]
    passages = [" ".join(draw.choice(words, int(n))) for n in draw.integers(5, 60, 25)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 500, "ab" * 100, "b" + "a" * 60 + "c"]
    for _ in range(150):
        parts = [" ".join(draw.choice(words, int(draw.integers(0, 30)))) if draw.random() < 0.5 else passages[draw.integers(25)]
                 for _ in range(int(draw.integers(1, 9)))]
        texts.append("".join(parts))
    texts += texts[20:30]
    order = draw.permutation(len(texts))
    return [(int(k) - 5, texts[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_matches_brute_force(spark, partitions):
    rows = drawn_rows()
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_bytes int").repartition(partitions)
    got = repeats.remove_repeats(table).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


@pytest.mark.parametrize("size", [60, 3000])
def test_anchors_with_many_parts_are_compared_by_window(spark, monkeypatch, size):
    """A passage that very many documents share fills no single suffix array."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", size)
    passage = "a passage that very many of the documents have in common, word for word. "
    rows = drawn_rows() + [(1000 + i, f"{i * 7919} before {passage * 2} after {i * 104729}") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = repeats.remove_repeats(table).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = pa.array(["".join(map(chr, np.random.default_rng(1).integers(97, 100, 3000)))])
    whole = repeats.anchored_runs(text, np.array([7]), 50)
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 100)
    cut = repeats.anchored_runs(text, np.array([7]), 50)
    anchors = [[(int(r["anchor"]), i) for r in runs for i in range(r["start"], r["stop"])] for runs in (whole, cut)]
    assert len(cut) > len(whole) and anchors[0] == anchors[1] and len(anchors[0]) == 2951


def test_small_table(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table_and_null_keys(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    table = spark.createDataFrame([(None, "z" * 80), (1, "z" * 80), (2, "z" * 80)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(table).collect()} == {None: 0, 1: 0, 2: 80}

"""Vector links against all cosines, on vectors drawn for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from phasewise.llm import embeddings
from phasewise.llm.shared import Scratch


def brute_force(rows, cosine=0.9):
    usable = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[i] = np.array(v, float) / np.linalg.norm(v)
    links = {i: {j for j, y in usable.items() if i != j and len(x) == len(y) and x @ y >= cosine} for i, x in usable.items()}
    found = {}
    for i in sorted(links):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in found:
                found[j] = i
                stack += links[j]
    return {i: (len(links.get(i, ())), found.get(i, i)) for i, _ in rows}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 64))
    rows = [(i, (centres[i % 60 if i % 3 else 0] + draw.normal(0, 0.18, 64)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]
    rows += [(500, None), (501, []), (502, [0.0] * 64), (503, [float("nan")] * 64), (504, [None] + [1.0] * 63),
             (505, [1.0, 2.0]), (506, [2.0, 4.0]), (507, [float("inf")] + [1.0] * 63), (508, rows[1][1]), (508, rows[1][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, links string").repartition(4)
    got = embeddings.link_vectors(table).collect()
    expected = brute_force([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows])
    assert len(got) == len(rows)
    wanted = sum(n for n, _ in expected.values())
    found = sum(n for n, _ in {r.vec_id: (r.n_links, 0) for r in got}.values())
    assert 0.97 * wanted <= found <= wanted
    assert all(r.n_links <= expected[r.vec_id][0] and r.kept == (r.vec_id == r.component_id) for r in got)
    assert np.mean([r.component_id == expected[r.vec_id][1] for r in got]) > 0.98


def test_batches_do_not_grow_with_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    monkeypatch.setattr(embeddings, "BATCH", 128)
    places = spark.range(1200).selectExpr("id", "8 as d", "0 as table", "if(id < 900, 0, id div 2) as bucket")
    rows = embeddings._tiled(places, Scratch(spark, "test")).collect()
    assert max(Counter(r.batch for r in rows).values()) <= 4 * 128
    assert len({(r.a, r.b) for r in rows if r.bucket == 0}) == 57 * 58 // 2


@pytest.mark.parametrize("d", [1, 2, 5, 64])
def test_turning_keeps_lengths(d):
    hasher = embeddings.CrossPolytope(d, 1, 1)
    x = np.zeros((3, hasher.size))
    x[:, :d] = np.random.default_rng(d).standard_normal((3, d))
    turned = hasher._turn(x, hasher.signs[0, 0]) / hasher.size**1.5
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(x, axis=1))


def test_empty_table(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

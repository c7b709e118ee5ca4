"""Hard negatives against every pair compared, with small lists and groups so
that walks end early and anchors need several scans."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from phasewise.llm import negatives


def brute_force(rows, is_anchor, at_least=80):
    """Scores of whole-number vectors, all against all."""
    good = [(k, str(lab), [math.floor(256 * float(x)) for x in v]) for k, lab, v in rows
            if k is not None and lab is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for k, lab, v in good:
        if not is_anchor(k):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, m, w in good if j != k and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == lab][:5]:
            hard = [(s, j) for s, j, m in scored if m != lab and at_least * -p <= 100 * -s <= 100 * -p][:5]
            out += [(k, positive, r, j, -p, -s) for r, (s, j) in enumerate(hard, 1)]
    return sorted(out)


def drawn_rows(seed: int, n: int, d: int = 6):
    """Made-up vectors around a few directions, a third of them one and the same."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(d)] for _ in range(4)]
    common = [rnd.gauss(0, 1) for _ in range(d)]
    rows = []
    for k in range(n):
        c = rnd.choice(centres)
        v = common if rnd.random() < 0.33 else [x + rnd.gauss(0, 0.2) for x in c]
        rows.append((k, rnd.randrange(3), [float(f"{x:.3f}") for x in v]))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(negatives, "MEMBERS", 5)
    monkeypatch.setattr(negatives, "GROUP_NUMBERS", 300)
    rows = drawn_rows(seed, 700)
    rows += [(1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, []), (1030, 1, [1.0, None] * 3), (1040, 2, [float("nan")] * 6),
             (1050, 2, [float("inf")] + [0.0] * 5), (None, 1, [1.0] * 6), (1060, 1, [0.0] * 6), (1070, 9, [2.0] * 6),
             (1080, 1, [1.0, 2.0]), (1081, 1, [1.0, 2.0]), (1082, 2, [1.0, 1.9])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(4)
    got = sorted(map(tuple, negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    want = brute_force(rows, lambda k: k % 10 == 0)
    assert len(want) > 500 and got == want


def test_stops_walking_early():
    """A tight cluster needs only the head of its list."""
    import numpy as np

    rng = np.random.default_rng(3)
    anchors = np.round(256 * (np.eye(8)[0] + rng.normal(0, 0.01, (4, 8))))
    others = np.round(256 * rng.normal(0, 0.3, (5000, 8)))
    near = np.round(256 * (np.eye(8)[0] + rng.normal(0, 0.01, (20, 8))))
    vectors = np.concatenate([others, near])
    (centre, width, members), = negatives.cluster(anchors)
    norms = np.linalg.norm(vectors, axis=1)
    angle = np.arccos(np.clip(vectors @ centre / norms, -1, 1))
    bounds = norms * np.cos(np.maximum(angle - width, 0))
    assert (bounds + 1e-6 >= (vectors @ anchors.T / np.linalg.norm(anchors, axis=1)).max(axis=1)).all()
    compared = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            compared.append(np.size(rows))
            return np.asarray(self)[rows]

    walkers = negatives.Walkers(members, np.arange(4) + 10_000, np.zeros(4), anchors, np.full((4, 1), -np.inf),
                                np.full((4, 1), np.inf), True, 5)
    order = np.argsort(-bounds)
    walkers.walk(bounds[order], order, np.arange(len(vectors)), np.zeros(len(vectors)), vectors.view(Counted))
    assert sum(compared) < len(vectors) / 4
    assert len(walkers.row) == 20


def test_repeated_rows_and_empty_table(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.85, 0.1]), (2, 2, [0.85, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = negatives.mine_negatives(table, F.col("vec_id") == 0).collect()
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got) == [(0, 1, 1, 2)] * 2 + [(0, 1, 2, 2)] * 2
    assert negatives.mine_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []

"""Similar documents against all pairs, on texts drawn for the test and on
the small table."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from phasewise.llm import jaccard
from tests.conftest import data_dir

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = [shingle_set(t) for _, t in rows]
    links = [[] for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                links[i].append(j)
                links[j].append(i)
    group = {}
    for i in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in group:
                group[j] = rows[i][0]
                stack += links[j]
    return sorted((k, len(s), group[i]) for i, ((k, _), s) in enumerate(zip(rows, sets)))


def drawn_rows():
    draw = np.random.default_rng(4)
    words = np.array([f"{a}{b}" for a in "Xyzwv" for b in range(400)])
    line = " ".join(draw.choice(words, 40))
    texts = [None, "", " \n", "a b", "A b", "b a", "one two three four five", "long " * 300, line]
    for size in (12, 60, 200):
        for _ in range(8):
            base = draw.choice(words, size)
            texts.append(" ".join(base))
            for _ in range(int(draw.integers(0, 25))):  # copies with a few words changed
                copy = base.copy()
                for at in draw.integers(0, size, int(draw.integers(0, 2 + size // 40))):
                    copy[at] = draw.choice(words)
                texts.append(" ".join(copy))
    texts += [line + " " + " ".join(draw.choice(words, int(n))) for n in draw.integers(2, 40, 60)]  # a shared passage
    order = draw.permutation(len(texts))
    return [(int(k), texts[i]) for k, i in enumerate(order)]


def test_matches_all_pairs(spark):
    rows = drawn_rows()
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n long, tokens string")
    assert sorted(map(tuple, jaccard.join_similar(table.repartition(4)).collect())) == all_pairs(rows)


def test_near_copies_around_the_size_from_which_tokens_are_sampled(spark):
    draw = np.random.default_rng(8)
    rows = []
    for size in range(60, 111):  # each text, and the same with one to a tenth more words
        words = [f"w{n}" for n in draw.integers(0, 10**9, size + size // 10)]
        rows += [(len(rows) + k, " ".join(words[:size + more])) for k, more in enumerate((0, 1, size // 10))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard.join_similar(table).collect())) == all_pairs(rows)


def test_batches_do_not_grow_with_a_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 16)
    rows = [(0, i, i if i < 1500 else 0, i < 1500) for i in range(1, 2001)]  # one block, most sets outside its main group
    rows += [(9000 + i // 2, 5000 + i, 5000 + i, i % 2 == 0) for i in range(200)]
    meet = spark.createDataFrame(rows, "main long, set long, group long, outside boolean")
    seekers, others = ([(r.batch, r.set) for r in side.collect()] for side in jaccard._tile_pairs(meet, len(rows)))
    assert max(Counter(b for b, _ in seekers).values()) <= 4 * 16
    assert max(Counter(b for b, _ in others).values()) <= 4 * 8 * 16
    batches = [defaultdict(set), defaultdict(set)]
    for own, side in zip(batches, (seekers, others), strict=True):
        for batch, name in side:
            own[name].add(batch)
    assert all(batches[0][a] & batches[1][b] for a in range(1, 1500, 7) for b in range(1, 2001, 11))


def test_small_table(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, jaccard.join_similar(docs).collect())) == all_pairs(rows)


@pytest.mark.parametrize("rows, expected", [
    ([], []),
    ([(2, "a b c"), (2, "a b c"), (1, "A B  c")], [(1, 1, 1), (2, 1, 1), (2, 1, 1)]),
])
def test_tiny_tables(spark, rows, expected):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard.join_similar(table).collect())) == expected


def test_comparisons_hold_no_token_that_one_set_has_alone(spark, monkeypatch):
    compared, links = [], jaccard._remaining_links
    monkeypatch.setattr(jaccard, "_remaining_links", lambda grouped, sets, *rest: compared.append(sets) or links(grouped, sets, *rest))
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (2, f"{text} x"), (2, f"{text} x"), (3, f"y {text}"), (4, None), (None, f"{text} z")]  # made up
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.component_id for r in found) == {1: 5, 4: 1}
    tokens = Counter(t for r in compared[0].collect() for t in r.tokens)
    assert len(tokens) == 36 and set(tokens.values()) == {4}

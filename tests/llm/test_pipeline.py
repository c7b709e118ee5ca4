"""The stages of the corpus pipeline on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def prose(seed, n):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, n, 12))


def test_stages_take_effect(spark, scratch_dir):
    passage = prose(99, 40)
    rows = [(i, prose(i, 120), "en", f"s{i % 3}") for i in range(30)]
    rows += [(50, rows[4][1], "en", "s1"), (51, rows[5][1] + "\nOne more line here.", "en", "s1")]
    rows += [(60, prose(60, 100) + "\n" + passage, "en", "s0"), (61, prose(61, 100) + "\n" + passage, "en", "s0")]
    rows += [(70, "too short", "en", "s2"), (71, None, "en", None), (72, "again " * 200, "en", "s2")]
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs, results = table, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert name == "packing" or docs.columns == table.columns
        results[name] = docs.collect()
    ids = {name: sorted({r.doc_id for r in own}) for name, own in results.items()}
    assert ids["line_quality"] == [*range(30), 50, 51, 60, 61]
    assert ids["near_duplicates"] == ids["repeated_passages"] == [*range(30), 60, 61]
    texts = {r.doc_id: r.text for r in results["repeated_passages"]}
    assert passage in texts[60] and passage not in texts[61]
    assert set(ids["packing"]) == set(ids["source_mix"]) <= set(ids["repeated_passages"])


def test_documents_without_an_id_stay(spark, scratch_dir):
    texts = {n: prose(200 + n, 120) for n in range(5)}
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (8, texts[3]), (8, texts[4])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).localCheckpoint()
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (8, texts[3]), (8, texts[4])])
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, left, scratch_dir).collect())
    # One source gives one and a half times its words: every document once, some twice.
    assert set(mixed) == {(r.doc_id, r.text) for r in left.collect()} and 6 <= mixed.total() <= 9

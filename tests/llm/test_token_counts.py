"""Token counts against the libraries' own encoding of every whole text."""

from __future__ import annotations

import os
import random

import pytest

from phasewise.llm import token_counts

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_library(name: str, texts: list[str]) -> list[int]:
    """Each text encoded whole and by itself."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path(name))
        return [len(model.encode(t)) for t in texts]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path(name))
    return [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def drawn_text(rnd: random.Random) -> str:
    """Made-up text of words, stops, white space of all kinds and symbols."""
    parts = ["word", "it's", "l'été", "Größe", " ", "  ", "\n", "\t ", "\x1c", " ", "　", ",", ".", "...", "'s", "'", "12", "3.5",
             "漢字", "。", "é", "🙂", "<|endoftext|>", "<|", "|>", "_", "a_b", "X" * 9, "\r\n", " ,", "、", "!"]
    return "".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.randrange(0, 120)))


@pytest.mark.parametrize("name", FILES)
def test_parts_add_up_to_the_whole_text(name, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 5)
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 64)
    import pyarrow as pa

    rnd = random.Random(11)
    texts = [drawn_text(rnd) for _ in range(400)]
    counter = token_counts.TokenCounter(path(name))
    if name != "word_bpe_49k.json":
        assert sum(len(list(counter.parts(t))) for t in texts) > 2 * len(texts)
    assert list(token_counts.count_lengths(counter, pa.array(texts))) == by_library(name, texts)


def test_counts_every_row(spark):
    long = "Ein langer Text, mit Wörtern. " * 20_000
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, "x"), (3, "", "x"), (None, "null key", "x"),
            (4, "<|endoftext|>", "x"), (5, long, "x"), (6, "y" * 70_000, "x"), (7, "word " * 512, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(token_counts.count_tokens(docs).collect(), key=str)
    counts = by_library(FILES[0], [t or "" for _, t, _ in rows])
    want = sorted([(k, len((t or "").encode()), n, n > 512) for (k, t, _), n in zip(rows, counts, strict=True)],
                  key=lambda r: str(r))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(docs.limit(0)).collect() == []

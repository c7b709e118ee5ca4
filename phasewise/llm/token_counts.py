"""Token counts of whole texts, without keeping any token ids.

Texts are encoded in batches of about equal size in bytes, whatever the number
of rows that makes. A long text is cut where the tokenizer would begin a new
token anyway, so that its parts can go to different batches and their counts
add up to the count of the whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters encoded in one call, and the length above which a text is cut.
BATCH_CHARS = 256 << 10
PART_CHARS = 32 << 10

#: A letter or digit before white space or a stop. Byte-level tokenizers end a
#: token there: no token holds both, and nothing after it changes the split.
_BYTE_LEVEL_END = re.compile(r"[^\W_](?=[ \n,.;:!?、。，])")

#: A space between letters or digits, which only ever leads a piece.
_WORD_END = re.compile(r"[^\W_](?= [^\W_])")


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does: ``tokenizers``
    for ``.json`` and ``sentencepiece`` for ``.model`` files, without begin,
    end or added special tokens.

    ``ends`` finds where a text may be cut, or is None where no cut is known to
    be safe; ``skip`` is the number of characters left out at a cut.
    """

    def __init__(self, path: str):
        self.ends: re.Pattern | None = None
        self.skip = 0
        if path.endswith(".model"):
            self._load_pieces(path)
        else:
            self._load_json(path)

    def _load_json(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens") or []
        if (parts.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space")
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or _BYTE_LEVEL_END.search(t["content"]) for t in added)):
            self.ends = _BYTE_LEVEL_END

    def _load_pieces(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        space = "▁"
        leads = all(space not in model.id_to_piece(i).lstrip(space) for i in range(model.get_piece_size()))
        if leads and model.encode("one two") == model.encode("one") + model.encode("two"):
            self.ends, self.skip = _WORD_END, 1

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts of about :data:`PART_CHARS`, cut where it is safe."""
        start = 0
        while self.ends and len(text) - start > 2 * PART_CHARS:
            found = self.ends.search(text, start + PART_CHARS)
            if not found:
                break
            yield text[start:found.end()]
            start = found.end() + self.skip
        yield text[start:] if start else text


_counters: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept for all tasks of this worker."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_lengths(counter: TokenCounter, texts: pa.Array) -> np.ndarray:
    """The number of tokens of every text; a null text has none."""
    counts = np.zeros(len(texts), np.int64)
    rows: list[int] = []
    parts: list[str] = []
    held = 0

    def count() -> None:
        np.add.at(counts, rows, counter.count(parts))
        rows.clear()
        parts.clear()

    for row, text in enumerate(texts):
        for part in counter.parts(text.as_py() or ""):
            if parts and held + len(part) > BATCH_CHARS:
                count()
                held = 0
            rows.append(row)
            parts.append(part)
            held += len(part)
    if parts:
        count()
    return counts


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 512,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many tokens every text has: ``key, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a file, by default ``byte_bpe_50k.json`` in the folder
    that ``TOKENIZER_DIR`` names. ``n_bytes`` is the text's length in UTF-8 and
    ``over_limit`` tells whether it has more than ``limit`` tokens. A string
    that stands for a special token counts as the library takes it by default.

    Whole texts count, with no truncation. A null or empty text has 0 tokens,
    repeated rows and null keys stay rows of their own, other columns are not
    read, and an empty table gives no rows. Nothing is shuffled, and a task
    holds the ids of one batch only, however long a text is.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    fields = [T.StructField(key, docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
              T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]
    key_type = to_arrow_type(fields[0].dataType)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            counts = count_lengths(counter, batch[1])
            yield pa.RecordBatch.from_arrays([
                batch[0].cast(key_type), pc.binary_length(batch[1]).fill_null(0).cast(pa.int64()),
                pa.array(counts), pa.array(counts > limit)], names=[f.name for f in fields])

    return docs.select(key, text).mapInArrow(count, T.StructType(fields))

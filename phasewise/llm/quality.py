"""Line-first cleaning: judge every line, remove the lines that fail, and
reject the documents that lose too much of their text that way."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from phasewise.llm.shared import byte_slices
from phasewise.llm.words import SPACES, SpanHasher, combine, text_bytes, window_hashes, word_spans

#: Last characters of a finished sentence, also before a closing quote or bracket.
SENTENCE_ENDS = ".!?:;\"')]}…。！？»”’"

#: Separators of menus and breadcrumbs.
MENU_MARKS = "|»›•→"

#: Phrases of notices that sites repeat on their pages.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the loss a document may suffer.

    ``open_line_words``: a line without sentence end fails below this many words.
    ``menu_marks``: a line fails with this many menu separators.
    ``notice_words``: a line with a boilerplate phrase fails up to this many words.
    ``max_lost``: share of a document's words that its failing lines may hold.
    """

    open_line_words: int = 4
    menu_marks: int = 3
    notice_words: int = 40
    max_lost: float = 0.5


_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1

STATISTICS = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_lines",
    "n_lost_words")] + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def _occurrences(data: bytes, phrase: bytes) -> Iterator[int]:
    at = data.find(phrase)
    while at >= 0:
        yield at
        at = data.find(phrase, at + 1)


def _mark_lines(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: bytes, marks, least: int = 1) -> None:
    counts = np.zeros(len(starts), np.int64)
    for mark in marks:
        mark = mark.encode()
        at = np.fromiter(_occurrences(data, mark), np.int64)
        line = np.searchsorted(starts, at, side="right") - 1
        np.add.at(counts, line[at + len(mark) <= ends[line]], 1)
    flags |= counts >= least


def judge_texts(texts: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The statistics of every text and the texts without their failing lines."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    starts, ends, owner = word_spans(data, offsets)
    spans = SpanHasher(data)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])

    def per_owner(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=n).astype(np.int64)

    n_words = per_owner(owner)
    code_points = ~SPACES[data] & ((data & 0xC0) != 0x80)

    at, windows = window_hashes(spans(starts, ends), owner, 5)
    _, which, counts = np.unique(combine(windows, owner[at]), return_inverse=True, return_counts=True)
    edges = np.zeros(len(starts) + 1, np.int64)
    repeated = at[counts[which] > 1]
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 5, -1)
    n_repeat = per_owner(owner[np.cumsum(edges[:-1]) > 0])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    stops = np.append(line_starts[1:], len(data))
    line_ends = np.where(data[stops - 1] == 10, stops - 1, stops) if len(stops) else stops
    first = np.searchsorted(starts, line_starts)
    line_words = np.searchsorted(starts, stops) - first
    full = line_words > 0
    lines = combine(spans(line_starts[full], line_ends[full]), line_owner[full])
    n_dup = per_owner(line_owner[full]) - per_owner(line_owner[full][np.unique(lines, return_index=True)[1]])

    raw = data.tobytes()
    last = ends[np.maximum(first + line_words - 1, 0)] if len(ends) else np.zeros(len(line_starts), np.int64)
    closed = np.zeros(len(line_starts), bool)
    for mark in SENTENCE_ENDS:
        code = np.frombuffer(mark.encode(), np.uint8)
        fits = last >= len(code)
        match = fits.copy()
        for k in range(len(code)):
            match[fits] &= data[last[fits] - len(code) + k] == code[k]
        closed |= match
    failed = ~closed & (line_words < rules.open_line_words)
    notice = np.zeros(len(line_starts), bool)
    _mark_lines(failed, line_starts, line_ends, raw, MENU_MARKS, rules.menu_marks)
    _mark_lines(notice, line_starts, line_ends, raw.lower(), BOILERPLATE)
    failed |= notice & (line_words <= rules.notice_words)
    failed &= full
    n_lost = np.bincount(line_owner[failed], weights=line_words[failed], minlength=n).astype(np.int64)

    base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    columns = {
        "n_words": n_words, "word_chars": per_text(code_points), "n_symbols": per_text(_SYMBOLS[data]),
        "n_dup_lines": n_dup, "n_repeat_words": n_repeat, "n_removed_lines": per_owner(line_owner[failed]),
        "n_lost_words": n_lost, "base_failed": base_failed,
        "kept": ~base_failed & (n_lost <= rules.max_lost * n_words),
    }
    cleaned = texts
    if failed.any():
        cleaned = texts.to_pylist()
        for text in np.unique(line_owner[failed]):
            own = np.flatnonzero((line_owner == text) & ~failed) if n == 1 else np.arange(
                *np.searchsorted(line_owner, [text, text + 1]))
            cleaned[text] = b"\n".join(
                raw[line_starts[i]:line_ends[i]] for i in own if not failed[i]).decode()
        cleaned = pa.array(cleaned, texts.type)
    return columns, cleaned


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """``docs`` with the failing lines taken out of ``text``, and the columns
    of :data:`STATISTICS` about the original text.

    One row per input row, repeated rows included. A null text has no words,
    stays null and fails; so does an empty one. Input columns named like a
    statistic are replaced. Nothing is shuffled, and memory follows the
    longest single text.
    """
    names = {f.name.lower() for f in STATISTICS}
    kept_columns = [c for c in docs.columns if c.lower() not in names]
    source = docs.select(*[f"`{c}`" for c in kept_columns])
    schema = T.StructType([*source.schema.fields, *STATISTICS.fields])

    def clean(batches):
        for batch in byte_slices(batches, text):
            columns, cleaned = judge_texts(batch[text], rules)
            batch = batch.set_column(batch.schema.get_field_index(text), text, cleaned)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(columns[f.name]) for f in STATISTICS)],
                names=[*batch.schema.names, *STATISTICS.names])

    return source.mapInArrow(clean, schema)

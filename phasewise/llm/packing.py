"""Pack documents into training sequences of a fixed length, online.

Each document goes to the fill level at which the sum of squares of the number
of open sequences per level grows least. That keeps the levels evenly used, so
that later documents find a sequence they fill exactly. Only the count of open
sequences per level is looked at, not the sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from phasewise.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


class LevelPacker:
    """Places pieces of up to ``size`` tokens into sequences.

    ``levels[h]`` counts the open sequences that hold ``h`` tokens. ``place``
    returns the sequence and the offset in it.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.sequences = 0

    def _new(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def place(self, length: int) -> tuple[int, int]:
        if length == self.size:
            return self._new(), 0
        # Moving a sequence from level h to h + length changes the sum of
        # squares by 2 * (levels[h + length] - levels[h] + 1); a full sequence
        # no longer counts, and a new one was on no level before.
        after = self.levels[length:]
        growth = 2 * (after - self.levels[:self.size - length + 1]) + 2
        growth[self.size - length] = 1 - 2 * self.levels[self.size - length]
        growth[self.levels[:self.size - length + 1] == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * after[0] + 1
        level = int(np.argmin(growth))
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence = self._new()
        if level + length < self.size:
            self.levels[level + length] += 1
            self.open[level + length].append(sequence)
        return sequence, level


def _cut_anew(pieces: list[tuple], numbers: list[int], size: int):
    """Sequences made of all ``pieces`` in a row: full ones first, then some
    whose lengths are powers of two, which need no padding."""
    rest = sum(len(piece[-1]) // 4 for piece in pieces)
    sequence, room = [], 0
    for key, start, total, ids in pieces:
        while ids:
            room = room or (size if rest >= size else 1 << (rest.bit_length() - 1))
            part = ids[:4 * room]
            sequence.append((key, start, total, part))
            taken = len(part) // 4
            ids, start, room, rest = ids[4 * room:], start + taken, room - taken, rest - taken
            if not room:
                yield numbers.pop(), sequence
                sequence = []


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
                   end: int = END_OF_TEXT, key: str = "doc_id", text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents and their places in sequences of ``size``
    tokens: ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset``,
    and the token ``ids`` themselves if ``with_ids``.

    A document is its tokens and the id ``end``. What is longer than ``size``
    is cut into full sequences and a rest, and the rest is packed. Each
    partition packs its own documents as they come, with no shuffle; at its
    end, the sequences still open are cut together, so at most a handful of
    short ones remain, of 1, 2, 4, ... tokens. Sequence ids are unique over
    partitions, and a task that runs again gives them again. A null or empty
    text is only the end id. Rows that repeat a key are packed each by itself.
    An empty table gives no pieces. A task holds only the sequences that are
    not full.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    path = tokenizer or tokenizer_file()
    fields = [T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    types = [to_arrow_type(f.dataType) for f in fields]
    names = [f.name for f in fields]

    def pack(batches):
        encode, tail = encoder(path).encode, np.uint32(end).tobytes()
        packer, begun = LevelPacker(size), {}
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def finish(sequence: int, pieces: list[tuple]) -> None:
            offset = 0
            for name, start, total, ids in pieces:
                row = (name, start, len(ids) // 4, zlib.crc32(ids), total, first + sequence, offset)
                rows.append(row + (np.frombuffer(ids, np.int32),) * with_ids)
                offset += len(ids) // 4

        def flush():
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)
            rows.clear()
            return batch

        for batch in batches:
            for name, value in zip(batch[key].to_pylist(), batch[text].to_pylist(), strict=True):
                ids = encode(value or "") + tail
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start:4 * (start + size)]
                    sequence, offset = packer.place(len(part) // 4)
                    begun.setdefault(sequence, []).append((name, start, total, part))
                    if offset + len(part) // 4 == size:
                        finish(sequence, begun.pop(sequence))
                if len(rows) >= 10_000:
                    yield flush()
        # A new number for each sequence cut: there may be more short ones than were open.
        numbers = list(range(packer.sequences + len(begun) + size.bit_length(), packer.sequences, -1))
        for sequence, pieces in _cut_anew([p for own in begun.values() for p in own], numbers, size):
            finish(sequence, pieces)
        yield flush()

    return docs.select(key, text).mapInArrow(pack, T.StructType(fields))

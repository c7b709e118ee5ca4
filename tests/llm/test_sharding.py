"""The directory of shards against one built row by row, and empty tables."""

from __future__ import annotations

import random

import pytest

from phasewise.llm import sharding
from phasewise.llm.shared import Scratch


def brute_force(rows, limit, depth=0, prefix=0):
    size = sum(b for _, b in rows)
    if size <= limit or len({h for h, _ in rows}) == 1:
        return [(depth, prefix, size)]
    halves = [[r for r in rows if r[0] >> (63 - depth) & 1 == bit] for bit in (0, 1)]
    return [s for bit in (0, 1) for s in brute_force(halves[bit], limit, depth + 1, 2 * prefix + bit)]


@pytest.mark.parametrize("limit", [40, 700, 10**6])
def test_only_shards_above_the_limit_split(spark, limit):
    draw = random.Random(limit)
    hashes = [draw.randrange(-2**63, 2**63) for _ in range(60)] + [(7 << 50) + draw.randrange(1 << 30) for _ in range(40)]
    rows = [(h, draw.choice([0, 1, 9, 50])) for h in hashes for _ in range(draw.choice([1, 1, 3]))]
    got = sharding.shard_directory(spark.createDataFrame(rows, "hash long, bytes long"), limit)
    assert got == brute_force([(h % 2**64, b) for h, b in rows], limit)


def test_an_empty_table_is_written_and_read(spark):
    path = Scratch(spark, "test").path("shards")
    sharding.write_shards(spark.createDataFrame([], "doc_id long, text string, shard int"), path)
    got = sharding.read_shards(spark, path)
    assert got.columns == ["doc_id", "n_bytes", "shard", "depth", "shard_bytes"] and got.count() == 0

"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from phasewise.llm import conversations
from phasewise.llm.edit_tables import BLANK, REPEATED, SOUND, TRUNCATED, BlockTables

SPACE = " \t\n\v\f\r"


def cheapest(rows: list[tuple[str, int]]) -> tuple[int, str, str]:
    """Cost, edits and roles of the first repair by cost, then edits; every
    order of edits is tried, cheapest first, and judged by its roles alone."""
    ahead = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, at, roles = heapq.heappop(ahead)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if (at, roles[:1] == "s", roles[-1:], cost) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[:1] == "s", roles[-1:], cost))
        for who in "ua":
            heapq.heappush(ahead, (cost + 2, audit + "I", at, roles + who))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(ahead, (cost + 3, audit + "D", at + 1, roles))
            if fault in (SOUND, TRUNCATED):
                extra = fault == TRUNCATED
                heapq.heappush(ahead, (cost + extra, audit + "K", at + 1, roles + (role or "?")[0]))
                for who in "ua":
                    heapq.heappush(ahead, (cost + 2 + extra, audit + "R", at + 1, roles + who))


def coded(rows: list[tuple[str, int]]) -> bytes:
    return bytes(4 * fault + "suax".index(role) for role, fault in rows)


@pytest.mark.parametrize("block", [1, 2, 4])
def test_tables_find_the_first_cheapest_edits(block):
    tables = BlockTables(block)
    symbols = [*itertools.product("suax", (SOUND, TRUNCATED)), ("u", BLANK), ("s", REPEATED)]
    every = [rows for n in range(4) for rows in itertools.product(symbols, repeat=n)]
    rnd = random.Random(block)
    every += [tuple(rnd.choices(symbols, [4, 1, 9, 2, 9, 2, 1, 1, 1, 1], k=rnd.randrange(4, 14))) for _ in range(600)]
    for rows in every:
        assert tables.repair(coded(rows)) == cheapest(list(rows))[:2], rows


def brute_report(rows: list[tuple]) -> tuple:
    """Faults and repair of one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "",
                                       hashlib.md5((r[2] or "").encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        text = text or ""
        bare = text.strip(SPACE)
        faults.append(BLANK if not bare else REPEATED if (role, text) in seen else SOUND if bare[-1] in ".!?" else TRUNCATED)
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [((a[1] or "?")[:1] + (b[1] or "?")[:1]) for a, b in zip(rows, rows[1:])]
    cost, audit, roles = cheapest([((role or "?")[0] if (role or "?")[0] in "sua" else "x", f)
                                   for (_, role, _), f in zip(rows, faults, strict=True)])
    left, out = iter(rows), []
    speakers = iter({"s": "system", "u": "user", "a": "assistant"}[r] for r in roles)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            speaker = next(speakers)
            out.append(f"{row[1] if edit == 'K' else speaker}:{row[2]}")
    return (gaps, *(faults.count(f) for f in (BLANK, REPEATED, TRUNCATED)), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversations, "TURNS", 3)
    rnd = random.Random(4)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rnd.randrange(1, 12)):
            for _ in range(rnd.choice([1, 1, 1, 1, 2, 3])):
                rows.append((conv, rnd.choice([turn, turn, turn + 5, None]), rnd.choice(["user", "assistant"] * 6 + ["system", "tool", "", None]),
                             rnd.choice(["Hello.", "Why?", "Yes! \n", "cut off", " \t", "", None, "a.b", "Ünï. ", "x" * 50 + "."])))
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(300)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, position int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(turns).collect()}
    by_conv: dict = {}
    for conv, *row in rows:
        by_conv.setdefault(conv, []).append(tuple(row))
    assert got == {conv: brute_report(own) for conv, own in by_conv.items()}
    assert conversations.repair_report(turns.limit(0)).collect() == []


def test_repaired_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", ""), (1, 3, "assistant", "Hello."), (1, 4, "user", "And?"),
            (2, 0, "assistant", " ")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = conversations.apply_repairs(turns, conversations.find_repairs(turns)).collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi.", "K"), (1, 2, "assistant", "Hello.", "K"),
        (1, 3, "user", "And?", "K"), (1, 4, "assistant", "", "I")]

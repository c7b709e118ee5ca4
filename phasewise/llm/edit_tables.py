"""Cheapest repair of a conversation's roles, by tables of whole blocks.

A conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing. Its rows become codes, and edits change them:

====== ==== =====================================================
letter cost edit
====== ==== =====================================================
``K``  0    keep the row
``R``  2    keep its text, but give it to the user or assistant
``D``  3    delete the row, the only way out for blank and repeated ones
``I``  2    insert an empty turn of the user or assistant
====== ==== =====================================================

A truncated row that stays costs 1 more. How much the rest of a conversation
still costs depends only on what came last: nothing, the system, the user or
the assistant. These four costs never lie far apart, so once the least is taken
off, few different vectors occur. For each of them and each block of
:data:`BLOCK` codes a table holds the vector before the block and the cost
taken off. Blocks are looked up from the end to the start; then the edits are
read from the start, block by block, the alphabetically first one wherever
several are cheapest.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np

BLOCK = 4
ROLES = "sua"  # of all other roles only the edits matter
SOUND, BLANK, REPEATED, TRUNCATED = range(4)

#: A row's code as a character: its role, then its fault.
FIRST_CODE = ord("0")
CODES = 16

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # after an inserted or reassigned turn
_KEEP = ({0: _SYSTEM, 1: _USER}, {1: _USER}, {2: _ASSISTANT}, {1: _USER})
_AT_END = ("", "II", "I", "")

Vector = tuple[int, int, int, int]


def _options(state: int, code: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of every edit that uses up a row."""
    fault, role = code >> 2, code & 3
    options = [("D", 3, state)]
    if fault in (SOUND, TRUNCATED):
        extra = int(fault == TRUNCATED)
        if role in _KEEP[state]:
            options.append(("K", extra, _KEEP[state][role]))
        options.append(("R", 2 + extra, _NEXT[state]))
    return options


@cache
def _before(after: Vector, code: int) -> tuple[Vector, int]:
    """Costs before a row, given those after it: the vector, and what was taken off."""
    costs = [min(cost + after[to] for _, cost, to in _options(state, code)) for state in range(4)]
    for _ in range(3):  # inserted turns may follow each other
        costs = [min(costs[state], 2 + costs[_NEXT[state]]) for state in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs), least


class BlockTables:
    """Transitions of all vectors that occur, for every block of codes."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        self.vectors: list[Vector] = [tuple(2 * len(s) for s in _AT_END)]
        numbers = {self.vectors[0]: 0}
        steps, costs = [], []
        for vector in self.vectors:  # grows until no new vector turns up
            found = [_before(vector, code) for code in range(CODES)]
            for before, _ in found:
                if before not in numbers:
                    numbers[before] = len(self.vectors)
                    self.vectors.append(before)
            steps.append([numbers[before] for before, _ in found])
            costs.append([cost for _, cost in found])
        self.step, self.step_cost = np.array(steps, np.int16), np.array(costs, np.int16)
        self._edits: dict[tuple[int, bytes, int], tuple[str, int]] = {}

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Vector before a whole block and cost taken off, by vector after it and block."""
        to, cost = self.step, self.step_cost
        for _ in range(self.block - 1):
            n = len(self.vectors)
            first = np.arange(CODES)[None, :, None]
            cost = (cost[:, None, :] + self.step_cost[to[:, None, :], first]).reshape(n, -1)
            to = self.step[to[:, None, :], first].reshape(n, -1)
        return to, cost

    def _read(self, after: int, codes: bytes, state: int) -> tuple[str, int]:
        """Edits of one block entered in ``state``, and the state it leaves.

        The costs inside the block are worked out again from those after it,
        so that every cheapest edit is known at every row.
        """
        known = self._edits.get((after, codes, state))
        if known:
            return known
        key, inner, total = (after, codes, state), [self.vectors[after]], [0]
        for code in reversed(codes):
            vector, least = _before(inner[-1], code)
            inner.append(vector)
            total.append(total[-1] + least)
        rest = [[c + t for c in vector] for vector, t in zip(reversed(inner), reversed(total), strict=True)]
        letters, at = [], 0
        while at < len(codes):
            edits = [(letter, cost + rest[at + 1][to], to, 1) for letter, cost, to in _options(state, codes[at])]
            edits.append(("I", 2 + rest[at][_NEXT[state]], _NEXT[state], 0))
            letter, _, state, used = min(e for e in edits if e[1] == rest[at][state])
            letters.append(letter)
            at += used
        self._edits[key] = "".join(letters), state
        return self._edits[key]

    def _over(self, after: int, codes: bytes) -> tuple[int, int]:
        """The vector before a block, and the cost taken off on the way."""
        if len(codes) == self.block:
            number = 0
            for code in codes:
                number = number * CODES + code
            to, cost = self.whole
            return int(to[after, number]), int(cost[after, number])
        total = 0
        for code in reversed(codes):
            total += int(self.step_cost[after, code])
            after = int(self.step[after, code])
        return after, total

    def repair(self, codes: bytes) -> tuple[int, str]:
        """Cost and edits of the cheapest repair, of equals the alphabetically first."""
        head = len(codes) % self.block  # a shorter first block
        blocks = [codes[:head]] * (head > 0) + [codes[i:i + self.block] for i in range(head, len(codes), self.block)]
        vector, cost, after = 0, 0, []
        for block in reversed(blocks):
            after.append(vector)
            vector, least = self._over(vector, block)
            cost += least
        state, letters = _NOTHING, []
        for block, own in zip(blocks, reversed(after), strict=True):
            edits, state = self._read(own, block, state)
            letters.append(edits)
        return cost + self.vectors[vector][_NOTHING], "".join(letters) + _AT_END[state]


@cache
def block_tables() -> BlockTables:
    """The tables, built once for all tasks of a worker."""
    return BlockTables()

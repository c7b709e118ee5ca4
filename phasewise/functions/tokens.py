"""List-column helpers.

A phase lists its access patterns and jobs as arrays of string tokens.  The
stored count decides whether a list is read at all: when the count is 0 the
list is treated as empty whatever it holds (an empty list, a ``-1``
placeholder or null).  Tokens are exact strings and repeats are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_tokens(list_col: str, count_col: str) -> Column:
    """The tokens of ``list_col``, or an empty array when ``count_col`` is 0 or the list is null."""
    return F.when(F.col(count_col) != 0, F.coalesce(F.col(list_col), F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))


def token_set(list_col: str) -> Column:
    """The distinct tokens of a list in ascending order, nulls left out; null for a null list."""
    return F.array_sort(F.array_distinct(F.filter(F.col(list_col), lambda t: t.isNotNull())))


def split_tokens(text: Column) -> Column:
    """Split a comma-separated field into tokens, dropping every empty token."""
    return F.array_remove(F.split(text, ",", -1), "")


def first_token(list_col: str) -> Column:
    """The first token of a list, null when the list is null or empty."""
    return F.get(F.col(list_col), 0)


def _wanted_literal(wanted: Iterable[str]) -> Column:
    return F.array(*[F.lit(str(w)) for w in wanted])


def contains_all_tokens(list_col: str, wanted: Iterable[str]) -> Column:
    """True when the list holds every wanted token as a whole token, in any order.

    A null list matches nothing.  ``10`` does not match ``1``: tokens are
    compared as whole strings.
    """
    wanted = list(wanted)
    return F.coalesce(F.size(F.array_except(_wanted_literal(wanted), F.col(list_col))) == 0, F.lit(False)) \
        & F.col(list_col).isNotNull()


def validate_wanted(wanted: Iterable[str], what: str = "wanted") -> list[str]:
    """Check a wanted-token list: non-empty, no repeats, no negative ids."""
    tokens = [str(w) for w in wanted]
    if not tokens:
        raise ValueError(f"{what} must name at least one token")
    if len(set(tokens)) != len(tokens):
        raise ValueError(f"{what} repeats a token: {tokens}")
    if any(t.startswith("-") for t in tokens):
        raise ValueError(f"{what} holds a negative id: {tokens}")
    return tokens

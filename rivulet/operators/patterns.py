"""Two-step event patterns over an ordered sequence."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.sequence import ordered_scan


def next_match(events: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
               first: Callable[[dict[str, Column]], Column],
               then: Callable[[dict[str, Column]], Column]) -> DataFrame:
    """Pairs of consecutive events where the first satisfies ``first`` and the
    next satisfies ``then`` (strict adjacency, overlapping matches allowed).

    The predicates receive ``{column: Column}`` of their event. With no keys
    the whole table is one sequence; it is scanned in chunks, so the global
    order does not funnel through one task. Returns the previous event's
    columns prefixed ``first_`` and the current one's prefixed ``next_``.
    """
    lags = {f"first_{c}": c for c in columns}
    scanned = ordered_scan(events, keys, [order], lags=lags)
    prev = {c: F.col(f"first_{c}") for c in columns}
    cur = {c: F.col(c) for c in columns}
    matched = scanned.where(F.col(f"first_{order}").isNotNull() & first(prev) & then(cur))
    return matched.select(*keys, *[F.col(f"first_{c}") for c in columns],
                          *[F.col(c).alias(f"next_{c}") for c in columns])

"""Column expressions on the words of a text, shared by the corpus operators."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the control characters tab to carriage return separate words.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The maximal runs of non-space characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def unit_draw(*seeded: Column) -> Column:
    """A number in [0, 1) that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(*seeded), 11) / F.lit(float(1 << 53))

"""Composite keys and labels built from several fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_null(value: Column) -> Column:
    """``value`` as text, with a missing value written ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def join_key(separator: str, *parts: Column) -> Column:
    """Parts joined by ``separator``; a null part is written ``null``."""
    return F.concat_ws(separator, *[text_or_null(p) for p in parts])


def visit_key(visit_date: Column, page_id: Column) -> Column:
    """The ``date_page`` key under which per-page visit figures are stored."""
    return join_key("_", visit_date, page_id)


def parity_label(user_id: Column) -> Column:
    """``even`` or ``odd`` by the number in ``user:<number>``; null for any other id."""
    even = F.substring(user_id, -1, 1).isin("0", "2", "4", "6", "8")
    return F.when(user_id.rlike(r"\Auser:[0-9]+\z"), F.when(even, "even").otherwise("odd"))

"""Fixed-size batches over an ordered record sequence."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.sequence import Running, ordered_scan


def place_items(df: DataFrame, order: Sequence[str | Column], items: str) -> DataFrame:
    """Add ``_end``: how many elements the arrays in ``items`` hold up to and with this row, in ``order``."""
    return ordered_scan(df, [], order, running=[Running("_end", "sum", F.size(items))])


def threshold_batches(df: DataFrame, order: Sequence[str | Column], size: int, items: str) -> DataFrame:
    """Cut the elements of the arrays in ``items``, taken in ``order``, into batches of ``size``.

    Only the rows are brought into order, not their elements. Each element becomes a row with the other
    columns, its place in the array (``pos``), the element (``item``), ``batch_no`` (its place among all
    elements div ``size``) and ``released``: true for batches of ``size``; the last, shorter one is pending.
    Rows that come from :func:`place_items` are not brought into order again.
    """
    placed = df if "_end" in df.columns else place_items(df, order, items)
    total = df.agg(F.sum(F.size(items))).first()[0] or 0
    place = F.col("_end") - F.size(items) + F.col("pos")
    return (placed.select("*", F.posexplode(items).alias("pos", "item"))
            .withColumns({"batch_no": F.floor(place / size).cast("bigint"), "released": place < total // size * size})
            .drop("_end", items))

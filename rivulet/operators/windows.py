"""Count windows, fixed event-time windows and late-row detection."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.sequence import Running, ordered_scan


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  value: str, size: int) -> DataFrame:
    """Per key, consecutive groups of ``size`` rows in ``order``.

    Returns ``keys, window_no (1-based), total, rows`` for full groups only;
    an incomplete tail is never emitted.
    """
    positioned = ordered_scan(df, keys, order, position="_pos")
    return (positioned.withColumn("window_no", F.floor(F.col("_pos") / size).cast("bigint") + 1)
            .groupBy(*keys, "window_no")
            .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") == size))


def window_start(ms: Column, width_ms: int) -> Column:
    """Start instant of the aligned ``width_ms`` window holding ``ms``."""
    return F.timestamp_millis(F.floor(ms / F.lit(width_ms)).cast("bigint") * F.lit(width_ms))


def flag_late(df: DataFrame, arrival: str, event: str, allowance_ms: int,
              flag: str = "late") -> DataFrame:
    """Mark rows that arrive behind the event-time watermark.

    The watermark of a row is the greatest ``event`` among rows with a strictly
    smaller ``arrival``, minus ``allowance_ms``; a row is late when its
    ``event`` is below it. Computed as a distributed running maximum.
    """
    scanned = ordered_scan(df, [], [arrival],
                           running=[Running("_seen_max", "max", F.col(event), "before")])
    return (scanned.withColumn(flag, F.coalesce(
                F.col(event) < F.col("_seen_max") - F.lit(allowance_ms), F.lit(False)))
            .drop("_seen_max"))

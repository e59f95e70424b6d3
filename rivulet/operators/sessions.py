"""Gap-based sessions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.sequence import Running, ordered_scan


def assign_sessions(df: DataFrame, keys: Sequence[str], time: str, gap_ms: int,
                    tie: Sequence[str] = (), latest: dict[str, Column] | None = None) -> DataFrame:
    """Add ``session_start``: a session starts at a key's first row and at every
    row more than ``gap_ms`` after the previous one (a gap of exactly
    ``gap_ms`` continues the session). ``latest`` adds values of earlier rows
    as in :func:`rivulet.operators.sequence.ordered_scan`."""
    opens = F.col("_prev_t").isNull() | (F.col(time) - F.col("_prev_t") > gap_ms)
    return ordered_scan(df, keys, [time, *tie], lags={"_prev_t": time}, latest=latest,
                        running=[Running("session_start", "max", F.when(opens, F.col(time)))]).drop("_prev_t")

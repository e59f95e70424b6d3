"""Joins: one-shot pairing and versioned rule lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.sequence import Running, ordered_scan


def merge_sides(left: DataFrame, right: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Both inputs in one form: ``_key``, the ``order`` columns, the side (0 or 1), and the record as ``_l`` or ``_r``."""
    records = [side.select(F.struct(*side.columns)).schema[0].dataType for side in (left, right)]

    def tagged(side: DataFrame, number: int) -> DataFrame:
        record = F.struct(*side.columns)
        return side.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_ord_{c}") for c in order], F.lit(number).alias("_side"),
                           *[(record if i == number else F.lit(None).cast(kind)).alias(name)
                             for i, (name, kind) in enumerate(zip(("_l", "_r"), records))])

    return tagged(left, 0).unionByName(tagged(right, 1))


def pair_sides(merged: DataFrame, order: Sequence[str], ahead: Sequence[str] = ()) -> DataFrame:
    """Records of :func:`merge_sides` with what they meet: ``l`` and ``r`` (one of them null without a pair).

    ``ahead`` names columns that come before ``order``. Adds ``paired``, true for the later record of a pair, and
    ``newest``, true for the key's last record, which waits if it is not paired.

    Cut each key's sequence into maximal runs of alternating sides: every
    second row of a run pairs with the row before it.
    """
    seq = [*ahead, f"_ord_{order[0]}", "_side", *[f"_ord_{c}" for c in order[1:]]]
    turn = F.col("_prev_side").isNull() | (F.col("_prev_side") == F.col("_side"))
    scanned = ordered_scan(merged, ["_key"], seq, position="_pos",
                           lags={"_prev_side": "_side", "_prev_l": "_l", "_prev_r": "_r"}, leads={"_next_side": "_side"},
                           running=[Running("_start", "max", F.when(turn, F.col("_pos")))])
    paired = ((F.col("_pos") - F.col("_start")) % 2) == 1
    return scanned.select(
        *merged.columns, paired.alias("paired"), F.col("_next_side").isNull().alias("newest"),
        F.coalesce("_l", F.when(paired, F.col("_prev_l"))).alias("l"), F.coalesce("_r", F.when(paired, F.col("_prev_r"))).alias("r"))


def pair_once(left: DataFrame, right: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Pair left and right records per key as a two-input stream would.

    Both inputs carry ``key`` and the ``order`` columns; rows from both are
    merged into one arrival order (``order``, with left before right on ties).
    A key holds at most one waiting record. An arriving record pairs with a
    waiting record of the other side, consuming it; otherwise it waits,
    replacing any waiting record of its own side.

    Returns ``key``, ``l`` and ``r`` (structs of the two records).
    """
    return pair_sides(merge_sides(left, right, key, order), order).where("paired").select(F.col("_key").alias(key), "l", "r")


def latest_version_before(events: DataFrame, versions: DataFrame, event_key: Column,
                          event_time: Column, version_key: str, version_time: str,
                          version_order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """As-of lookup: for each event, the version of its key in effect at its time.

    The version in effect is the one with the greatest ``version_time`` not
    after the event time, ties to the greatest ``version_order``. Versions are
    gathered per key into a sorted array and joined to the events on the key
    alone, and each event finds its place in the array by binary search, so no
    event is ever paired with several versions. Versions without a time are
    never in effect.
    Adds ``_version`` (a struct of ``payload``, or null) to ``events``.
    """
    per_key = (versions.where(F.col(version_time).isNotNull()).groupBy(F.col(version_key).alias("_vk"))
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col(version_time).alias("_vt"),
                   *[F.col(c).alias(f"_vo{i}") for i, c in enumerate(version_order)],
                   *[F.col(c) for c in payload]))).alias("_versions")))
    joined = (events.withColumn("_ek", event_key).withColumn("_et", event_time)
              .join(per_key, F.col("_ek") == F.col("_vk"), "left"))
    # The number of versions at or before the event, built up from its highest binary digit.
    digits = F.sequence(F.floor(F.log2(F.size("_versions"))).cast("int"), F.lit(0), F.lit(-1))

    def further(count: Column, digit: Column) -> Column:
        more = count + F.call_function("shiftleft", F.lit(1), digit)
        return F.when((more <= F.size("_versions")) & (F.get("_versions", more - 1)["_vt"] <= F.col("_et")), more).otherwise(count)
    joined = joined.withColumn("_count", F.aggregate(digits, F.lit(0), further))
    chosen = F.get("_versions", F.col("_count") - 1)
    return (joined.withColumn("_version", F.when(F.col("_count") > 0, F.struct(*[chosen[c].alias(c) for c in payload])))
            .drop("_ek", "_et", "_vk", "_versions", "_count"))

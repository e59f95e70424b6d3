"""Deduplication: first row per key, and first sightings with an expiring memory."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.latest import earliest_per_key
from rivulet.operators.sequence import Running, ordered_scan
from rivulet.session import checkpoint_root, store


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the smallest in ``order`` (nulls first).

    Idempotent and order-free: applying it to its own output, or to the union
    of any split of the input processed separately, gives the same table.
    """
    return earliest_per_key(df, [key], order)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_with_ttl(df: DataFrame, key: str, time: str, ttl_ms: int,
                  tie_order: Sequence[str]) -> DataFrame:
    """Keep the first sighting of each key, forgetting it ``ttl_ms`` after a kept row.

    Per key, in ``time`` order, a row is kept when nothing was kept before or
    its time is at least ``ttl_ms`` after the last kept row; dropped rows do not
    extend the memory. Rows with equal key and time are taken in
    ``tie_order`` (nulls first), so at most the first of them is kept.

    The kept times form a chain ``t0 = first``, ``t(i+1) = next(t(i))`` with
    ``next(t)`` the first time at or after ``t + ttl_ms``. ``next`` comes from
    one distributed scan; the chain is then followed by pointer doubling, so
    ``log2`` of the longest chain joins replace a sequential walk and no key
    is ever gathered into one task. Keys whose times span less than
    ``ttl_ms`` keep just their first row; only the rows of the others are
    brought together by time.
    """
    columns = df.columns
    df = df.where(F.col(time).isNotNull())
    firsts = first_per_key(df, key, [time, *tie_order]).select(*columns)
    spans = df.groupBy(key).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    long_keys = store(spans.where(F.col("_hi") - F.col("_lo") >= ttl_ms)
                      .select(F.struct(F.col(key)).alias("_k"), "_lo", "_hi"), "long-keys")

    longest = long_keys.agg(F.max(F.floor((F.col("_hi") - F.col("_lo")) / ttl_ms) + 1)).first()[0]
    kept = firsts
    if longest:
        # One candidate row per (key, time): pre-aggregates copies before any walk.
        held = df.withColumn("_k", F.struct(F.col(key))).join(long_keys.select("_k"), "_k", "left_semi")
        candidates = store(earliest_per_key(held, ["_k", time], tie_order, ["_k", *columns]), "long-key-rows")
        points = candidates.select("_k", F.col(time).alias("_t"))
        probes = points.select("_k", (F.col("_t") + F.lit(ttl_ms)).alias("_s"),
                               F.lit(0).alias("_kind"), F.col("_t").alias("_src"))
        data = points.select("_k", F.col("_t").alias("_s"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("bigint").alias("_src"))
        # Scanning times downwards, the running minimum of data times seen so
        # far is, at a probe, the first data time at or after it.
        scanned = ordered_scan(probes.unionByName(data), ["_k"], [-F.col("_s"), -F.col("_kind")],
                               running=[Running("_next", "min",
                                                F.when(F.col("_kind") == 1, F.col("_s")), "rows")])
        jump = _materialize(scanned.where(F.col("_kind") == 0)
                            .select("_k", F.col("_src").alias("_t"), F.col("_next").alias("_p")))
        reached = long_keys.select("_k", F.col("_lo").alias("_t"))
        # After r rounds every kept row within 2**r - 1 hops of the first is
        # reached; a chain holds at most ``longest`` kept rows.
        rounds = max(1, math.ceil(math.log2(longest)))
        for step in range(rounds):
            hop = (reached.join(jump, ["_k", "_t"]).where(F.col("_p").isNotNull())
                   .select("_k", F.col("_p").alias("_t")))
            reached = reached.unionByName(hop).distinct()
            if step + 1 < rounds:
                reached = _materialize(reached)
            if step + 1 < rounds:
                a, b = jump.alias("a"), jump.alias("b")
                jump = _materialize(
                    a.join(b, (F.col("a._k") == F.col("b._k")) & (F.col("a._p") == F.col("b._t")), "left")
                    .select(F.col("a._k").alias("_k"), F.col("a._t").alias("_t"),
                            F.col("b._p").alias("_p")))
        later = reached.join(long_keys.select("_k", F.col("_lo").alias("_t")), ["_k", "_t"], "left_anti")
        kept = firsts.unionByName(candidates.withColumn("_t", F.col(time)).join(later, ["_k", "_t"], "left_semi")
                                  .select(*columns))
    return kept

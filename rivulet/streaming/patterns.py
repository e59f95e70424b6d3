"""Event patterns on a stream whose rows arrive out of order."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.patterns import next_match
from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog, Snapshot


def run_next_match(events: DataFrame, order: str, columns: Sequence[str], first: Callable[[dict[str, Column]], Column],
                   then: Callable[[dict[str, Column]], Column], allowance: int, out_dir: str,
                   available_now: bool = True) -> DataFrame:
    """Pairs of consecutive events of a stream, as :func:`rivulet.operators.patterns.next_match` finds them.

    An event may arrive after others whose ``order`` is up to ``allowance`` greater. So events wait until one has
    arrived that is further ahead; then they are compared in order, starting with the last one compared before. The
    waiting events and that one are kept across restarts. Events that come later still are stored in
    ``late`` and take no part.

    Returns the pairs found so far and those among the waiting events as they stand now.
    """
    spark, schema = events.sparkSession, events.withColumn("compared", F.lit(True)).schema
    match = lambda rows: next_match(rows, [], order, columns, first, then)
    waiting = Snapshot(spark, f"{out_dir}/waiting", schema)
    found = BatchLog(spark, f"{out_dir}/found", events.select(
        *[F.col(c).alias(f"{place}_{c}") for place in ("first", "next") for c in columns]).schema)
    late = BatchLog(spark, f"{out_dir}/late", events.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        held = waiting.read(before=batch_id)
        seen = held.unionByName(batch.withColumn("compared", F.lit(False)))
        reached, start = seen.agg(F.max(order), F.max(F.when(F.col("compared"), F.col(order)))).first()
        in_time = F.lit(True) if start is None else F.col("compared") | (F.col(order) > start)
        late.write(batch_id, seen.where(~in_time).drop("compared"))
        ready = F.lit(False) if reached is None else F.col(order) <= reached - allowance
        line = seen.where(in_time & (ready | F.col("compared")))
        found.write(batch_id, match(line))
        last = line.orderBy(F.desc(order)).limit(1).withColumn("compared", F.lit(True))
        waiting.write(batch_id, seen.where(in_time & ~ready & ~F.col("compared")).unionByName(last))

    run_query(events.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return found.read().unionByName(match(waiting.read()))

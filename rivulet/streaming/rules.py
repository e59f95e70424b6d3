"""Rules for a stream of events: from a stream of their own, or loaded whole again at intervals."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog, KeyedTable, Snapshot


def run_rule_updates(rules: DataFrame, key: str, out_dir: str, available_now: bool = True) -> KeyedTable:
    """Keep every version that a stream of rules brings, one for each ``key``, and return their table."""
    table = KeyedTable(rules.sparkSession, f"{out_dir}/rules", [key], rules.schema)
    run_query(rules.writeStream.foreachBatch(each_batch(lambda batch, batch_id: table.merge(batch_id, batch.dropDuplicates([key])))),
              f"{out_dir}/rules_checkpoint", available_now, "10 seconds")
    return table


def run_with_rules(events: DataFrame, time: str, rules: KeyedTable, apply: Callable[[DataFrame, DataFrame], DataFrame],
                   allowance: int, out_dir: str, available_now: bool = True) -> DataFrame:
    """``apply(events, rules)`` for a stream of events, with the rules that have arrived by then.

    A rule may arrive after events that it concerns. So events wait until one has arrived whose ``time`` is more
    than ``allowance`` greater; the waiting ones are kept across restarts. Returns the results so far and those
    of the waiting events as the rules stand now.
    """
    spark = events.sparkSession
    waiting = Snapshot(spark, f"{out_dir}/waiting", events.schema)
    done = BatchLog(spark, f"{out_dir}/done", apply(
        spark.createDataFrame([], events.schema), spark.createDataFrame([], rules.schema)).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = waiting.read(before=batch_id).unionByName(batch)
        newest = seen.agg(F.max(time)).first()[0]
        ready = F.lit(False) if newest is None else F.coalesce(F.col(time) < newest - allowance, F.lit(True))
        done.write(batch_id, apply(seen.where(ready), rules.read()))
        waiting.write(batch_id, seen.where(~ready))

    run_query(events.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return done.read().unionByName(apply(waiting.read(), rules.read()))


def run_with_reloads(events: DataFrame, time: str, load: Callable[[], DataFrame], interval: int,
                     apply: Callable[[DataFrame, DataFrame], DataFrame], out_dir: str, available_now: bool = True) -> DataFrame:
    """``apply(events, rules)`` for a stream of events, with all rules loaded again once per ``interval`` of event time.

    The first micro-batch with an event of a later interval than the last load calls ``load`` and stores what it
    returns; the others take the stored rules, also after a restart. A micro-batch that is run again finds the
    rules that it had. ``apply`` picks the versions in effect, as one load may serve events of several intervals.
    """
    spark = events.sparkSession
    loads = Snapshot(spark, f"{out_dir}/rules", load().withColumn("_interval", F.lit(0).cast("long")).schema)
    done = BatchLog(spark, f"{out_dir}/done", apply(spark.createDataFrame([], events.schema), load().limit(0)).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.floor(F.col(time) / interval))).first()[0]
        last = loads.read(before=batch_id).agg(F.max("_interval")).first()[0]
        if newest is not None and (last is None or newest > last):
            loads.write(batch_id, load().withColumn("_interval", F.lit(newest).cast("long")))
        done.write(batch_id, apply(batch, loads.read(before=batch_id + 1).drop("_interval")))

    run_query(events.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return done.read()

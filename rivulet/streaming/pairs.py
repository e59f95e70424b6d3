"""One-shot pairing of two streams, with the waiting records kept across restarts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import merge_sides, pair_sides
from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog, KeyedTable


def run_pair_once(left: DataFrame, right: DataFrame, key: str, order: Sequence[str], out_dir: str,
                  available_now: bool = True) -> DataFrame:
    """Pair the records of two streams as :func:`rivulet.operators.joins.pair_once` does, micro-batch by micro-batch.

    A record that waits is kept in a table with one row per key, which a micro-batch reads as it found it,
    also when it runs again; ``order`` holds within a micro-batch. Keys with many records are
    split over tasks like in the batch operator. Returns the pairs so far: ``_key``, ``l`` and ``r``.
    """
    merged = merge_sides(left, right, key, order)
    spark, schema = merged.sparkSession, merged.schema
    waiting = KeyedTable(spark, f"{out_dir}/waiting", ["_key"], schema)
    pairs = BatchLog(spark, f"{out_dir}/pairs", merged.select("_key", F.col("_l").alias("l"), F.col("_r").alias("r")).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        held = waiting.read_near(batch, batch_id).join(batch.select("_key").distinct(), "_key", "left_semi")
        arrived = batch.withColumn("_new", F.lit(1)).unionByName(held.withColumn("_new", F.lit(0)))
        met = pair_sides(arrived, order, ahead=["_new"]).persist()
        pairs.write(batch_id, met.where("paired").select("_key", "l", "r"))
        waiting.merge(batch_id, met.where("newest").select(*schema.names, "paired"), removed="paired")
        met.unpersist()

    run_query(merged.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return pairs.read()

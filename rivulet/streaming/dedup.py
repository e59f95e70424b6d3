"""First sightings on a stream, with a memory that expires."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.dedup import keep_with_ttl
from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog, KeyedTable


def run_dedup_ttl(rows: DataFrame, key: str, time: str, ttl_ms: int, tie_order: Sequence[str], out_dir: str,
                  available_now: bool = True) -> DataFrame:
    """Keep the first sighting of each key of a stream, and forget it ``ttl_ms`` after a kept row.

    The memory is a table with the time of each key's last kept row. Rows come in the order of ``time`` but for
    those of one micro-batch, so a key whose time is ``ttl_ms`` behind the newest row can be dropped from it: the
    memory holds the keys of the last ``ttl_ms`` only. Returns the rows kept so far.
    """
    spark = rows.sparkSession
    memory = KeyedTable(spark, f"{out_dir}/memory", [key], rows.select(key, time).schema)
    log = BatchLog(spark, f"{out_dir}/kept", rows.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        both = batch.withColumn("_new", F.lit(1)).unionByName(
            memory.read_near(batch, batch_id).withColumn("_new", F.lit(0)), allowMissingColumns=True)
        kept = keep_with_ttl(both, key, time, ttl_ms, ["_new", *tie_order]).persist()
        log.write(batch_id, kept.where("_new = 1").drop("_new"))
        newest = batch.agg(F.max(time)).first()[0]
        last = kept.groupBy(key).agg(F.max(time).alias(time)).persist()
        memory.merge(batch_id, last, expired=F.col(time) <= F.lit(newest) - ttl_ms)
        last.unpersist()
        kept.unpersist()

    run_query(rows.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "1 minute")
    return log.read()

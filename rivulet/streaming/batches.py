"""Release of records in batches of a fixed size, with the remainder kept across restarts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.batches import place_items, threshold_batches
from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog, Snapshot


def run_threshold_batches(rows: DataFrame, order: Sequence[str], size: int, items: str, out_dir: str,
                          available_now: bool = True) -> DataFrame:
    """Release the elements of the arrays in ``items`` of a stream's rows in batches of exactly ``size``.

    A micro-batch puts its elements, rows in ``order``, behind those that were left over, releases what fills
    batches, and stores the rest with the number of the next batch. Batch numbers go on across restarts, and a
    micro-batch that runs again releases the same batches under the same numbers, which are stored once.

    Returns all elements so far like :func:`rivulet.operators.batches.threshold_batches`; fewer than ``size``
    of them are not released.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c != items]
    schema = rows.select(*columns, F.lit(0).alias("pos"), F.get(items, F.lit(0)).alias("item"),
                         F.lit(0).cast("long").alias("batch_no"), F.lit(True).alias("released")).schema
    done, pending = BatchLog(spark, f"{out_dir}/released", schema), Snapshot(spark, f"{out_dir}/pending", schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        held = pending.read(before=batch_id)
        # The row without `released` holds the next batch's number.
        number = held.where("released IS NULL").select("batch_no").first()
        following = number[0] if number else 0
        left = held.where("released IS NOT NULL").select(*columns, F.array("item").alias(items), F.col("pos").alias("_first"))
        waiting = batch.withColumn("_first", F.lit(0)).withColumn("_new", F.lit(1)).unionByName(left.withColumn("_new", F.lit(0)))
        # Rows are far fewer than their elements, so the rows are what is kept for the two tables.
        by = ["_new", *order, "_first"]
        placed = place_items(waiting, by, items).persist()
        cut = threshold_batches(placed, by, size, items).select(
            *columns, (F.col("_first") + F.col("pos")).alias("pos"), "item",
            (F.col("batch_no") + following).alias("batch_no"), "released")
        done.write(batch_id, cut.where("released"))
        following += (placed.agg(F.max("_end")).first()[0] or 0) // size
        pending.write(batch_id, cut.where("NOT released").unionByName(
            spark.createDataFrame([(following,)], "batch_no long"), allowMissingColumns=True))
        placed.unpersist()

    run_query(rows.writeStream.foreachBatch(each_batch(write)), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return done.read().unionByName(pending.read().where("released IS NOT NULL"))

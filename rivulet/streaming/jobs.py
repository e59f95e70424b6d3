"""Streaming forms of the jobs.

Each ``run_*`` function starts a checkpointed query over a folder of Parquet
files (new files are new input) and, by default, processes what is available
and stops, so it can be scheduled; restarting with the same checkpoint resumes
where the last committed micro-batch ended. Key-value outputs are merged into a
stored table with one version per micro-batch, so replays are harmless and
reading the current values (:func:`store_state`) takes no longer after many batches.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.keys import parity_label, visit_key
from rivulet.functions.text import tokens
from rivulet.streaming.tables import KeyedTable

# Tasks that share the writing of one day of the visit history.
FILES_PER_DAY = 8


def stream_folder(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def each_batch(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with the batch computed once however often it is used."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _upsert_batches(spark: SparkSession, store_dir: str, keys: Sequence[str]):
    table = KeyedTable(spark, store_dir, keys)
    return each_batch(lambda batch, batch_id: table.merge(batch_id, batch))


def store_state(spark: SparkSession, store_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current content of a key-value store written by the ``run_*`` jobs."""
    return KeyedTable(spark, store_dir, keys).read()


def run_query(query_builder, checkpoint: str, available_now: bool, processing_time: str | None):
    """Start a query that resumes from ``checkpoint``; wait for it if it only takes what is available now."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_unique_visitors(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Exact distinct users per ``date_page`` key, set in the store as they change.

    Distinct (date, page, user) triples are remembered in state, so a
    redelivered visit adds nothing; each micro-batch sets the changed counts.
    """
    schema = spark.read.parquet(source).schema
    visits = stream_folder(spark, source, schema)
    counts = (visits.dropDuplicates(["visit_date", "page_id", "user_id"])
              .groupBy("visit_date", "page_id").agg(F.count("user_id").alias("uv"))
              .select(visit_key(F.col("visit_date"), F.col("page_id")).alias("visit_key"),
                      "visit_date", "page_id", "uv"))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["visit_key"])),
                     checkpoint, available_now, "10 seconds")


def run_page_views(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                   available_now: bool = True):
    """Page views per app id from app-hit messages, set in the store per batch.

    The offsets of consumed files and the running counts are committed together
    in the checkpoint, so after a stop the job neither loses nor recounts a
    message; the store is replaced per key, so a replayed batch changes nothing.
    """
    schema = spark.read.parquet(source).schema
    hits = stream_folder(spark, source, schema).where((F.col("topic") == "app-hits") & F.col("value").isNotNull())
    counts = hits.groupBy(F.col("value").alias("app_id")).agg(F.count(F.lit(1)).alias("views"))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["app_id"])),
                     checkpoint, available_now, "1 minute")


def run_visit_history(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                      available_now: bool = True):
    """Append every visit to a Parquet table in folders by visit date.

    The file sink records committed files in its own log, so across stops and
    restarts every input row is in the table exactly once.
    """
    schema = spark.read.parquet(source).schema
    # Folders go by a copy of the date, since an empty date would read back as null; a few tasks write each folder.
    visits = (stream_folder(spark, source, schema).withColumn("visit_day", F.col("visit_date"))
              .repartition("visit_day", F.pmod(F.xxhash64("visit_id"), F.lit(FILES_PER_DAY))))
    return run_query(visits.writeStream.format("parquet").partitionBy("visit_day").option("path", table_dir),
                     checkpoint, available_now, "1 minute")


def run_user_groups(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                    labels: Sequence[str] = ("even", "odd"), available_now: bool = True):
    """Deliver the visits of even and of odd user numbers to a folder each.

    The folders are ``label=even`` and ``label=odd`` below ``out_dir``, written in
    one pass; the file sink's log keeps every row there once across restarts.
    """
    visits = stream_folder(spark, source, schema).withColumn("label", parity_label(F.col("user_id")))
    return run_query(visits.where(F.col("label").isin(*labels)).writeStream.format("parquet")
                .partitionBy("label").option("path", out_dir), checkpoint, available_now, "1 minute")


def run_word_counts(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                    mode: str = "keep_case", available_now: bool = True):
    """Running word counts over arriving text lines, set per token in the store."""
    schema = spark.read.parquet(source).schema
    lines = stream_folder(spark, source, schema)
    counts = (lines.select(F.explode(tokens(F.col("line"), mode)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["word"])),
                     checkpoint, available_now, "10 seconds")


def run_hourly_page_views(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Distinct visits per page and event-time hour; late rows still count.

    Visit ids already seen in a (window, page) are remembered, so redeliveries
    count once; the changed window counts are set in the store per batch.
    """
    schema = spark.read.parquet(source).schema
    visits = stream_folder(spark, source, schema)
    start = F.floor(F.col("event_ms") / 3_600_000).cast("bigint") * 3_600_000
    counts = (visits.withColumn("_start", start)
              .dropDuplicates(["_start", "page_id", "visit_id"])
              .groupBy("_start", "page_id").agg(F.count(F.lit(1)).alias("views"))
              .select(F.timestamp_millis("_start").alias("window_start"),
                      F.timestamp_millis(F.col("_start") + 3_600_000).alias("window_end"), "page_id", "views"))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["window_start", "page_id"])),
                     checkpoint, available_now, "1 minute")


def run_event_time_windows(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           allowance: str = "10 seconds", available_now: bool = True):
    """Visits per app in one-minute event-time windows, appended when closed.

    Spark's watermark trails the greatest event time of earlier micro-batches
    by ``allowance``; rows behind it are dropped and closed windows are
    written once. (The batch job applies the same rule per row.)
    """
    schema = spark.read.parquet(source).schema
    visits = stream_folder(spark, source, schema).withColumn("event_ts", F.timestamp_millis("event_ms"))
    counts = (visits.withWatermark("event_ts", allowance)
              .groupBy("app_id", F.window("event_ts", "1 minute"))
              .agg(F.count(F.lit(1)).alias("views"))
              .select("app_id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "views"))
    return run_query(counts.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                     checkpoint, available_now, "1 minute")


def run_sliding_word_count(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                           available_now: bool = True):
    """Comma-separated words in 2-second windows sliding every second."""
    schema = spark.read.parquet(source).schema
    lines = stream_folder(spark, source, schema)
    counts = (lines.select(F.timestamp_millis("ts_ms").alias("ts"),
                           F.explode(tokens(F.col("line"), "comma")).alias("word"))
              .groupBy(F.window("ts", "2 seconds", "1 second"), "word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "word", "count"))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["window_start", "word"])),
                     checkpoint, available_now, "10 seconds")


def run_host_usage_per_minute(spark: SparkSession, source: str, store_dir: str, checkpoint: str,
                              available_now: bool = True):
    """Count, mean and maximum used percentage per host and event-time minute."""
    schema = spark.read.parquet(source).schema
    points = stream_folder(spark, source, schema)
    host = F.try_element_at(F.col("tags"), F.lit("host_ip"))
    pct = F.try_element_at(F.col("fields"), F.lit("usedPercent"))
    counts = (points.select(host.alias("host_ip"), F.timestamp_millis(
                  F.floor(F.col("ts_ms") / 60_000).cast("bigint") * 60_000).alias("window_start"), pct.alias("pct"))
              .where(F.col("host_ip").isNotNull() & F.col("pct").isNotNull())
              .groupBy("host_ip", "window_start")
              .agg(F.count(F.lit(1)).alias("points"), F.avg("pct").alias("avg_pct"), F.max("pct").alias("max_pct")))
    return run_query(counts.writeStream.outputMode("update")
                     .foreachBatch(_upsert_batches(spark, store_dir, ["host_ip", "window_start"])),
                     checkpoint, available_now, "1 minute")

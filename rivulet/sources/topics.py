"""Topic messages: stored broker records and live topic readers."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import read_table

MESSAGE_COLUMNS = ["topic", "kpartition", "koffset", "kts", "kkey", "value"]


def stored_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Messages kept in the ``topic_messages`` table, optionally of one topic."""
    df = read_table(spark, data_dir, "topic_messages")
    return df.where(F.col("topic") == topic) if topic is not None else df


def replay_from_offsets(messages: DataFrame, topic: str,
                        start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Messages of ``topic`` from a start position, with their coordinates.

    ``start`` is ``earliest`` (everything stored), ``latest`` (nothing stored;
    only later messages would follow) or ``{partition: offset}``, where
    unlisted partitions start at the earliest offset. The filter on partition
    and offset reaches the Parquet scan.
    """
    df = messages.where(F.col("topic") == topic)
    if start == "latest":
        df = df.where(F.lit(False))
    elif isinstance(start, Mapping):
        cond = F.lit(True)
        for partition, offset in start.items():
            cond = cond & ((F.col("kpartition") != partition) | (F.col("koffset") >= offset))
        df = df.where(cond)
    elif start != "earliest":
        raise ValueError(f"unknown start position {start!r}")
    return df.select("topic", "kpartition", "koffset", "kts", "value")


def kafka_offsets_option(topic: str, start: str | Mapping[int, int]) -> str:
    """The ``startingOffsets`` option of Spark's Kafka source for ``start``."""
    import json

    if isinstance(start, Mapping):
        return json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    return start


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               start: str | Mapping[int, int] = "earliest", stream: bool = True) -> DataFrame:
    """Read a Kafka topic with the same columns as the stored messages.

    Consumed offsets are committed with the query checkpoint (streams) so a
    restart continues where the last committed batch ended. Needs the Kafka
    connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", kafka_offsets_option(topic, start))
           .load())
    return raw.select(F.col("topic"), F.col("partition").alias("kpartition"),
                      F.col("offset").alias("koffset"), F.col("timestamp").alias("kts"),
                      F.col("key").cast("string").alias("kkey"),
                      F.col("value").cast("string").alias("value"))

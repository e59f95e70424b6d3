"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_students(spark: SparkSession, url: str, table: str, properties: dict,
                  partitions: int = 8) -> DataFrame:
    """Read a student table once, split on its id range; a NULL age reads as 0."""
    bounds = (spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b",
                              properties=properties).first())
    df = spark.read.jdbc(url, table, column="id", lowerBound=bounds["lo"] or 0,
                         upperBound=(bounds["hi"] or 0) + 1, numPartitions=partitions,
                         properties=properties)
    return df.withColumn("age", F.coalesce(F.col("age"), F.lit(0)))


def append_rows(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Plain inserts (no upsert) in JDBC batches from every partition."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)

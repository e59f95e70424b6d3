"""Ingest that writes accepted and rejected rows in one pass, each input row once."""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sift import Sifted
from rivulet.streaming.jobs import run_query, stream_folder


def table_source(data_dir: str, name: str) -> str:
    """Table ``name`` as a source for streams. It is a pattern, because they take single files only by one."""
    return os.path.join(data_dir, f"{{{name}}}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stream of the rows of table ``name``: those stored now, then those of files that arrive later."""
    path = table_source(data_dir, name)
    return stream_folder(spark, path, spark.read.parquet(path).schema)


def run_ingest(sifted: Sifted, out_dir: str, checkpoint: str, available_now: bool = True) -> Sifted:
    """Write a stream's accepted and rejected rows below ``out_dir`` and return what is stored there.

    Both go into one table, in folders ``outcome=accepted`` and ``outcome=rejected``. The file sink's log names
    the files of every micro-batch, so one that is run again after a failure leaves neither a row twice nor
    an accepted row without its batch's rejects.
    """
    outcome = F.when(F.col("accepted").isNotNull(), "accepted").otherwise("rejected")
    stored = sifted.frame.withColumn("outcome", outcome)
    run_query(stored.writeStream.format("parquet").partitionBy("outcome").option("path", out_dir),
              checkpoint, available_now, "1 minute")
    return stored_ingest(sifted, out_dir)


def stored_ingest(sifted: Sifted, out_dir: str) -> Sifted:
    """What :func:`run_ingest` has stored so far; each side reads its own folder only."""
    schema = sifted.frame.withColumn("outcome", F.lit("")).schema
    return Sifted(sifted.frame.sparkSession.read.schema(schema).parquet(out_dir))


def ingest_table(spark: SparkSession, data_dir: str, name: str, sift: Callable[[DataFrame], Sifted],
                 work_dir: str) -> Sifted:
    """Sift table ``name`` into ``work_dir``; with the same folder, later calls take new files only."""
    return run_ingest(sift(stream_table(spark, data_dir, name)), f"{work_dir}/rows", f"{work_dir}/checkpoint")


def stream_accepted(sifted: Sifted, out_dir: str) -> DataFrame:
    """The accepted rows that :func:`run_ingest` stores, as a stream for a job that follows it."""
    schema = sifted.frame.withColumn("outcome", F.lit("")).schema
    return Sifted(sifted.frame.sparkSession.readStream.schema(schema).parquet(out_dir)).rows

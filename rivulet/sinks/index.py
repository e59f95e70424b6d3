"""Search-index delivery: bulk writes from the executors and failure routing."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import store
from rivulet.streaming.jobs import each_batch, run_query
from rivulet.streaming.tables import BatchLog

# What the client reports after a write that succeeded.
SUCCESSES = ("created", "updated")
REJECTED = "rejected_execution"   # the node's queue was full
TIMEOUT = "socket_timeout"
IO_ERROR = "io_error"
# An I/O error with this text means the client gave up retrying.
MAX_RETRY_TIMEOUT_TEXT = "max retry timeout"


def failure_action(outcome: Column, message: Column) -> Column:
    """What to do about a failed write: ``retry`` when it was rejected, ``drop`` after a timeout or exhausted
    retries, and else ``fail``."""
    dropped = (outcome == TIMEOUT) | ((outcome == IO_ERROR) & F.coalesce(message, F.lit("")).contains(MAX_RETRY_TIMEOUT_TEXT))
    return F.when(outcome == REJECTED, "retry").when(dropped, "drop").otherwise("fail")


def _succeeded(outcome: Column) -> Column:
    return F.coalesce(outcome.isin(*SUCCESSES), F.lit(False))


def route_failures(reports: DataFrame) -> DataFrame:
    """The failed writes among ``reports`` (``outcome``, ``message``), each with its ``action``."""
    return reports.where(~_succeeded(F.col("outcome"))).withColumn("action", failure_action(F.col("outcome"), F.col("message")))


def index_documents(docs: DataFrame, client_factory: Callable[[], object], attempts: int = 5, bulk_size: int = 500) -> DataFrame:
    """Write ``index_name, doc_id, source`` rows to a search index and return how each of them ended.

    ``client_factory()`` is called in every task and must return an object whose ``bulk(actions)`` returns an
    ``(outcome, message)`` for each action. Rejected documents are sent again, up to ``attempts`` times in all.
    Documents carry their ids, so that one sent twice, by a repeated task, is there once.

    The result has one row per document: ``attempt`` (the last one), ``outcome``, ``message`` and ``action``, which
    is ``delivered``, ``drop``, ``fail`` or, after the last attempt, ``give up``. All but the first are dead letters.
    """
    columns = ["index_name", "doc_id", "source"]

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for frame in frames:
            for start in range(0, len(frame), bulk_size):
                part = frame.iloc[start:start + bulk_size]
                reports = client.bulk([{"_index": i, "_id": d, "_source": s} for i, d, s in part[columns].itertuples(index=False)])
                yield part.assign(outcome=[r[0] for r in reports], message=[r[1] for r in reports])

    waiting, ended = docs.select(*columns), []
    for attempt in range(1, attempts + 1):
        # Stored, because to look at the reports again must not send the documents again.
        sent = store(waiting.select(*columns).mapInPandas(send, "index_name string, doc_id string, source string, outcome string, message string"),
                     "index_writes")
        action = F.when(_succeeded(F.col("outcome")), "delivered").otherwise(failure_action(F.col("outcome"), F.col("message")))
        routed = sent.select(*columns, F.lit(attempt).alias("attempt"), "outcome", "message", action.alias("action"))
        ended.append(routed.where("action <> 'retry'"))
        waiting = routed.where("action = 'retry'")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, [*ended, waiting.withColumn("action", F.lit("give up"))])


def run_index_delivery(docs: DataFrame, client_factory: Callable[[], object], out_dir: str, attempts: int = 5,
                       available_now: bool = True) -> DataFrame:
    """Index the documents of a stream; returns how each ended, dead letters included, as stored in ``out_dir``."""
    schema = docs.select("index_name", "doc_id", "source", F.lit(0).alias("attempt"), *[
        F.lit("").alias(c) for c in ("outcome", "message", "action")]).schema
    log = BatchLog(docs.sparkSession, f"{out_dir}/outcomes", schema)
    write = each_batch(lambda batch, batch_id: log.write(batch_id, index_documents(batch, client_factory, attempts)))
    run_query(docs.writeStream.foreachBatch(write), f"{out_dir}/checkpoint", available_now, "10 seconds")
    return log.read()

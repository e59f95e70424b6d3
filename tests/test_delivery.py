"""Delivery to outside stores, for which stand-ins that keep files take the place."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.sinks.index import run_index_delivery
from rivulet.sinks.kv import write_list
from rivulet.sinks.staged import StagedSink
from rivulet.streaming.jobs import stream_folder
from tests.fake_stores import Index, ListStore, StagedStore


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="rivulet-delivery-")


def test_published_rows_come_once_although_a_delivery_is_repeated(spark, work):
    spark.dataSource.register(StagedSink)
    rows = spark.range(3000).withColumn("v", F.lit("x"))

    def deliver(name):
        (rows.repartition(3).write.format("staged").mode("append").option("client", "tests.fake_stores:StagedStore")
         .option("folder", work).option("delivery", name).save())

    with pytest.raises(Exception, match="lost connection"):
        deliver("first")
    assert StagedStore({"folder": work}).rows() == []
    deliver("first")
    deliver("first")
    assert StagedStore({"folder": work}).rows() == [(n, "x") for n in range(3000)]


def test_stream_publishes_each_batch_once(spark, work):
    spark.dataSource.register(StagedSink)
    open(f"{work}/failed", "w").close()   # the store works from the start
    for part, checkpoint in ((0, "a"), (1, "a"), (2, "b")):   # the last run has lost its checkpoint and starts again
        if part < 2:
            spark.range(part * 10, part * 10 + 10).write.parquet(f"{work}/in/p{part}")
        query = (stream_folder(spark, f"{work}/in/*", spark.range(0).schema, max_files=100).writeStream.format("staged")
                 .option("client", "tests.fake_stores:StagedStore").option("folder", work)
                 .option("checkpointLocation", f"{work}/{checkpoint}").trigger(availableNow=True).start())
        query.awaitTermination()
        if part < 2:
            assert StagedStore({"folder": work}).rows() == [(n,) for n in range(part * 10 + 10)]
    assert StagedStore({"folder": work}).rows() == [(n,) for n in range(20)]


def test_lists_keep_their_order_under_parallel_and_repeated_delivery(spark, work):
    rows = spark.range(900).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("k"), "id")
    from rivulet.operators.sequence import ordered_scan

    numbered = ordered_scan(rows, ["k"], ["id"], position="n").withColumn("v", F.col("id").cast("string"))
    for part in (numbered.where("n < 200"), numbered.where("n < 250").repartition(7), numbered.repartition(5)):
        write_list(part, lambda: ListStore(work), "k", "n", "v")
    want = {"a": [str(n) for n in range(900) if n % 3 == 0], "b": [str(n) for n in range(900) if n % 3]}
    assert ListStore(work).lists() == {k: v[::-1] for k, v in want.items()}


def test_every_document_is_delivered_or_a_dead_letter(spark, work):
    schema = "index_name string, doc_id string, source string"
    words = {7: "late", 8: "odd", 9: "busy"}
    docs = [("student", str(n), f"{words.get(n, 'fine')} {n}") for n in range(200)]
    spark.createDataFrame(docs, schema).write.parquet(f"{work}/in/p0")
    stream = stream_folder(spark, f"{work}/in/*", spark.createDataFrame([], schema).schema)
    ended = run_index_delivery(stream, lambda: Index(f"{work}/index"), f"{work}/out", attempts=12).collect()
    actions = {r["doc_id"]: r["action"] for r in ended}
    assert len(ended) == len(actions) == 200
    assert {d: a for d, a in actions.items() if a != "delivered"} == {"7": "drop", "8": "fail", "9": "give up"}
    assert Index(f"{work}/index").documents() == {d: s for _, d, s in docs if actions[d] == "delivered"}
    assert max(r["attempt"] for r in ended) == 12

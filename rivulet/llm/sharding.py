"""Global shuffle of a corpus into shards, in two passes.

The first pass scatters the records evenly over buckets that fit in memory, by
a seeded hash of their place in the input, and writes them once. The second
pass shuffles every bucket (Fisher-Yates) and deals its records to the shards.
Equal records, equal keys and equal texts scatter like any others, so no bucket
depends on the content.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sequence import Running, ordered_scan
from rivulet.session import read_table, store

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, shards: int, *, bucket_bytes: int = BUCKET_BYTES, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` so that every shard is a random sample in random order.

    Shards differ by at most one record, and slots count from 0 without gaps.
    Every row is placed once, with null columns, empty texts and repeated rows
    treated alike; an empty table stays empty. Columns named ``shard`` or
    ``slot`` are replaced. ``bucket_bytes`` bounds the text that a task holds.
    """
    records = docs.drop("shard", "slot")
    scattered = store(records.select(F.struct(*records.columns).alias("record"), F.xxhash64(
        F.lit(seed), F.monotonically_increasing_id()).alias("key")), "scattered")
    texts = [F.coalesce(F.octet_length(F.col("record")[f.name]), F.lit(0)) for f in records.schema
             if f.dataType.typeName() in ("string", "binary")]
    total = scattered.agg(F.sum(sum(texts, F.lit(64)).cast("long"))).first()[0] or 0
    bucket = F.pmod(F.col("key"), F.lit(math.ceil(total / bucket_bytes) or 1))
    sizes = scattered.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    starts = (ordered_scan(sizes, [], ["bucket"], running=[Running("end", "sum", F.col("n"))])
              .select("bucket", (F.col("end") - F.col("n")).alias("start")))
    held = (scattered.withColumn("bucket", bucket).groupBy("bucket")
            .agg(F.collect_list(F.struct("key", "record")).alias("records")))
    in_order = F.array_sort("records", lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    dealt = (held.join(starts, "bucket")
             .select("start", F.posexplode(F.shuffle(in_order, seed)).alias("place", "held")))
    position = F.col("start") + F.col("place")
    return dealt.select("held.record.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
                        F.floor(position / shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shards as one folder each, in slot order within every file."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in eight shuffled shards, with its size and checksum."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents"), 8)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

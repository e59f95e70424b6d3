"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at
least the threshold. The universe of shingles is cut into so many blocks that
two linked sets must agree on one block at least; the hashes of a set's blocks
are its prefix. That makes prefixes selective without counting frequencies: a
shared passage or a common phrase fills no block alone.

1. Documents with the same set of shingles form one group, so its members need no comparing.
2. Groups that share a block are compared by size and by a parity sketch, whose
   distance never exceeds the number of shingles in which two sets differ.
3. Pairs that pass are verified on the shingles themselves.

Groups first meet a few leaders of each block only. That joins almost all of a
large cluster in linear work; only groups still in different components are
then compared pair by pair, so no link between components is lost.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.session import read_table, store

# Size classes grow by this factor; a set also visits the next class when it can link into it.
CLASS_GROWTH = 1.25
SKETCH_BITS = 256
# Shingles fall into blocks at random, so linked sets agree on more than a third of the filled blocks
# on average. They differ in all of so many less than once in 10^12 times; further blocks add nothing.
MANY_BLOCKS = 64
LEADERS = 8
LEADER_ROUNDS = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, an empty one has none.

    Words are runs of non-space characters, with ASCII capitals as small letters.
    """
    split = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not split:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(split, dtype=object), categorize=False)
    count = max(len(hashed) - width + 1, 1)
    total = np.full(count, min(len(hashed), width), np.uint64)
    for i in range(min(width, len(hashed))):
        total = (total ^ (total >> np.uint64(31))) * _STEPS[i % len(_STEPS)] + hashed[i:i + count]
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def most_different(size_a: int, size_b: int, threshold: int) -> int:
    """The largest symmetric difference of two linked sets, for a threshold in percent."""
    return (size_a + size_b) * (100 - threshold) // (100 + threshold)


def size_classes(size: int, threshold: int) -> list[int]:
    """The class of a set's size, and the next one if sets there may link to it."""
    def low(k: int) -> int:
        return int(np.ceil(CLASS_GROWTH ** k))
    own = int(np.log(size) / np.log(CLASS_GROWTH)) + 1
    while low(own) > size:
        own -= 1
    return [own, own + 1] if size * 100 >= threshold * low(own + 1) else [own]


def prefix(shingles: np.ndarray, threshold: int) -> np.ndarray:
    """Hashes of the blocks of a set, for each of its size classes.

    Long sets give their first ``MANY_BLOCKS`` blocks only. Empty blocks agree
    between unrelated sets. They count only in short sets with so many of them
    that a linked set may agree on no other block.
    """
    tokens = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles * _MIX, dtype=np.uint64)])
    for size_class in size_classes(len(shingles), threshold):
        largest = int(np.ceil(CLASS_GROWTH ** (size_class + 1))) - 1
        blocks = most_different(largest, largest, threshold) + 1
        if blocks > 1:  # else only equal sets link, and those share a group already
            used = min(blocks, MANY_BLOCKS)
            borders = (np.arange(1, used + (blocks > used), dtype=np.float64) * (2.0 ** 64 / blocks)).astype(np.uint64)
            ends = np.concatenate([[0], np.searchsorted(shingles, borders), [len(shingles)] * (blocks == used)]).astype(int)
            block = (sums[ends[1:]] - sums[ends[:-1]] + np.arange(used, dtype=np.uint64) * _STEPS[0]
                     + np.uint64(size_class))
            filled = ends[1:] > ends[:-1]
            partner = min(largest, len(shingles) * 100 // threshold)
            sure = blocks - most_different(len(shingles), partner, threshold)
            if blocks >= MANY_BLOCKS or blocks - filled.sum() < sure:
                block = block[filled]
            tokens.append((block ^ (block >> np.uint64(31))) * _STEPS[1])
    return np.concatenate(tokens).view(np.int64) if tokens else np.empty(0, np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit for each remainder of the shingles."""
    odd = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fingerprints(docs: DataFrame, key: str, text: str, width: int, threshold: int) -> DataFrame:
    """``key``, ``n`` (size of the set), ``set_id``, ``sketch`` and ``prefix`` of every document."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                shingles = shingle_set(value, width)
                set_id = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
                rows.append((len(shingles), set_id, sketch(shingles),
                             prefix(shingles, threshold) if len(shingles) else np.empty(0, np.int64)))
            yield pd.DataFrame(rows, columns=["n", "set_id", "sketch", "prefix"]).assign(key=batch["key"].to_numpy())

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    # Keys travel as text, because pandas would turn whole numbers with nulls into floats.
    found = narrow.select(F.col("key").cast("string"), "text").mapInPandas(
        each, "n long, set_id long, sketch array<long>, prefix array<long>, key string")
    return found.withColumn("key", F.col("key").cast(kind))


def _may_link(a: str, b: str, threshold: int) -> Column:
    """Sizes and sketches allow a link; never false for linked sets."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                  for i in range(SKETCH_BITS // 64)), F.lit(0))
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    return ((F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * threshold)
            & (differ * (100 + threshold) <= sizes * (100 - threshold)))


def _verified(pairs: DataFrame, shingles: DataFrame, threshold: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose sets reach the threshold."""
    sets = [shingles.select(F.col("set_id").alias(side), F.col("shingles").alias(f"in_{side}")) for side in "ab"]
    shared = F.size(F.array_intersect("in_a", "in_b"))
    every = F.size("in_a") + F.size("in_b") - shared
    return (pairs.join(sets[0], "a").join(sets[1], "b").where(100 * shared >= threshold * every)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
                    width: int = 5, threshold: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``threshold`` is in percent. ``component_id`` is the smallest key among the
    documents that links reach, the document itself included; null keys count
    last. Null and empty texts, and texts without words, have no shingles and
    stay alone, as do unlinked documents. Repeated rows share a component.
    """
    found = store(fingerprints(docs, key, text, width, threshold), "fingerprints")
    groups = found.where(F.col("n") > 0)
    index = groups.select("set_id", F.explode("prefix").alias("block"))
    shared = (index.groupBy("block").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where(F.col("low") < F.col("high")).select("block"))
    met = index.join(shared, "block").distinct()
    known = groups.groupBy("set_id").agg(F.min("key").alias("key"), F.first("n").alias("n"),
                                         F.first("sketch").alias("sketch"))
    entries = store(met.join(known.select("set_id", F.struct("set_id", "n", "sketch").alias("s")), "set_id"),
                    "shared-blocks")
    shingles = _shingles_of(docs, key, text, width, entries.select("set_id").distinct().join(known, "set_id"))

    links = None
    components = entries.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).distinct()
    for number in range(LEADER_ROUNDS + 1):
        placed = entries.join(components.select(F.col("node").alias("set_id"), "component"), "set_id", "left").select(
            "block", "s", F.coalesce("component", "set_id").alias("component"))
        if number < LEADER_ROUNDS:
            pairs = _nearest_leaders(placed, number, threshold)
        else:
            a, b = placed.alias("x"), placed.alias("y")
            apart = (F.col("x.block") == F.col("y.block")) & (F.col("x.component") < F.col("y.component"))
            pairs = a.join(b, apart & _may_link("x.s", "y.s", threshold)).select(
                F.col("x.s.set_id").alias("a"), F.col("y.s.set_id").alias("b")).distinct()
        fresh = store(_verified(pairs, shingles, threshold), "links")
        links = fresh if links is None else links.unionByName(fresh)
        components = connected_components(links)

    ids = known.select("set_id", "key").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = ids.select("set_id", "key", F.coalesce("component", "set_id").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    by_set = labelled.join(smallest, "component").select("set_id", "component_id")
    return (found.select("key", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id"))
            .join(by_set, "set_id", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))


def _nearest_leaders(placed: DataFrame, number: int, threshold: int) -> DataFrame:
    """For every group the leader with the nearest sketch, among leaders of its blocks in other components."""
    draw = F.xxhash64(F.lit(number), "block", "s.set_id")
    leaders = (placed.groupBy("block", F.pmod(draw, F.lit(LEADERS)).alias("part"))
               .agg(F.min_by(F.struct("s", "component"), draw).alias("leader")).select("block", "leader.*"))
    x, y = placed.alias("x"), leaders.alias("y")
    apart = (F.col("x.block") == F.col("y.block")) & (F.col("x.component") != F.col("y.component"))
    differ = sum((F.bit_count(F.col("x.s.sketch")[i].bitwiseXOR(F.col("y.s.sketch")[i]))
                  for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (x.join(y, apart & _may_link("x.s", "y.s", threshold))
            .groupBy(F.col("x.s.set_id").alias("a"))
            .agg(F.min(F.struct(differ.alias("differ"), F.col("y.s.set_id").alias("b"))).alias("best"))
            .select("a", "best.b"))


def _shingles_of(docs: DataFrame, key: str, text: str, width: int, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted groups, from one document of each."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(value, width) for value in batch["text"]]
            yield pd.DataFrame({
                "set_id": [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets],
                "shingles": [s.view(np.int64) for s in sets]})

    ids = wanted.select(F.col("key").alias("wanted_key")).distinct()
    texts = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(ids, F.col("key").eqNullSafe(F.col("wanted_key")), "left_semi").select("text"))
    found = texts.mapInPandas(each, "set_id long, shingles array<long>")
    return store(found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "shingles")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity of 0.9 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, threshold=90)


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
                  width: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of every near-duplicate component, that with the smallest key.

    Documents without words stay. Rows that repeat both key and text are one
    document and leave one row. A missing key counts as the largest.
    """
    number = F.coalesce(F.lpad(F.col(key).cast("string"), 20, "0"), F.lit("~"))
    named = docs.withColumn("__row", F.concat(number, F.lit(":"), F.hex(F.xxhash64(text))))
    kept = (near_duplicates(named, "__row", text, width=width, threshold=threshold)
            .where(F.col("__row") == F.col("component_id")).select("__row"))
    return named.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")

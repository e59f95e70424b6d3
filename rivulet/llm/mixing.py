"""Mix the sources of a corpus to target token weights.

Tokens are summed per source, every source gets a target, and its repetition
rate is target over size. A document is emitted floor(rate) times, plus once
more with a probability equal to the fraction, drawn from a seeded hash of the
document, so a rerun takes the same copies.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import unit_draw, word_count
from rivulet.operators.sequence import ordered_scan
from rivulet.session import read_table, store

# Seeds tried per source; the one whose copies come nearest to the target is used.
SEEDS = 16


def source_targets(totals: DataFrame, source: str, size: str, weights: Sequence[float], max_rate: float) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the whole size accordingly. A target stops at ``max_rate`` times its
    source's size; the excess goes to the others by weight. The common level
    (target per unit of weight) rises until nothing is left to share; only that
    number passes through the driver.
    """
    order = [F.col(source).isNull().cast("int"), F.col(source)]
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = store(ordered_scan(totals, [], order, position="__rank")
                   .withColumn("weight", F.get(cycle, (F.col("__rank") % len(weights)).cast("int")))
                   .drop("__rank"), "source-weights")
    cap = F.col(size) * F.lit(float(max_rate))
    level, before = 0.0, -1.0
    while level > before:
        capped = F.col("weight") * F.lit(level) > cap
        row = ranked.agg(F.sum(size).alias("all"), F.sum(F.when(capped, F.col(size))).alias("capped"),
                         F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        before = level
        if row["weight"]:
            level = max(level, (row["all"] - max_rate * (row["capped"] or 0)) / row["weight"])
    return ranked.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def plan_mix(docs: DataFrame, source: str, size: Column, identity: Sequence[Column], *,
             weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0, seed: int = 0) -> DataFrame:
    """Add ``mix_size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` is how often the mix takes the document, 0 included. Documents
    of size 0 take part like any other and add nothing. A null source is a
    source of its own. ``identity`` seeds the draw: rows that agree in it, such
    as repeated rows, are drawn alike. An empty table stays empty. Columns that
    already bear these names are replaced.
    """
    sized = docs.withColumns({"mix_size": size, "__draw": F.xxhash64(F.lit(seed), *identity)})
    narrow = sized.select(F.col(source).alias("__source"), "mix_size", "__draw")
    totals = narrow.groupBy("__source").agg(F.sum("mix_size").alias("source_size"))
    targets = source_targets(totals, "__source", "source_size", weights, max_rate)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select("__source", "source_size", "target", F.floor(rate).alias("__whole"),
                           (rate - F.floor(rate)).alias("__part"))
    same = F.col("__source").eqNullSafe(F.col("__s"))
    renamed = rates.withColumnRenamed("__source", "__s")
    extra = [F.sum(F.when(unit_draw(F.col("__draw"), F.lit(k)) < F.col("__part"), F.col("mix_size")).otherwise(0))
             for k in range(SEEDS)]
    tried = (narrow.join(renamed, same).groupBy("__s", "source_size", "target", "__whole", "__part")
             .agg(F.array(*extra).alias("__extra")))
    miss = F.transform(F.col("__extra"), lambda x, k: F.struct(
        F.abs(F.col("__whole") * F.col("source_size") + x - F.col("target")).alias("miss"), k.alias("k")))
    chosen = store(tried.withColumn("__k", F.array_min(miss)["k"]).drop("__extra"), "source-rates")
    dropped = [c for c in ("source_size", "target", "copies") if c in docs.columns]
    drawn = unit_draw(F.col("__draw"), F.col("__k")) < F.col("__part")
    return (sized.drop(*dropped).join(chosen, F.col(source).eqNullSafe(F.col("__s")), "left")
            .withColumn("copies", (F.col("__whole") + drawn.cast("int")).cast("int"))
            .drop("__draw", "__s", "__whole", "__part", "__k"))


def emit_mix(planned: DataFrame) -> DataFrame:
    """The mix itself: every document of :func:`plan_mix` as often as it is taken."""
    return (planned.where(F.col("copies") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("__copy", "copies", "mix_size", "source_size", "target"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(docs, "source", word_count(F.col("text")), [F.col("doc_id"), F.col("text")])
    return planned.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target",
                          (F.col("mix_size") * F.col("copies")).alias("taken"), "source", "copies")

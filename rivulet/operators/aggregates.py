"""Grouped aggregates: exact and approximate distinct counts, top-k, heavy hitters."""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import store


def distinct_count(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``value`` per group (0 when all null).

    Spark plans this as a two-level aggregate: rows are first de-duplicated on
    ``(keys, value)`` with map-side combining and shuffled on that pair, so a
    hot group is spread over its distinct values before it is counted.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(value)).alias(name))


def approx_distinct_count(df: DataFrame, keys: Sequence[str], value: str, name: str,
                          rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per group.

    Each group keeps a fixed-size sketch (8,192 registers at the default);
    ``rsd`` is the relative standard deviation, so a 5% error bound lies more
    than four standard deviations out. Small groups are counted almost
    exactly by the sketch's linear-counting range.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(value), rsd).alias(name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", spread: Sequence[str] = (),
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    ``order`` must be a total order within a group. When ``spread`` columns are
    given, each group is first cut into ``buckets`` hash buckets of them and
    only each bucket's first ``k`` rows go on to the final ranking, so a group
    with very many rows is never sorted in one task. The result is exact: a
    row in the group's top ``k`` is in its bucket's top ``k``.
    """
    candidates = df
    if spread:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
        wb = Window.partitionBy(*group, bucket).orderBy(*order)
        candidates = (df.withColumn("_bucket", bucket)
                      .withColumn("_r", F.row_number().over(wb))
                      .where(F.col("_r") <= k).drop("_bucket", "_r"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def heavy_hitters(tokens: DataFrame, word: str, support: float, error: float) -> DataFrame:
    """Words whose share of all tokens is at least ``support``, with estimated counts.

    Each task summarises its tokens with a Misra-Gries summary of
    ``ceil(1 / error) - 1`` counters, fed batch by batch (memory stays bounded
    by the counters plus one batch). Summaries are merged by adding counters;
    the merged estimate undercounts any word by at most ``error * N``.
    Words with an estimate of at least ``(support - error) * N`` are returned,
    so every word at ``support`` is returned and none below
    ``support - 2 * error``.
    """
    capacity = max(1, int(-(-1 // error)) - 1)

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch[word]
            total += len(words)
            counters = counters.add(words.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"word": counters.index.astype(object),
                            "est": counters.values.astype("int64"),
                            "tokens": pd.Series([0] * len(counters), dtype="int64")})
        yield pd.DataFrame({"word": [None], "est": [0], "tokens": [total]}).astype(
            {"est": "int64", "tokens": "int64"})

    summaries = tokens.select(F.col(word).alias(word)).mapInPandas(
        summarise, "word string, est long, tokens long")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est"), F.sum("tokens").alias("tokens"))
    merged = store(merged, "word-summaries")
    total = merged.agg(F.sum("tokens")).first()[0] or 0
    return (merged.where(F.col("word").isNotNull() & (F.col("est") >= (support - error) * total))
            .select(F.col("word"), F.col("est").alias("est_count")))

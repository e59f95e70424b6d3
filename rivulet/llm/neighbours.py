"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown from a bounded sample and every vector is filed in one leaf
of each. A query walks all trees through one priority queue, taking the leaf
whose borders it misses by least next, until the leaves hold enough candidates. How
many are enough depends on the vectors, so it is measured: a bounded number of
probe queries is answered exactly, and the walk goes on for as long as it takes
to meet the wanted share of their true neighbours. The candidates are then
ranked by their exact distance. Equal vectors are filed once, with as many of
their ids as an answer can need.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.words import unit_draw
from rivulet.session import read_table, store


@dataclass(frozen=True)
class ForestSettings:
    """``trees`` in the forest; ``leaf_size``: rows a leaf should hold; ``sample``: rows the trees
    are grown from; ``max_leaves``: bound of a tree, and so of what is sent to the tasks;
    ``recall``: share of the true neighbours of ``probes`` queries that the walk must meet;
    ``group_rows``: rows, and queries, of a leaf that one task compares at once, on average."""

    trees: int = 8
    leaf_size: int = 400
    sample: int = 50_000
    max_leaves: int = 4096
    recall: float = 0.95
    probes: int = 100
    group_rows: int = 20_000


class Forest:
    """Split planes of all trees. Children of node i are 2i+1 and 2i+2; all leaves have the same depth."""

    def __init__(self, points: np.ndarray, rows: int, settings: ForestSettings, seed: int = 0):
        leaves = min(rows / settings.leaf_size, len(points) / 4, settings.max_leaves)
        self.depth = max(0, int(np.log2(max(leaves, 1))))
        inner = 2 ** self.depth - 1
        self.trees = settings.trees
        self.planes = np.zeros((self.trees, inner, points.shape[1]))
        self.offsets = np.zeros((self.trees, inner))
        random = np.random.default_rng(seed)
        for tree in range(self.trees):
            members = {0: np.arange(len(points))}
            for node in range(inner):
                here = members.pop(node)
                plane = random.standard_normal(points.shape[1])
                if len(here) > 1:
                    a, b = points[random.choice(here, 2, replace=False)]
                    plane = a - b if np.any(a != b) else plane
                plane = plane / np.linalg.norm(plane)
                side = points[here] @ plane
                middle = np.median(side) if len(here) else 0.0
                self.planes[tree, node], self.offsets[tree, node] = plane, middle
                members[2 * node + 1], members[2 * node + 2] = here[side < middle], here[side >= middle]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered across the forest."""
        found = np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, self.planes[tree][node]) >= self.offsets[tree][node]
                node = 2 * node + 1 + right
            found[:, tree] = (tree << self.depth) + node - (2 ** self.depth - 1)
        return found

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, those whose borders the vector misses by least first."""
        margins = self.planes @ vector - self.offsets
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        first_leaf = 2 ** self.depth - 1
        while queue:
            missed, tree, node = heapq.heappop(queue)
            if node >= first_leaf:
                yield (tree << self.depth) + node - first_leaf
                continue
            margin = margins[tree, node]
            near, far = (2 * node + 2, 2 * node + 1) if margin >= 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (missed, tree, near))
            heapq.heappush(queue, (max(missed, abs(margin)), tree, far))

    def visit(self, vector: np.ndarray, sizes: dict[int, int], wanted: int) -> list[int]:
        """The first leaves of the walk that hold ``wanted`` rows together."""
        found, rows = [], 0
        for leaf in self.walk(vector):
            if rows >= wanted:
                break
            found.append(leaf)
            rows += sizes.get(leaf, 0)
        return found


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def compare_leaf(k: int):
    """A function that gives each query of a leaf its ``k + 1`` nearest distinct vectors there, ties included."""
    def compare(queries: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "score": [], "ids": []}
        if len(queries) and len(filed):
            vectors = np.stack(filed["v"]).astype(float)
            for query, vector in zip(queries["query_id"], queries["q"], strict=True):
                scores = np.sqrt(((vectors - np.asarray(vector, float)) ** 2).sum(axis=1))
                bound = np.partition(scores, k)[k] if len(scores) > k else np.inf
                near = np.flatnonzero(scores <= bound)
                found["query_id"] += [query] * len(near)
                found["score"] += scores[near].tolist()
                found["ids"] += filed["ids"].iloc[near].tolist()
        # Empty answers need their types spelled out.
        return pd.DataFrame({"query_id": pd.array(found["query_id"], "Int64"), "score": pd.array(found["score"], "Float64"),
                             "ids": pd.Series(found["ids"], dtype=object)})
    return compare


def nearest_to_probes(probes: np.ndarray, k: int):
    """A function that gives each of the ``probes`` its ``k`` nearest rows of every batch, with their leaves."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, leaves = np.stack(batch["v"]).astype(float), batch["leaves"].to_numpy()
            for number, probe in enumerate(probes):
                scores = ((vectors - probe) ** 2).sum(axis=1)
                near = np.argsort(scores, kind="stable")[:k]
                yield pd.DataFrame({"probe": number, "score": scores[near], "leaves": leaves[near]})
    return compare


def rows_to_visit(forest: Forest, filed: DataFrame, queries: DataFrame, sizes: dict[int, int], k: int,
                  settings: ForestSettings) -> int:
    """Rows that a walk must collect to meet ``settings.recall`` of the true neighbours of some queries.

    ``filed`` holds the distinct vectors with their ``leaves``. Each is compared with every probe, of which
    there are ``settings.probes`` at most, so this costs one pass over the vectors.
    """
    drawn = queries.orderBy(unit_draw(F.col("query_id")), "query_id").limit(settings.probes).toPandas()["q"]
    if drawn.empty:
        return 0
    probes = np.stack(drawn).astype(float)
    best = Window.partitionBy("probe").orderBy("score")
    # The nearest row of a probe is the probe itself.
    nearest = (filed.select("v", "leaves").mapInPandas(nearest_to_probes(probes, k + 1),
                                                       "probe int, score double, leaves array<long>")
               .withColumn("n", F.row_number().over(best)).where(F.col("n").between(2, k + 1))
               .groupBy("probe").agg(F.collect_list("leaves").alias("found")).collect())
    needed = []
    for row in nearest:
        before, rows = {}, 0
        for leaf in forest.walk(probes[row["probe"]]):
            before[leaf] = rows
            rows += sizes.get(leaf, 0)
        needed += [1 + min(before[leaf] for leaf in leaves) for leaves in row["found"]]
    return int(np.quantile(needed, settings.recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, *, key: str = "vec_id",
                       vector: str = "embedding", settings: ForestSettings = ForestSettings()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` nearest rows found for every query.

    Distances are Euclidean; ties go to the smaller key. A row is no neighbour
    of its own key. Vectors that are null, zero or hold a null or a non-finite
    component take no part, nor do rows without a key, nor vectors that have
    not the commonest length (the smaller one, if two are); a repeated key with
    the same vector counts once. With fewer than ``k`` others, all are
    returned, and without any usable vector no rows.
    """
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("query"))
            .where(usable(F.col("v")) & F.col("id").isNotNull()))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("v") == (lengths["length"] if lengths else 0))
    smallest = Window.partitionBy("v").orderBy("id")
    filed = store(rows.select("id", "v").distinct().withColumn("n", F.row_number().over(smallest))
                  .where(F.col("n") <= k + 1).groupBy("v").agg(F.collect_list("id").alias("ids")), "distinct-vectors")
    total = filed.count()
    share = min(1.0, settings.sample / max(total, 1))
    sample = filed.where(unit_draw(F.col("v")) < share).select("v").toPandas()["v"]
    points = np.array(sample.tolist(), float).reshape(len(sample), lengths["length"] if lengths else 0)
    forest = Forest(points, total, settings)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("array<long>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(shared.value.leaves(np.stack(batch).astype(float))))

    placed = store(filed.withColumn("leaves", leaves("v")), "leaves")
    index = placed.withColumn("leaf", F.explode("leaves")).drop("leaves")
    # One number per leaf, at most trees x max_leaves.
    sizes = {row["leaf"]: row["count"] for row in index.groupBy("leaf").count().collect()}
    queries = rows.where(F.col("query")).select(F.col("id").alias("query_id"), F.col("v").alias("q")).distinct()
    wanted = max(rows_to_visit(forest, placed, queries, sizes, k, settings), 20 * k)

    @F.pandas_udf("array<long>")
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda v: shared.value.visit(np.asarray(v, float), sizes, wanted))

    walked = store(queries.withColumn("visited", visits("q")), "visits").withColumn("leaf", F.explode("visited"))
    busiest = walked.groupBy("leaf").count().agg(F.max("count")).first()[0] or 1
    # A task compares one part of a leaf's rows with one part of its queries.
    parts, query_parts = (-(-largest // settings.group_rows) for largest in (max(sizes.values(), default=1), busiest))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part_of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = walked.drop("visited").withColumns({"part": every(parts)}).withColumn("asked", part_of("query_id", query_parts))
    split = index.withColumn("part", part_of("v", parts)).withColumn("asked", every(query_parts))
    group = ["leaf", "part", "asked"]
    measured = (asked.groupBy(*group).cogroup(split.groupBy(*group))
                .applyInPandas(compare_leaf(k), "query_id long, score double, ids array<long>")
                .select("query_id", "score", F.explode("ids").alias(key)).where(F.col(key) != F.col("query_id")))
    best = Window.partitionBy("query_id").orderBy("score", key)
    # The same candidate comes from several trees with the same distance; dense_rank counts it once.
    return (measured.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score").distinct())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

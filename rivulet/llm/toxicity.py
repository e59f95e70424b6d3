"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words and word beginnings that
are far more common in toxic texts. Its terms form a trie, and a Levenshtein
automaton runs along the trie, so one pass over a word finds the term that it
spells within the allowed edits. The words around a hit tell a quotation or a
report from abuse. A logistic model weighs the hits of a document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.memory import worker_memory
from rivulet.llm.words import unit_draw, words
from rivulet.session import read_table, store

WORD = re.compile(r"[^\W_]+")
QUOTE_MARKS = "\"'“”„«»‘’"
# Words that introduce what somebody else said, in the corpus's languages.
REPORTING = frozenset(
    "said says called calls word term quote quoted wrote sagte nannte schrieb zitat dit appelle mot citation dijo "
    "llama palabra cita".split())
# Words looked at on either side of a hit.
CONTEXT = 3
# Words remembered by a worker; the memory starts afresh when it is full.
REMEMBERED = 300_000
ROWS_AT_ONCE = 500
HITS = ["exact", "misspelled", "quoted"]


@dataclass
class Automaton:
    """All terms of a lexicon with up to ``edits(term)`` edits, as one lazily built automaton.

    A state is the set of (trie node, edits) that the letters so far can have
    reached; its successors are remembered, so common beginnings cost one
    lookup a letter. A term that ends in ``*`` matches any longer word. At the
    start of a word only digits count as edits (``1diot``): with another first
    letter it is nearly always another word.
    """

    terms: list[str]
    _trie: list[dict[str, int]] = field(default_factory=lambda: [{}])
    _ends: dict[int, str] = field(default_factory=dict)
    _limit: list[int] = field(default_factory=lambda: [0])
    _steps: dict = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            node = 0
            self._limit[0] = max(self._limit[0], self.edits(term))
            for letter in term.rstrip("*"):
                if letter not in self._trie[node]:
                    self._trie[node][letter] = len(self._trie)
                    self._trie.append({})
                    self._limit.append(0)
                node = self._trie[node][letter]
                self._limit[node] = max(self._limit[node], self.edits(term))
            self._ends[node] = term
        self.start = self._close({0: 0})

    @staticmethod
    def edits(term: str) -> int:
        """Whole words of five letters and more may be misspelled by one edit; word beginnings may not."""
        return 0 if term.endswith("*") or len(term) < 5 else 1

    def _close(self, reached: dict[int, int]) -> tuple:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self._trie[node].values():
                cost = reached[node] + 1
                if node and cost <= self._limit[child] and cost < reached.get(child, 9):
                    reached[child] = cost
                    todo.append(child)
        return tuple(sorted(reached.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        reached: dict[int, int] = {}
        for node, cost in state:
            edited = node or not letter.isalpha()
            options = [(node, cost + 1)] if edited else []
            options += [(child, cost + (letter != have)) for have, child in self._trie[node].items()
                        if letter == have or edited]
            for target, total in options:
                if total <= self._limit[target] and total < reached.get(target, 9):
                    reached[target] = total
        return self._close(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` spells and the edits it takes, the fewest first."""
        state, steps, best = self.start, self._steps, None
        for at, letter in enumerate(word):
            following = steps.get((state, letter))
            if following is None:
                following = steps[state, letter] = self._step(state, letter)
            state = following
            if not state:
                return best
            for node, cost in state:
                if cost == 0 and node in self._ends and (self._ends[node][-1] == "*" or at == len(word) - 1):
                    best = (self._ends[node], 0)
        spelled = min(((cost, self._ends[node]) for node, cost in state
                       if node in self._ends and cost <= self.edits(self._ends[node])), default=None)
        return best or (spelled and (spelled[1], spelled[0]))


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` of the lexicon, ``words`` near them that are words of their own, and the ``weights`` of
    the intercept, of hits in the writer's own voice (misspelled or not) and of quoted ones."""

    terms: tuple[str, ...] = ()
    words: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (-2.0, 0.0, 0.0)


def count_hits(automaton: Automaton, own: frozenset[str], texts: Sequence[str | None], memory: dict[str, int]) -> np.ndarray:
    """Exact, misspelled and quoted hits of every text. A quoted hit counts as nothing else."""
    counts = np.zeros((len(texts), len(HITS)))
    for row, text in enumerate(texts):
        if not text:
            continue
        lowered = text.lower()
        for word in set(WORD.findall(lowered)):
            kind = memory.get(word)
            if kind is None:
                if len(memory) >= REMEMBERED:
                    memory.clear()
                found = automaton.match(word)
                kind = memory[word] = 0 if found is None or found[1] and word in own else 1 + (found[1] > 0)
            if kind:
                for place in re.finditer(rf"(?<![^\W_]){word}(?![^\W_])", lowered):
                    counts[row, 2 if is_quoted(lowered, *place.span()) else kind - 1] += 1
    return counts


def batch_hits(model: ToxicityModel, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The hits of every text, in small parts, so that a batch of long texts is never held as Python strings at once."""
    automaton, memory = Automaton(list(model.terms)), worker_memory("toxicity", model.terms, model.words)
    for texts in batches:
        for start in range(0, len(texts), ROWS_AT_ONCE):
            counts = count_hits(automaton, model.words, texts[start:start + ROWS_AT_ONCE].to_pylist(), memory)
            yield pa.array(list(counts), pa.list_(pa.float64()))


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the few words around a hit put it in quotation marks or attribute it to somebody."""
    before = text[max(0, start - 40):start].split()[-CONTEXT:]
    after = text[end:end + 40].split()[:CONTEXT]
    opened = any(w[0] in QUOTE_MARKS for w in before) or text[start - 1:start] in tuple(QUOTE_MARKS)
    closed = any(w[-1] in QUOTE_MARKS or w[0] in QUOTE_MARKS for w in after) or text[end:end + 1] in tuple(QUOTE_MARKS)
    return opened and closed or any(w.strip(".,:;!?" + QUOTE_MARKS) in REPORTING for w in before)


def learn_lexicon(sample: DataFrame, *, chance: float = 1e-5, purity: float = 0.9, size: int = 200) -> list[str]:
    """Terms of a labelled ``sample`` (``text``, ``toxic``) that tell toxic texts.

    Candidates are whole words and word beginnings of four to seven letters. At
    least ``purity`` of the texts with a term are toxic, and so many are that
    unrelated words would get there with probability ``chance`` only.
    Beginnings must cover several words, and the shortest that serves is kept.
    """
    word = F.regexp_replace(F.lower("w"), r"^[^\p{L}]+|[^\p{L}]+$", "")
    rows = (sample.select("toxic", F.monotonically_increasing_id().alias("row"),
                          F.explode(F.array_distinct(words(F.col("text")))).alias("w"))
            .select("row", "toxic", word.alias("w")).where(F.col("w").rlike(r"^\p{L}{4,}$")))
    stems = [F.when(F.length("w") > n, F.concat(F.substring("w", 1, n), F.lit("*"))) for n in (4, 5, 6, 7)]
    terms = (rows.select("row", "toxic", "w", F.explode(F.array_compact(F.array("w", *stems))).alias("term"))
             .groupBy("term", "row", "toxic").agg(F.min("w").alias("low"), F.max("w").alias("high"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"),
                                  (F.min("low") != F.max("high")).alias("several")))
    share = sample.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return []
    found = (terms.where((F.col("toxic") >= math.log(chance) / math.log(share))
                         & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean")))
                         & (~F.col("term").endswith("*") | F.col("several")))
             .orderBy(F.desc("toxic"), F.length("term"), "term").limit(size).collect())
    kept: list[str] = []
    for row in found:
        covered = any(k.endswith("*") and row["term"].startswith(k[:-1]) for k in kept)
        if not covered:
            kept.append(row["term"])
    return sorted(kept)


def own_words(clean: DataFrame, terms: list[str]) -> frozenset[str]:
    """Words of clean texts that only look like misspelled terms, as ``crown`` does like ``clown``."""
    @F.pandas_udf("array<string>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton(terms)
        for texts in batches:
            yield texts.map(lambda t: [w for w in set(WORD.findall(t.lower())) if (automaton.match(w) or ("", 0))[1]])

    found = clean.select(F.explode(near("text")).alias("word")).distinct()
    return frozenset(row["word"] for row in found.collect())


def fit_weights(hits: np.ndarray, toxic: np.ndarray, rounds: int = 500) -> tuple[float, ...]:
    """Logistic weights on the logarithm of the hits, with both classes weighing the same."""
    x = np.column_stack([np.ones(len(hits)), np.log1p(hits)])
    share = max(toxic.mean(), 1e-9)
    importance = np.where(toxic > 0, 0.5 / share, 0.5 / max(1 - share, 1e-9)) / len(toxic)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (importance * (p - toxic)) + 1e-3 * weights
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    return tuple(float(w) for w in weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 10_000, seed: int = 0) -> ToxicityModel:
    """Fit lexicon and weights on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    About ``max_rows`` labels are used at most, picked by a hash of the id;
    labels without a value and texts that are null are left out, and a repeated
    id counts as toxic if one of its labels says so. Without toxic examples every
    text scores below one half.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, max_rows / max(usable.count(), 1))
    picked = (usable.where(unit_draw(F.lit(seed), F.col("doc_id")) < share)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # The picked labels are bounded by max_rows, so the texts need no shuffle.
    sample = store(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                   .where(F.col("text").isNotNull()), "toxicity-sample")
    terms = learn_lexicon(sample)
    if not terms:
        return ToxicityModel()
    model = ToxicityModel(tuple(terms), own_words(sample.where(F.col("toxic") == 0), terms))
    rows = (hit_counts(sample, model, "text")
            .select("toxic", (F.col("exact") + F.col("misspelled")).alias("voiced"), "quoted").toPandas())
    weights = fit_weights(rows[["voiced", "quoted"]].to_numpy(float), rows["toxic"].to_numpy(float))
    return replace(model, weights=weights)


def hit_counts(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """Add the columns of ``HITS`` to every document."""
    @F.arrow_udf("array<double>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from batch_hits(model, batches)

    counted = docs.drop(*HITS).withColumn("__hits", hits(F.col(text)))
    return counted.withColumns({name: F.col("__hits")[i] for i, name in enumerate(HITS)}).drop("__hits")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` from 0 to 1 and the number of hits of each kind.

    Only the text matters. Null and empty texts hold no hits and get the lowest
    score; repeated rows score alike. Columns that already bear the new names
    are replaced.
    """
    scored = hit_counts(docs.drop("toxicity"), model, text)
    start, voiced, quoted = model.weights
    logit = (start + voiced * F.log1p(F.col("exact") + F.col("misspelled")) + quoted * F.log1p(F.col("quoted")))
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-logit)))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), *HITS)

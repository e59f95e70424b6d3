"""SentencePiece encoding by N-best search over the piece lattice, and decoding.

A forward Viterbi pass finds the best score from the start of a text to every
position. Those scores are exact estimates for an A* search that runs backwards
from the end, so its complete paths come out best first. The lattice falls apart
wherever no piece of the vocabulary can span: before every word mark and, in most
vocabularies, between letters and other characters. Viterbi passes over many parts
at once find the best segmentation of each, which is remembered, and what its second
best would lose. Only the parts that lose least can differ in the N best
segmentations of a text, so only those need the A* search.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import insort
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import nsmallest
from itertools import chain
from math import inf, log
from operator import itemgetter
from typing import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm.memory import worker_memory
from rivulet.session import read_table

MARK = "▁"
WORDS = f"{MARK}+[^{MARK}]*|[^{MARK}]+"
# Scores from here down say that a piece has none.
PLACEHOLDER = -1e8
# Added to a piece's rank before its probability is taken to be in inverse proportion.
RANK_SHIFT = 10
# Parts remembered by a worker. When half as many are new, those not met since the last time are forgotten.
REMEMBERED = 600_000
ROWS_AT_ONCE = 500
TEXTS_AT_ONCE = 100
# Parts that go through the Viterbi passes together, and their greatest length; longer ones are searched alone.
PARTS_AT_ONCE = 10_000
LONGEST_PART = 64
# Scores nearer to each other than this may differ by rounding only.
ROUNDING = 1e-9
MODEL_FILE = "piece_bpe_32k.model"
ENCODED = "pieces array<int>, n_pieces int, scores array<double>, other_pieces array<array<int>>, restored boolean"
ARROW_TYPES = {"pieces": pa.list_(pa.int32()), "n_pieces": pa.int32(), "scores": pa.list_(pa.float64()),
               "other_pieces": pa.list_(pa.list_(pa.int32())), "restored": pa.bool_()}

Segmentation = tuple[float, tuple[int, ...]]


def log_probabilities(scores: dict[int, float]) -> dict[int, float]:
    """Scores that may be added up along a segmentation.

    A unigram model has log-probabilities already. The scores of a model made of merges are whole numbers, the ranks
    of its pieces, frequent ones first. Their probabilities follow from the rank by Zipf's law in Mandelbrot's form.
    """
    if any(score != int(score) for score in scores.values()):
        return scores
    total = log(sum(1 / (RANK_SHIFT - score) for score in scores.values()))
    return {i: -log(RANK_SHIFT - score) - total for i, score in scores.items()}


class Endings(dict):
    """What the end of a text tells: its longest part that some piece begins with, and the ids of all pieces that end there.

    A text is followed letter by letter, each time with that longest part and the next letter only.
    """

    def __init__(self, pieces: ahocorasick.Automaton):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, text: str) -> tuple[str, tuple[int, ...]]:
        tails = [text[at:] for at in range(len(text))]
        known = next(filter(self.pieces.match, tails), ""), tuple([self.pieces.get(t)[2][0] for t in tails if t in self.pieces])
        self[text] = known
        return known


@dataclass
class PieceLattice:
    """The vocabulary of a model, ready for searching. Characters outside it fall back to their bytes."""

    processor: SentencePieceProcessor
    n_best: int = 2
    # Parts met lately and those from before, under the names "recent" and "older".
    _known: dict[str, dict[str, tuple]] = field(default_factory=dict)

    def __post_init__(self):
        model, self._pieces, self._characters = self.processor, ahocorasick.Automaton(), set()
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        usual = [i for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        chances = log_probabilities({i: model.get_score(i) for i in usual if model.get_score(i) > PLACEHOLDER})
        # Runs of spaces carry a placeholder score; they count as the rarest piece.
        worst = min(chances.values())
        for i in usual:
            piece = model.id_to_piece(i)
            self._pieces.add_word(piece, (len(piece), chances.get(i, worst), (i,)))
            if len(piece) == 1:
                self._characters.add(piece)
        self._pieces.make_automaton()
        self._endings = Endings(self._pieces)
        self._lengths, self._gains = np.zeros(model.vocab_size(), np.int64), np.zeros(model.vocab_size())
        for length, gain, (i,) in self._pieces.values():
            self._lengths[i], self._gains[i] = length, gain
        letters = "".join(sorted(c for c in self._characters if c.isalpha()))
        finer = re.compile(f"{MARK}*(?:[{letters}]+|[^{letters}{MARK}]+)|{MARK}+" if letters else WORDS)
        # Parts that match every piece as a whole never cut through one.
        whole = all(finer.fullmatch(model.id_to_piece(i)) for i in usual)
        self._parts = finer if whole else re.compile(WORDS)
        self._byte_score = worst - 1
        self._table = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(model.vocab_size())]

    def search(self, text: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of ``text``, best first; ties keep the order of the search.

        The estimates are exact, so the first path in the queue leads to the
        next segmentation. The last one wanted needs no more searching: the
        forward pass knows the best way from there to the start.
        """
        size = len(text)
        best, arcs = [0.0] + [-inf] * size, [[] for _ in range(size + 1)]
        step: list = [None] * (size + 1)  # the last piece on the best way to each position
        pieces = list(self._pieces.iter(text))
        if not self._characters.issuperset(text):
            for at, letter in enumerate(text):
                if letter not in self._characters:
                    ids = tuple(self._bytes[b] for b in letter.encode("utf-8", "replace"))
                    pieces.append((at, (1, self._byte_score * len(ids), ids)))
            pieces.sort(key=lambda piece: piece[0])
        for last, piece in pieces:
            last += 1
            length, gain, _ = piece
            score = best[last - length] + gain
            arcs[last].append(piece)
            if score > best[last]:
                best[last], step[last] = score, piece
        # Queue entries: minus the best total through here, a tie breaker, position, score behind it, pieces behind it.
        # Different entries lead to different paths, so no more of them are held than paths are wanted.
        queue: list = [(-best[size], 0, size, 0.0, None)]
        found: list[Segmentation] = []
        pushed = 0
        while queue and len(found) < n:
            total, _, at, behind, path = queue.pop(0)
            wanted = n - len(found)
            if found and wanted == 1:
                while at:
                    length, _, piece = step[at]
                    at, behind, path = at - length, -total, (piece, path)
            if at == 0:
                ids = []
                while path:
                    piece, path = path
                    ids += piece
                found.append((behind, tuple(ids)))
                continue
            for length, score, piece in arcs[at]:
                start, score = at - length, score + behind
                total = -(best[start] + score)
                if len(queue) == wanted:
                    if total >= queue[-1][0]:
                        continue
                    del queue[-1]
                pushed += 1
                insort(queue, (total, pushed, start, score, (piece, path)))
        return found

    def best_ways(self, parts: list[str]) -> Iterator[tuple[bytes, float, float]]:
        """Ids and score of the best segmentation of each part, and what the second best loses.

        The parts hold known characters only. One pass finds the best score from every position to the end of its part,
        the other that from the start. Together they tell the best total through every piece; the second best
        segmentation is the best through a piece that the best one does not use.
        """
        text = " ".join(parts)  # no piece holds a space
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        endings, seen, found = self._endings, "", []
        if len(endings) > REMEMBERED:
            endings.clear()
        for letter in text:
            seen, pieces = endings[seen + letter]
            found.append(pieces)
        piece = np.fromiter(chain.from_iterable(found), np.int64)
        gain, right = self._gains[piece], np.repeat(np.arange(1, len(text) + 1), list(map(len, found)))
        left = right - self._lengths[piece]
        owner = np.repeat(np.arange(len(parts)), sizes + 1)[left]

        def best_scores(known: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
            """The best score from the ``known`` positions to each other one, reached ``here`` by a piece from ``there``."""
            scores = np.full(len(text) + 1, -inf)
            scores[known] = 0.0
            distance = np.abs(here - known[owner]).astype(np.int16)
            order = np.argsort(distance, kind="stable")
            for arcs in np.split(order, np.cumsum(np.bincount(distance))[:-1]):
                np.maximum.at(scores, here[arcs], gain[arcs] + scores[there[arcs]])
            return scores

        after, before = best_scores(ends, left, right), best_scores(starts, right, left)
        step = np.zeros(len(text) + 1, np.int32)  # the first piece on the best way from each position
        leads = gain + after[right] == after[left]
        step[left[leads]] = piece[leads]
        used, at = np.zeros(len(text) + 1, bool), starts
        while at.size:
            used[at] = True
            at = at + self._lengths[step[at]]
            at = at[after[at] != 0]
        other = ~(used[left] & (step[left] == piece))
        second = np.full(len(parts), -inf)
        np.maximum.at(second, owner[other], (before[left] + gain + after[right])[other])
        ids, stops = step[used].tobytes(), np.cumsum(used)[ends] * step.itemsize
        scores = after[starts]
        for start, stop, score, loss in zip([0, *stops.tolist()], stops.tolist(), scores.tolist(), (scores - second).tolist()):
            yield ids[start:stop], score, loss

    def remember(self, parts: set[str]) -> dict[str, tuple[bytes, float, float]]:
        """What :meth:`best_ways` tells of each part, among others met before.

        Ids are kept as bytes, which are small and quick to join. Other segmentations are not kept, as few are used.
        """
        memory = self._known
        if len(memory.get("recent", ())) >= REMEMBERED // 2:
            memory["older"] = memory.pop("recent")
        recent, older = memory.setdefault("recent", {}), memory.setdefault("older", {})
        recent.update([(part, older.pop(part)) for part in parts.difference(recent) if part in older])
        new = parts.difference(recent)
        plain = [part for part in new if len(part) <= LONGEST_PART and self._characters.issuperset(part)]
        for start in range(0, len(plain), PARTS_AT_ONCE):
            some = plain[start:start + PARTS_AT_ONCE]
            recent.update((part, way) for part, way in zip(some, self.best_ways(some)) if way[2] > ROUNDING)
        # Between equal scores the search decides.
        for part in new.difference(recent):
            (score, ids), *others = self.search(part, 2)
            recent[part] = array("i", ids).tobytes(), score, score - others[0][0] if others else inf
        return recent

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """Score and ids of the ``n_best`` best segmentations, best first."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Sequence[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """What :meth:`encode` gives for each text, quicker."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self._parts.findall(MARK + text.replace(" ", MARK)) if text else []
                     for text in texts[start:start + TEXTS_AT_ONCE]]
            known = self.remember(set(chain.from_iterable(split)))
            for parts in split:
                yield self.join(parts, list(map(known.__getitem__, parts)))

    def join(self, parts: list[str], found: list[tuple[bytes, float, float]]) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text from its parts and what is remembered of them."""
        pieces = list(map(itemgetter(0), found))
        losses = np.fromiter(map(itemgetter(2), found), float, len(found))
        total = sum(map(itemgetter(1), found))
        best = b"".join(pieces)
        segmentations = []
        for loss, changes in smallest_sums(self.least_losses(parts, losses), self.n_best):
            ids = best
            for (at, others), choice in sorted(changes, reverse=True):  # from the end, so that earlier places stay right
                start = sum(map(len, pieces[:at]))
                ids = b"".join((ids[:start], array("i", others[choice]).tobytes(), ids[start + len(pieces[at]):]))
            segmentations.append((total - loss, np.frombuffer(ids, np.int32)))
        return segmentations

    def least_losses(self, parts: list[str], losses: np.ndarray) -> list[tuple[tuple, list[float]]]:
        """The parts that can differ in the next best segmentations: place, other segmentations and what each loses."""
        wanted = min(self.n_best - 1, len(parts))
        if not wanted:
            return []
        limit = np.partition(losses, wanted - 1)[wanted - 1] + ROUNDING
        near = np.flatnonzero((losses <= limit) & (losses < inf)).tolist()
        ways = {part: self.search(part, self.n_best) for part in {parts[at] for at in near}}
        choices = []
        for at in near:
            (score, _), *others = ways[parts[at]]
            choices.append(([score - other for other, _ in others], at, tuple(ids for _, ids in others)))
        return [((at, others), lost) for lost, at, others in nsmallest(self.n_best - 1, choices)]

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` stand for, without the space that encoding puts in front."""
        return b"".join(map(self._table.__getitem__, ids))[1:].decode("utf-8", "replace")


def smallest_sums(choices: Sequence[tuple[int, Sequence[float]]], n: int) -> list[tuple[float, tuple]]:
    """The ``n`` smallest sums of at most one number from each of the named lists; the empty sum is the first.

    Each comes with what it adds up: names of lists and places in them.
    """
    sums: list[tuple[float, tuple]] = [(0.0, ())]
    for name, losses in choices:
        sums = nsmallest(n, sums + [(s + x, (*taken, (name, i))) for s, taken in sums for i, x in enumerate(losses)])
    return sums


@lru_cache(maxsize=1)
def load_lattice(model_file: str, n_best: int) -> PieceLattice:
    """The lattice of a model; a worker keeps it from task to task."""
    return PieceLattice(SentencePieceProcessor(model_file=model_file), n_best)


def ship_model(spark: SparkSession, folder: str | None = None, name: str = MODEL_FILE) -> str:
    """Send a model file from ``folder`` (by default that of TOKENIZER_DIR) to every executor."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return name


def encode_texts(docs: DataFrame, model: str, text: str = "text", *, n_best: int = 2) -> DataFrame:
    """Add ``pieces``, ``n_pieces``, ``scores``, ``other_pieces`` and ``restored`` to every document.

    ``pieces`` are the ids of the best segmentation of the whole text, and
    ``scores`` the scores of its ``n_best`` best, best first. ``other_pieces``
    holds the ids of those after the best, in the order of their scores;
    ``restored`` tells whether decoding gives back the very text. ``model`` is a name from :func:`ship_model`. A null text has null pieces, an empty one
    none. Repeated rows are encoded alike; columns that already bear the new
    names are replaced.
    """
    # Arrow arrays, because pandas columns would take every list of ids apart again.
    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = load_lattice(SparkFiles.get(model), n_best)
        lattice._known = worker_memory("pieces", SparkFiles.get(model), n_best)

        def rows(values: list[str | None]) -> Iterator[tuple]:
            encoded = lattice.encode_all([value for value in values if value is not None])
            for value in values:
                if value is None:
                    yield (None,) * len(ARROW_TYPES)
                    continue
                scores, (ids, *others) = zip(*next(encoded), strict=True)
                yield ids, len(ids), scores, others, lattice.decode(ids.tolist()) == value

        for texts in batches:
            # Small parts, so that a batch of long texts does not hold all its pieces at once.
            for start in range(0, len(texts), ROWS_AT_ONCE):
                columns = zip(*rows(texts[start:start + ROWS_AT_ONCE].to_pylist()), strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, ARROW_TYPES.values(), strict=True)], list(ARROW_TYPES))

    encoded = docs.drop("pieces", "n_pieces", "scores", "other_pieces", "restored").withColumn("__e", encode(F.col(text)))
    return encoded.select("*", "__e.*").drop("__e")


def decode_pieces(encoded: DataFrame, model: str, pieces: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that the ids in ``pieces`` stand for; null for null."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = load_lattice(SparkFiles.get(model), 1)
        for lists in batches:
            yield pd.Series([None if ids is None else lattice.decode(ids) for ids in lists], dtype=object)

    return encoded.withColumn("decoded", decode(F.col(pieces)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids and scores of the best segmentations of every document, and whether decoding gives the text back."""
    model = ship_model(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model).select("doc_id", "n_pieces", "scores", "pieces", "other_pieces", "restored")

"""Periodic runs in texts: stretches of words that repeat themselves, found by recompression.

The words are compressed level by level, in turn by blocks (repeats of one symbol)
and by pairs, into a run-length grammar in which equal stretches of text have
equal symbols but for a few at their ends. How far two places of the text agree is
then read from the grammar by climbing up and down its levels, without a suffix array.

A run of period q that is at least four periods long holds a place i, among the
multiples of 3q, whose word and the one q later are equal. These places, for all q,
are few (a harmonic sum); extending each to both sides gives the exact runs. All texts of
a batch are compressed together, with a symbol of its own after each, so that NumPy
works on long arrays however short the texts are.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, compress, count
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A run is at least so many words and so many periods long.
MIN_WORDS, MIN_PERIODS = 6, 4
# Texts are compressed together up to this many bytes; a longer text is compressed alone.
CHUNK_BYTES = 1 << 21
# Candidates extended at once.
CANDIDATES = 1 << 18
ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)   # mixes symbols before one of their bits is read
FOUND = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
FOUND_ARROW = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                         ("collapsed", pa.string())])


@dataclass(frozen=True)
class Level:
    """Symbols of one level, and how many of them each symbol of the next level stands for."""

    symbols: np.ndarray
    sizes: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], self.sizes[::-1], self.blocks)


def _named(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, second: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """The next level: one new symbol for each different pair of first symbol and ``second``."""
    above = symbols[starts]
    joined = sizes > 1
    codes, names = pd.factorize((above[joined] << 32) | second[joined])
    above[joined] = fresh + codes
    return above, fresh + len(names)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Levels of the grammar, from the given symbols (from 0 on) until no symbol is left twice."""
    levels: list[Level] = []
    fresh, turn = int(symbols.max(initial=-1)) + 1, 0
    while len(pd.unique(symbols)) < len(symbols):
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(starts) < len(symbols):
            sizes = np.diff(starts, append=len(symbols))
            levels.append(Level(symbols, sizes, True))
            symbols, fresh = _named(symbols, starts, sizes, sizes, fresh)
        # Neighbours differ now, so their mixed values differ in a bit whose turn comes.
        bit = (symbols.astype(np.uint64) * ODD_FACTOR >> np.uint64(63 - turn % 64)) & np.uint64(1) == 1
        turn += 1
        rising, falling = ~bit[:-1] & bit[1:], bit[:-1] & ~bit[1:]
        paired = rising if rising.sum() >= falling.sum() else falling
        if paired.any():
            starts = np.flatnonzero(np.append(True, ~paired))
            sizes = np.diff(starts, append=len(symbols))
            levels.append(Level(symbols, sizes, False))
            symbols, fresh = _named(symbols, starts, sizes, np.append(symbols[1:], 0)[starts], fresh)
    return levels


class Agreement:
    """Answers how many symbols agree from two different places on."""

    def __init__(self, levels: Sequence[Level]):
        self.levels = []
        for level in levels:
            size = len(level.symbols)
            starts = np.append(0, np.cumsum(level.sizes))
            above = np.full(size + 1, -1)
            above[starts] = np.arange(len(starts))
            # Symbols left in the block from each place on; pairs are walked symbol by symbol.
            rest = np.append(np.repeat(starts[1:], level.sizes) - np.arange(size), 0) if level.blocks else None
            self.levels.append((np.append(level.symbols, -1), starts, above, rest))

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of equal symbols from ``first`` and from ``second`` on, for arrays of places."""
        at = np.stack([first, second])
        live, waiting = np.arange(len(first)), []
        for symbols, _, above, rest in self.levels:
            a, b = at[:, live]
            same = symbols[a] == symbols[b]
            inside = same & ((above[a] < 0) | (above[b] < 0))
            hop = inside * (1 if rest is None else np.minimum(rest[a], rest[b]))
            a, b = above[a + hop], above[b + hop]
            # One of them still lies within a block, so the next symbols differ.
            climbs = same & (a >= 0) & (b >= 0)
            at[:, live] += hop
            waiting.append(live[~climbs])
            live = live[climbs]
            at[0, live], at[1, live] = a[climbs], b[climbs]
        for (symbols, starts, _, rest), stayed in zip(reversed(self.levels), reversed(waiting)):
            a, b = starts[at[:, live]]
            hop = (symbols[a] == symbols[b]) * (1 if rest is None else np.minimum(rest[a], rest[b]))
            at[0, live], at[1, live] = a + hop, b + hop
            live = np.append(live, stayed)
        return at[0] - first


def _candidates(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of the grid whose symbols agree, in rising period, some at a time."""
    places, periods, held = [], [], 0
    for period in range(1, longest // MIN_PERIODS + 1):
        step = (MIN_PERIODS - 1) * period
        found = np.flatnonzero(symbols[:-period:step] == symbols[period::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs of up to ``longest`` symbols, by start and length."""
    levels = recompress(symbols)
    ahead, behind = Agreement(levels), Agreement([level.mirrored() for level in levels])
    found = [np.empty((0, 3), np.int64)]
    for place, period in _candidates(symbols, longest):
        before = behind(len(symbols) - place, len(symbols) - place - period)
        runs = np.stack([place - before, before + ahead(place, place + period) + period, period], axis=1)
        kept = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
        found.append(kept[np.unique(kept[:, :2], axis=0, return_index=True)[1]])
    runs = np.concatenate(found)
    # Periods rise, so the first of equal stretches has the smallest.
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _collapse(texts: Sequence[bytes]) -> Iterator[dict]:
    """Runs and collapsed text of every text."""
    split = [text.split() for text in texts]   # bytes are split at ASCII white space only
    numbers = defaultdict(count().__next__)
    ends = np.cumsum([len(words) + 1 for words in split])
    symbols = np.fromiter(map(numbers.__getitem__, chain.from_iterable(
        chain(words, (end,)) for words, end in zip(split, ends.tolist()))), np.int64, ends[-1])
    runs = find_runs(symbols, max(map(len, split)))
    steps = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps) == 0
    of_text = np.searchsorted(runs[:, 0], np.append(0, ends))
    for k, words in enumerate(split):
        start, own = ends[k] - len(words) - 1, runs[of_text[k]:of_text[k + 1]]
        if len(own):
            words = compress(words, kept[start:ends[k]].tolist())
        yield {"runs": [{"start": s - start, "length": n, "period": p} for s, n, p in own.tolist()],
               "collapsed": b" ".join(words).decode()}


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        chunk.append(text or b"")
        held += len(chunk[-1])
        if held >= CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the periodic runs of ``text``, and ``collapsed``, the text with one period of each.

    A run is a stretch of words with smallest period ``period`` that no
    neighbouring word continues, at least six words and four periods long;
    ``start`` counts words from 0. Runs come by start, then period. What a run repeats
    after its first period is left out of ``collapsed``, whose words are joined by one space.

    Null texts, empty ones and those without words have no run and collapse to an
    empty text. Rows are looked at one by one, whole and however long; repeated rows get
    equal results, an empty table stays empty, and columns named ``runs`` or
    ``collapsed`` are replaced.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(chain.from_iterable(map(_collapse, _chunks(batch["__text"]))), FOUND_ARROW)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results.flatten()],
                                             [*batch.schema.names[:-1], "runs", "collapsed"])

    rows = docs.drop("runs", "collapsed")
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(FOUND)])
    return docs.select(*rows.columns, F.col(text).alias("__text")).mapInArrow(found, schema)

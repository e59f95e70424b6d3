"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
its size follows the text, and the share of one text that lies in another can be
told from their sketches alone, however unequal their lengths. Two sketches of
one fraction merge into that of both texts by a plain union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import bind, words

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST = 8


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """63-bit hashes of all windows of ``width`` words; a shorter text is one window, one without words has none."""
    def windows(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - width, F.lit(0))
        return F.when(F.size(hashed) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashed, i + k) for k in range(width)]), 1))).otherwise(F.array().cast("array<bigint>"))

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), windows)


def sketch(text: Column, fraction: float = FRACTION, least: int = LEAST, width: int = SHINGLE_WORDS) -> Column:
    """The distinct shingle hashes in the lowest ``fraction`` of the hash range, sorted.

    A text with fewer than ``least`` of them keeps its ``least`` lowest hashes,
    so that short texts can be told apart too. Null texts and texts without
    words give an empty sketch.
    """
    highest = F.lit(min(int(fraction * (1 << 63)), (1 << 63) - 1))
    return bind(shingle_hashes(text, width), lambda hashes: bind(
        F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h <= highest))),
        lambda kept: F.when(F.size(kept) >= least, kept).otherwise(
            F.slice(F.sort_array(F.array_distinct(hashes)), 1, least))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one holds too, from 0 to 1.

    Two empty sketches are alike (1), an empty one is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def merge_sketches(sketches: Column) -> Column:
    """Aggregate: the sketch of all texts of a group together, from their sketches."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(sketches))))


def as_text(sketched: Column) -> Column:
    """A sketch as text: its hashes as 16 hexadecimal digits each."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def fingerprint_texts(docs: DataFrame, text: str = "text", name: str = "sketch", *,
                      fraction: float = FRACTION, least: int = LEAST, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add column ``name``, the sketch of column ``text``.

    Rows are looked at one by one: repeated rows get equal sketches, null and
    empty texts an empty one, an empty table stays empty, and a column that is
    already called ``name`` is replaced. Very long texts are sketched whole.
    """
    return docs.withColumn(name, sketch(F.col(text), fraction, least, width))

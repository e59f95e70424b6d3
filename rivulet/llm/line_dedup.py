"""Removal of lines that repeat an earlier line of the corpus, exactly or but for one word.

Exact repeats meet by the hash of the line. Near repeats meet through their
deletion neighbourhood: a line emits, as hashed keys, itself, itself without
each word, and itself with each word left open. Two lines are within one word
(replaced, added or left out) exactly when they share such a key, so every key
needs only the earliest line behind it, never the pairs of lines in it. The
edit distance of what was found is verified on the words.

Only lines that share their first or last half with another line can be within
one word of it; the others emit no neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import SPACES, bind, words
from rivulet.operators.sequence import ordered_scan
from rivulet.session import read_table, store

# Word-pair hashes are cut to 40 bits so that their sum over a line cannot overflow.
PAIR_BITS = 40
WORD = r"[^\x20\x09-\x0D]"
# Bits of the table that tells which hashes may be wanted: 8 MB for a corpus of any size.
SIEVE_BITS = 1 << 26


def likely_among(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``hashed`` is not in the only column of ``wanted``.

    No row that is wanted goes, so a join after this gives the same result but
    shuffles little else. The table of bits that is broadcast has a fixed size.
    """
    def place(value: Column) -> tuple[Column, Column]:
        spot = F.pmod(value, F.lit(SIEVE_BITS))
        return F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    bucket, bit = place(F.col(wanted.columns[0]))
    sieve = (wanted.select(bucket.alias("__bucket"), bit.alias("__bit")).repartition("__bucket")
             .groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bits")))
    bucket, bit = place(F.col("__hash"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__hash", hashed).withColumns({"__bucket": bucket, "__bit": bit})
            .join(F.broadcast(sieve), "__bucket")
            .where(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1).select(*rows.columns))


def _with_halves(lines: DataFrame, min_words: int) -> DataFrame:
    """Add ``halves``: keys of which two lines within one word of each other share one at least; null for short lines.

    Works on the text itself, which is much cheaper than splitting every line of a corpus. The columns are added
    one after the other so that each is computed once for all keys.
    """
    line, plain, size = F.col("line"), F.col("plain"), F.col("size")
    odd = line.contains("  ") | line.rlike(r"[\x09-\x0D]")

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.xxhash64(F.lit("first"), shorter, F.call_function("substring_index", plain, F.lit(" "), half)),
                F.xxhash64(F.lit("last"), shorter, F.call_function("substring_index", plain, F.lit(" "), -half))]
    return (lines.withColumn("plain", F.btrim(F.when(odd, F.regexp_replace(line, SPACES, " ")).otherwise(line)))
            .withColumn("size", F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
            .withColumn("halves", F.when(size >= min_words, F.array(*keys(size), *keys(size - 1))))
            .drop("plain", "size"))


# Kinds of variants: the line itself, one word left out, one word left open.
LINE, WITHOUT, OPEN = range(3)


def _neighbourhood(ws: Column, first: Column, last: Column) -> Column:
    """``key`` and ``kind`` of every variant that may match.

    A word can only differ outside a half that the line shares, so ``first``
    and ``last`` (whether that half is shared) tell which places to vary. A
    variant's key is the sum of the hashes of its neighbouring word pairs,
    which a deletion changes in one place only.
    """
    def pair(a: Column, b: Column) -> Column:
        return F.pmod(F.xxhash64(a, b), F.lit(1 << PAIR_BITS))

    framed = F.concat(F.array(F.lit("")), ws, F.array(F.lit("")))
    pairs = bind(framed, lambda f: F.transform(
        F.sequence(F.lit(1), F.size(f) - 1), lambda i: pair(F.get(f, i - 1), F.get(f, i))))
    def variants(f: Column, p: Column) -> Column:
        total = F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a + x)
        half = F.floor((F.size(ws) - 1) / 2)
        places = F.filter(F.sequence(F.lit(1), F.size(f) - 2),
                          lambda i: (first & (i > half)) | (last & (i <= F.size(ws) - half)))
        return bind(total, lambda t: F.concat(
            F.array(F.struct(t.alias("key"), F.lit(LINE).alias("kind"))),
            F.transform(places, lambda i: F.struct(
                (t - F.get(p, i - 1) - F.get(p, i) + pair(F.get(f, i - 1), F.get(f, i + 1))).alias("key"),
                F.lit(WITHOUT).alias("kind"))),
            F.transform(places, lambda i: F.struct(
                F.xxhash64(t - F.get(p, i - 1) - F.get(p, i), F.get(f, i - 1), F.get(f, i + 1), i).alias("key"),
                F.lit(OPEN).alias("kind")))))
    return bind(framed, lambda f: bind(pairs, lambda p: variants(f, p)))


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether replacing, adding or leaving out one word at most turns ``a`` into ``b``."""
    def agreeing(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda u, v: F.coalesce(u == v, F.lit(False))), False)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(x), F.size(y)))
    longest = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & (agreeing(a, b) + agreeing(F.reverse(a), F.reverse(b)) >= longest - 1))


def near_repeats(lines: DataFrame) -> DataFrame:
    """Those of the distinct ``lines`` that an earlier line matches but for one word.

    ``lines`` holds ``rank`` (its order), ``ws`` (its words), ``first`` and
    ``last`` (whether another line has that half). Returns ``rank``.
    """
    variants = (lines.select("rank", F.explode(_neighbourhood(F.col("ws"), F.col("first"), F.col("last"))).alias("v"))
                .select("rank", "v.*"))
    first = store(variants.groupBy("key").agg(*[
        F.min(F.when(F.col("kind") == kind, F.col("rank"))).alias(name)
        for kind, name in ((LINE, "line"), (WITHOUT, "without"), (OPEN, "open"))],
        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "shared-variants")
    # Lines with the same word open differ in it; a line and one with a word more differ in that word.
    earlier = (F.when(F.col("kind") == LINE, F.col("without")).when(F.col("kind") == WITHOUT, F.col("line"))
               .otherwise(F.col("open")))
    found = (likely_among(variants, F.col("key"), first.select("key")).join(first, "key")
             .select("rank", earlier.alias("earlier"))
             .where(F.col("earlier") < F.col("rank")).distinct())
    other = lines.select(F.col("rank").alias("earlier"), F.col("ws").alias("earlier_ws"))
    return (found.join(lines, "rank").join(other, "earlier")
            .where(_within_one_word(F.col("ws"), F.col("earlier_ws"))).select("rank").distinct())


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", *, min_words: int = 4) -> DataFrame:
    """Drop every line that repeats an earlier one and add ``removed_lines``.

    Earlier goes by ``key`` (nulls last), then text, then line number; the
    earliest copy stays where it is. Lines of fewer than ``min_words`` words
    go only when they repeat one exactly, and lines without words stay, as they
    part paragraphs. A null text stays null and an empty one empty. Rows that
    repeat both key and text are one document to this operator and come out
    alike. A ``removed_lines`` column of the input is replaced.
    """
    docs = docs.drop("removed_lines")
    place = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    lines = docs.select(place.alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("no", "line"))
    seen = store(_with_halves(lines.where(F.col("line").rlike(WORD)), min_words).select(
        "doc", "no", F.xxhash64("line").alias("line"), "halves"), "line-hashes")
    here = F.struct("doc", "no")
    distinct = store(seen.groupBy("line").agg(F.min(here).alias("place"), F.count(F.lit(1)).alias("n"),
                                              F.min("halves").alias("halves")), "distinct-lines")
    halves = distinct.select("place", F.posexplode("halves").alias("side", "half"))
    shared = store(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("half"),
                   "repeated-halves")
    # Not a semi join, which Spark would move to before the cheap filter.
    suspects = store(likely_among(halves, F.col("half"), shared).join(shared, "half").groupBy("place").agg(
        F.max(F.col("side") % 2 == 0).alias("first"), F.max(F.col("side") % 2 == 1).alias("last")), "shared-halves")
    ranked = store(ordered_scan(suspects, [], ["place.doc.no_key", "place.doc.key", "place.doc.text", "place.no"], position="rank"), "suspects")
    by_doc = ranked.groupBy("place.doc").agg(F.collect_list(F.struct("rank", "place.no", "first", "last")).alias("which"))
    suspect_lines = store(
        likely_among(docs.select(place.alias("doc"), F.col(text).alias("text")), F.xxhash64("doc"),
                     ranked.select(F.xxhash64("place.doc").alias("doc"))).dropDuplicates(["doc"]).join(by_doc, "doc")
        .select(F.inline("which"), F.split(F.col("text"), "\n").alias("lines"))
        .select("rank", "first", "last", words(F.get("lines", F.col("no"))).alias("ws")), "suspect-lines")
    near = near_repeats(suspect_lines).join(ranked, "rank").select("place", F.lit(True).alias("near"))
    repeated = (distinct.select("line", "place", "n").join(near, "place", "left")
                .where((F.col("n") > 1) | F.col("near")).select("line", F.col("place").alias("first"), "near"))
    # Stored, so that nothing of the search is held any more while the texts are shuffled.
    gone = store(seen.select("doc", "no", "line").join(repeated, "line")
                 .where(F.col("near") | (here != F.col("first")))
                 .groupBy("doc").agg(F.collect_set("no").alias("gone")), "removed-lines")
    removed = F.col("__gone.gone")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains(removed, i))
    return (docs.withColumn("__doc", place)
            .join(gone.select(F.col("doc").alias("__doc"), F.struct("gone").alias("__gone")), "__doc", "left")
            .withColumns({text: F.when(removed.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
                          "removed_lines": F.coalesce(F.array_size(removed), F.lit(0))})
            .select(*docs.columns, "removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document or line already has."""
    return dedup_lines(read_table(spark, data_dir, "documents"))

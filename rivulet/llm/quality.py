"""Line-first quality cleaning.

Every line of a document is judged on its own: punctuation, navigation and
boilerplate rules remove the lines that are not prose, and a document that
loses too much of its text that way is rejected as a whole. Everything is a
column expression on one row, so the job has no shuffle and no state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import bind, words
from rivulet.session import read_table

SYMBOLS = r"[#*$%&|<>]"
SENTENCE_MARKS = r"[.!?:;…。！？؟।]"
SEPARATORS = r"[|›»·•→>]"
# Short lines with these phrases belong to a site, not to its text.
BOILERPLATE = (r"(?i)all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
               r"|enable javascript|lorem ipsum|subscribe to our|click here|read more|share (this|on)|log ?in|sign ?(in|up)")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document verdict.

    ``symbol_share``: symbols per word from which a line is noise.
    ``separator_share``: separators per word from which a line is navigation.
    ``prose_words``: a line of this many words needs a sentence mark, some
    variety of words and some lower-case letters.
    ``variety``: least share of distinct words in such a line.
    ``boilerplate_words``: longest line that a boilerplate phrase removes.
    ``max_loss``: share of its words beyond which a document is rejected.
    """

    symbol_share: float = 0.3
    separator_share: float = 0.2
    prose_words: int = 8
    variety: float = 0.3
    boilerplate_words: int = 12
    max_loss: float = 0.5


def _line_passes(line: Column, line_words: Column, rules: LineRules) -> Column:
    n = F.size(line_words)
    long_line = n >= rules.prose_words
    punctuation = ((F.regexp_count(line, F.lit(SYMBOLS)) >= n * rules.symbol_share)
                   | (long_line & ~line.rlike(SENTENCE_MARKS))
                   | (long_line & (F.upper(line) == line) & (F.lower(line) != line))
                   | (long_line & (F.size(F.array_distinct(line_words)) < n * rules.variety)))
    navigation = F.regexp_count(line, F.lit(SEPARATORS)) > F.greatest(F.lit(1.0), n * rules.separator_share)
    boilerplate = (n <= rules.boilerplate_words) & line.rlike(BOILERPLATE)
    return ~(punctuation | navigation | boilerplate)


def repeated_words(all_words: Column, window: int = 5) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more."""
    hashes = F.when(F.size(all_words) >= window, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_words) - (window - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(all_words, i, window)))).otherwise(F.array().cast("array<bigint>"))

    def covered(hs: Column) -> Column:
        ranked = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ranked, lambda r: F.sort_array(F.transform(
            F.filter(F.transform(r, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))).alias("again"))),
                lambda x: x["again"]),
            lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + (i + window - F.greatest(i, acc["end"]))).cast("long").alias("n"),
                                    (i + window).alias("end")),
            lambda acc: acc["n"])

    return bind(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long"))
                .otherwise(covered(hs)))


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, ``kept_words`` and ``lines_kept`` to every document.

    ``clean_text`` joins the lines that pass every rule; ``lines_kept`` is false
    when the removed lines hold more than ``max_loss`` of the words. A null or
    empty text has an empty clean text and passes (it lost nothing). Rows are
    judged one by one, so repeated rows get the same answer; columns that
    already bear these names are replaced.
    """
    judged = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
        lambda line: bind(words(line), lambda ws: F.struct(
            line.alias("line"), F.size(ws).alias("n"),
            ((F.size(ws) == 0) | _line_passes(line, ws, rules)).alias("ok"))))
    summed = bind(judged, lambda lines: bind(F.filter(lines, lambda x: x["ok"]), lambda ok: F.struct(
        F.array_join(F.transform(ok, lambda x: x["line"]), "\n").alias("clean_text"),
        F.aggregate(ok, F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("kept_words"),
        F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("all_words"))))
    result = docs.withColumn("__judged", summed)
    return (result.withColumns({
        "clean_text": F.col("__judged.clean_text"), "kept_words": F.col("__judged.kept_words"),
        "lines_kept": F.col("__judged.kept_words") >= F.col("__judged.all_words") * (1 - rules.max_loss)})
        .drop("__judged"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "lines_kept", "kept_words",
        bind(words(text), lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(worded_lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"))
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    return counted.select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("lines_kept")).alias("kept"), "kept_words")

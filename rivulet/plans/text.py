"""Jobs over free-text lines: tokenizing, word counts, exports and pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import MODES, raw_parts, tokens, tokens_from_parts
from rivulet.functions.time import utc_day
from rivulet.operators.aggregates import heavy_hitters, top_k_per_group
from rivulet.operators.sequence import ordered_scan
from rivulet.session import new_output_dir, read_table
from rivulet.streaming.batches import run_threshold_batches
from rivulet.streaming.ingest import stream_table

# Heavy hitters: every word with at least this share of all tokens ...
HEAVY_HITTER_SUPPORT = 0.001
# ... with counts off by at most this share.
HEAVY_HITTER_ERROR = 0.00025
WORD_LIST_KEY = "l_words"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def line_tokens(lines: DataFrame, mode: str) -> DataFrame:
    """``line_id, ts_ms, pos, token`` for one tokenizing mode."""
    split = lines.select("line_id", "ts_ms", "line", raw_parts(F.col("line"), mode).alias("_parts"))
    return split.select("line_id", "ts_ms", F.posexplode(
        tokens_from_parts(F.col("_parts"), F.col("line"), mode)).alias("pos", "token"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line in each of the three tokenizing modes."""
    lines = text_lines(spark, data_dir)
    per_mode = [line_tokens(lines, m).select("line_id", F.lit(m).alias("mode"),
                                              F.col("pos").cast("int").alias("pos"), "token") for m in MODES]
    out = per_mode[0]
    for df in per_mode[1:]:
        out = out.unionByName(df)
    return out


def word_counts(lines: DataFrame, mode: str) -> DataFrame:
    return line_tokens(lines, mode).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word counts over all lines."""
    return word_counts(text_lines(spark, data_dir), "lower")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word totals (the empty leading token included)."""
    return word_counts(text_lines(spark, data_dir), "keep_case")


def word_count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts as cells of wide-column table ``user``."""
    counts = word_counts(text_lines(spark, data_dir), "keep_case").where(F.col("word") != "")
    return counts.select(F.col("word").alias("row_key"), F.lit("col_fam1").alias("family"),
                         F.lit("name").alias("qualifier"), F.col("count").cast("string").alias("value"))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated words in 2-second windows sliding every second."""
    toks = line_tokens(text_lines(spark, data_dir), "comma")
    counted = (toks.groupBy(F.window(F.timestamp_millis("ts_ms"), "2 seconds", "1 second"),
                            F.col("token").alias("word"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "word", "count")


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent case-insensitive words per UTC day."""
    toks = line_tokens(text_lines(spark, data_dir), "lower")
    counts = toks.groupBy(utc_day(F.col("ts_ms")).alias("day"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["day"], [F.col("count").desc(), F.col("word").asc()], 20,
                             spread=["word"])
    return ranked.select("day", "rank", "word", "count")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words with estimated counts, from bounded-size summaries."""
    toks = line_tokens(text_lines(spark, data_dir), "lower")
    return heavy_hitters(toks, "token", HEAVY_HITTER_SUPPORT, HEAVY_HITTER_ERROR).withColumnRenamed("token", "word")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row (only ``\\n`` ends a line)."""
    lines.select(F.col("line").alias("value")).write.option("lineSep", "\n").text(path)


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line to text files in a new folder and read them back."""
    out = new_output_dir(spark, "text_export")
    write_lines(text_lines(spark, data_dir), out)
    return spark.read.option("lineSep", "\n").text(out)


def ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines numbered from 0 in order of ``ts_ms``, then ``line_id``."""
    return ordered_scan(text_lines(spark, data_dir), [], ["ts_ms", "line_id"], position="n")


def word_list_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``l_words`` list after pushing every line onto its head in order.

    The head holds the line pushed last, so a line's position is its 0-based
    rank in descending push order.
    """
    lines = text_lines(spark, data_dir)
    ranked = ordered_scan(lines, [], [-F.col("ts_ms"), -F.col("line_id")], position="position")
    return ranked.select(F.lit(WORD_LIST_KEY).alias("list_key"), "position", F.col("line").alias("value"))


def cell_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a cell under sequential row keys ``0, 1, …``."""
    numbered = ordered_lines(spark, data_dir)
    return numbered.select(F.col("n").cast("string").alias("row_key"), F.lit("info").alias("family"),
                           F.lit("val").alias("qualifier"), F.col("line").alias("value"))


def threshold_batches(spark: SparkSession, data_dir: str, size: int = 1000, work_dir: str | None = None) -> DataFrame:
    """Case-keeping word records released in batches of ``size``.

    Released batches and the records left over are kept in ``work_dir``; a later call with the same folder
    takes the lines of new files only and fills up the batch that was left.
    """
    lines = stream_table(spark, data_dir, "text_lines").select(
        "line_id", "ts_ms", tokens(F.col("line"), "keep_case").alias("words"))
    batched = run_threshold_batches(lines, ["ts_ms", "line_id"], size, "words", work_dir or new_output_dir(spark, "batches"))
    return batched.select("line_id", "pos", F.col("item").alias("word"), "batch_no", "released")

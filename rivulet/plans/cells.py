"""Jobs over the wide-column store and the pattern feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import delimited_fields, strict_int
from rivulet.operators.sift import Sifted, sift
from rivulet.session import new_output_dir, read_table
from rivulet.sources.cells import scan_prefix
from rivulet.streaming.ingest import ingest_table, stream_accepted
from rivulet.streaming.patterns import run_next_match

PATTERN_FIRST_ID = 42
PATTERN_NEXT_MIN_ID = 10
# Lines that may arrive before an earlier one.
PATTERN_DISORDER = 1000


def cell_scan_prefix(spark: SparkSession, data_dir: str, family: str = "info", qualifier: str = "val",
                     prefix: str = "F") -> DataFrame:
    """Cells of ``family:qualifier`` whose current value starts with ``prefix``."""
    return scan_prefix(read_table(spark, data_dir, "wide_cells"), family, qualifier, prefix)


CELL_SCAN_PREFIX_SQL = """
SELECT row_key, cell_value AS value FROM (
  SELECT row_key, cell_value, row_number() OVER (PARTITION BY row_key ORDER BY write_ms DESC, cell_value DESC) AS rn
  FROM wide_cells WHERE family = 'info' AND qualifier = 'val') WHERE rn = 1 AND starts_with(cell_value, 'F')
"""


def sift_pattern_lines(lines: DataFrame) -> Sifted:
    """``id,name`` lines as events ``seq, id, name``, and the quarantined lines.

    Empty lines and lines without exactly two fields are skipped; two-field
    lines whose id is not a 32-bit integer are quarantined.
    """
    two = lines.withColumn("_f", delimited_fields(F.col("line"))).where((F.col("line") != "") & (F.size("_f") == 2))
    parsed = two.withColumn("id", strict_int(F.try_element_at(F.col("_f"), F.lit(1))))
    return sift(parsed, F.col("id").isNotNull(), ["seq", "id", F.try_element_at(F.col("_f"), F.lit(2)).alias("name")],
                ["seq", "line"])


def pattern_next(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every event with id 42 immediately followed by an event with id >= 10; unreadable lines are quarantined.

    Lines are read as a stream and may arrive somewhat out of order. A later call with the same ``work_dir``
    takes new lines only and goes on from the last event.
    """
    work_dir = work_dir or new_output_dir(spark, "pattern")
    stored = ingest_table(spark, data_dir, "pattern_lines", sift_pattern_lines, f"{work_dir}/lines")
    matches = run_next_match(
        stream_accepted(stored, f"{work_dir}/lines/rows"), "seq", ["seq", "id", "name"],
        lambda e: e["id"] == PATTERN_FIRST_ID, lambda e: e["id"] >= PATTERN_NEXT_MIN_ID, PATTERN_DISORDER, work_dir)
    label = F.concat(F.col("first_id").cast("string"), F.lit(","), F.col("first_name"), F.lit(" && "),
                     F.col("next_id").cast("string"), F.lit(","), F.col("next_name"))
    return matches.select(F.col("first_seq"), F.col("next_seq"), label.alias("label"))


def broadcast_element_prefix(spark: SparkSession, data_dir: str, position: int = 1) -> DataFrame:
    """Every pattern line prefixed with element ``position`` of the sorted rule ids.

    The few smallest ids are found by a distributed top-k; the chosen one is shipped to the tasks inside the plan.
    """
    smallest = read_table(spark, data_dir, "alert_rules").select("rule_id").orderBy("rule_id").limit(position + 1)
    chosen = smallest.orderBy(F.desc("rule_id")).first() if smallest.count() > position else None
    element = F.lit(None if chosen is None else str(chosen["rule_id"])).cast("string")
    lines = read_table(spark, data_dir, "pattern_lines")
    return lines.select("seq", F.concat(element, F.col("line")).alias("value"))


BROADCAST_ELEMENT_PREFIX_SQL = """
SELECT seq, CAST((SELECT rule_id FROM alert_rules ORDER BY rule_id LIMIT 1 OFFSET 1) AS VARCHAR) || line AS value
FROM pattern_lines
"""

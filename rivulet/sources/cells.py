"""Wide-column cells: scans of one column family and qualifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.latest import latest_per_key


def current_cells(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Current value of one column per row key: the version with the greatest
    ``write_ms``, ties to the greater value. The family and qualifier filter
    reaches the Parquet scan."""
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_per_key(column, ["row_key"], ["write_ms", "cell_value"], ["row_key", "cell_value"])


def scan_prefix(cells: DataFrame, family: str = "info", qualifier: str = "val",
                prefix: str = "F") -> DataFrame:
    """Row keys whose current value of ``family:qualifier`` starts with ``prefix``
    (a literal, case-sensitive)."""
    current = current_cells(cells, family, qualifier)
    return current.where(F.col("cell_value").startswith(F.lit(prefix))).select(
        "row_key", F.col("cell_value").alias("value"))

"""Rows sifted into accepted and rejected ones, kept together so that one pass writes both."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sifted:
    """``frame`` has an ``accepted`` and a ``rejected`` struct, of which each row fills one."""

    frame: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The accepted rows."""
        return self.frame.where(F.col("accepted").isNotNull()).select("accepted.*")

    @property
    def rejects(self) -> DataFrame:
        """The rejected rows, as they came and with what is known of the reason."""
        return self.frame.where(F.col("rejected").isNotNull()).select("rejected.*")


def sift(df: DataFrame, ok: Column, accepted: Sequence[str | Column], rejected: Sequence[str | Column]) -> Sifted:
    """Rows for which ``ok`` is true give the ``accepted`` columns, all others the ``rejected`` ones."""
    fits = F.coalesce(ok, F.lit(False))
    tested = df.withColumn("_fits", fits)
    return Sifted(tested.select(F.when(F.col("_fits"), F.struct(*accepted)).alias("accepted"),
                                F.when(~F.col("_fits"), F.struct(*rejected)).alias("rejected")))

"""Order-dependent scans (position, neighbouring rows, running aggregates) per key.

A window partitioned only by the key puts every row of a key into one task. Here
a key that holds more rows than an average task is cut into ranges of its full
order, with borders taken from a sample of its own rows, so that bursts,
outliers and shared leading values still give ranges of about equal size. Each
range is scanned with an ordinary window, and a summary with one row per range
carries values across the borders. The borders depend on values only, so every
branch of a plan agrees on them, also when a lost task is run again.

No more keys than there are shuffle partitions can exceed an average task, so
the borders and summaries, which pass through the driver, are bounded by the
number of partitions and not by the data. Rows that tie in the whole order
share a range, which keeps frames that include ties exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# Sampled rows per range from which its borders are taken.
SAMPLES_PER_RANGE = 100
_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``func`` of ``expr`` over the rows up to this one.

    ``expr`` may use the position and neighbour columns of the same scan. ``frame`` is
    ``rows`` (rows at or before this row in order), ``range`` (also every row
    tied with it) or ``before`` (rows with a strictly smaller order value;
    needs a single numeric order column).
    """

    name: str
    func: str
    expr: Column
    frame: str = "rows"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed(df: DataFrame) -> DataFrame:
    """The rows of a small, bounded table as values, so that plans using it do not compute it again."""
    return F.broadcast(df.sparkSession.createDataFrame(df.collect(), df.schema))


def _literal(value, data_type) -> Column:
    return F.lit(value).cast(data_type)


def _borders(base: DataFrame, partitions: int, keyed: bool) -> DataFrame | None:
    """``__k`` and its sorted range ``__borders`` for the keys larger than an average task."""
    seen = Observation()
    largest = (base.groupBy("__k").agg(F.count(F.lit(1)).alias("n"))
               .observe(seen, F.sum("n").alias("total"))
               .orderBy(F.desc("n")).limit(partitions))
    rows = largest.collect()
    average = (seen.get["total"] or 0) / partitions
    hot = [row for row in rows if row["n"] > max(average, 1)]
    if not hot or partitions == 1:
        return None
    if keyed:
        sized = base.select("__k", "__o").join(F.broadcast(base.sparkSession.createDataFrame(hot, largest.schema)), "__k")
    else:
        sized = base.select("__k", "__o", F.lit(hot[0]["n"]).alias("n"))
    ranges = F.ceil(F.col("n") / F.lit(average)).cast("int")
    drawn = F.pmod(F.xxhash64("__o"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * SAMPLES_PER_RANGE * ranges / F.col("n")
    sample = (sized.where(drawn)
              .groupBy("__k", ranges.alias("r")).agg(F.sort_array(F.collect_list("__o")).alias("s")))
    return _fixed(sample.select("__k", F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest("r", F.lit(2)) - 1),
        lambda i: F.get("s", F.floor(F.size("s") * i / F.col("r")).cast("int")))).alias("__borders")))


def _range_of(order: Column, borders: Column, partitions: int) -> Column:
    """Number of borders at or before ``order``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(partitions.bit_length()))])
    # The order goes in as an argument: Spark may move a filter on a column that only a lambda's body names to a
    # table without that column.
    return F.get(F.transform(F.array(order), lambda at: F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= F.size(borders)) & (F.get(borders, low + step - 1) <= at), low + step).otherwise(low))), F.lit(0))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], *,
                 position: str | None = None, lags: dict[str, str] | None = None,
                 leads: dict[str, str] | None = None, running: Sequence[Running] = (),
                 latest: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add order-dependent columns computed per key in ascending ``order``.

    ``position``: name of a 0-based position column within the key.
    ``lags`` and ``leads``: ``{output: column}``; the column's value on the
    previous or next row. ``running``: running aggregates, see :class:`Running`.
    ``latest``: ``{output: value}``; the value of the last earlier row that has one.
    With no keys, the whole table is one sequence. ``partitions`` defaults to
    the session's number of shuffle partitions. Rows are shuffled once, those of
    large keys up to once more, but ``df`` is read several times: where it is
    costly to compute, pass it through :func:`rivulet.session.store` first.
    """
    lags, leads, latest = dict(lags or {}), dict(leads or {}), dict(latest or {})
    if any(r.frame == "before" for r in running) and len(order) != 1:
        raise ValueError("a 'before' frame needs exactly one order column")
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys and order stay plain columns in the shuffled rows; the structs made of them would carry each value twice.
    names = [c if isinstance(c, str) and c in df.columns else f"__o{i}" for i, c in enumerate(order)]
    base = df.withColumns({n: _col(c) for n, c in zip(names, order) if not isinstance(c, str) or n != c})
    key = F.struct(*keys) if keys else F.struct(F.lit(0))
    place = F.struct(*[F.col(n).alias(f"o{i}") for i, n in enumerate(names)])
    hot = _borders(base.select(key.alias("__k"), place.alias("__o")), partitions, bool(keys))
    if hot is None:
        rows = base.withColumn("__range", F.lit(0))
    elif keys:
        rows = (base.withColumn("__k", key).join(hot, "__k", "left")
                .withColumn("__range", F.when(F.col("__borders").isNotNull(),
                                              _range_of(place, F.col("__borders"), partitions)))
                .drop("__k", "__borders"))
    else:
        found = hot.first()["__borders"]
        fields = base.select(place.alias("__o")).schema["__o"].dataType.fields
        borders = F.array(*[F.struct(*[_literal(b[f.name], f.dataType).alias(f.name) for f in fields]) for b in found])
        rows = base.withColumn("__range", _range_of(place, borders, partitions))

    group = ["__k", "__range"] if keys else ["__range"]
    ordered = Window.partitionBy(*keys, "__range").orderBy(*names)
    frames = {
        "rows": ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "range": ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "before": ordered.rangeBetween(Window.unboundedPreceding, -1),
    }
    across = Window.partitionBy("__k").orderBy("__range")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)

    def carried(scanned: DataFrame, totals: Sequence[Column], values: Sequence[Column]) -> DataFrame:
        """``scanned`` with ``values`` computed over the totals of the key's ranges."""
        summary = (scanned.where(F.col("__range").isNotNull()).groupBy(key.alias("__k"), "__range").agg(*totals)
                   .select(*group, *values))
        return scanned.withColumn("__k", key).join(_fixed(summary), group, "left").drop("__k")

    if position:
        rows = rows.withColumn("__at", F.row_number().over(ordered) - 1)
    for out, c in lags.items():
        rows = rows.withColumn(out, F.lag(c).over(ordered))
    for out, c in leads.items():
        rows = rows.withColumn(out, F.lead(c).over(ordered))
    for out, c in latest.items():
        rows = rows.withColumn(out, F.last(c, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    if hot is not None and (position or lags or leads or latest):
        # Null on the first and on the last row of a range, whose neighbours are in other ranges.
        if lags:
            rows = rows.withColumn("__previous", F.lag(F.lit(True)).over(ordered))
        if leads:
            rows = rows.withColumn("__next", F.lead(F.lit(True)).over(ordered))
        rows = carried(
            rows,
            [F.count(F.lit(1)).alias("__n"),
             *[F.max_by(c, place).alias(f"__c_{o}") for o, c in lags.items()],
             *[F.min_by(c, place).alias(f"__c_{o}") for o, c in leads.items()],
             *[F.max_by(c, F.when(c.isNotNull(), place)).alias(f"__c_{o}") for o, c in latest.items()]],
            [F.sum("__n").over(earlier).alias("__skip"),
             *[F.lag(f"__c_{o}").over(across).alias(f"__c_{o}") for o in lags],
             *[F.lead(f"__c_{o}").over(across).alias(f"__c_{o}") for o in leads],
             *[F.last(f"__c_{o}", ignorenulls=True).over(earlier).alias(f"__c_{o}") for o in latest]])
        for out in [*lags, *leads]:
            inside = F.col("__previous" if out in lags else "__next")
            rows = rows.withColumn(out, F.when(inside, F.col(out)).otherwise(F.col(f"__c_{out}")))
        for out in latest:
            rows = rows.withColumn(out, F.coalesce(out, f"__c_{out}"))
        if position:
            rows = rows.withColumn("__at", F.col("__at") + F.coalesce(F.col("__skip"), F.lit(0)))
    if position:
        rows = rows.withColumn(position, F.col("__at").cast("bigint"))

    for r in running:
        rows = rows.withColumn(f"__e_{r.name}", r.expr)
    local = rows
    for r in running:
        local = local.withColumn(r.name, _AGGS[r.func](f"__e_{r.name}").over(frames[r.frame]))
    if hot is not None and running:
        local = carried(
            local, [_AGGS[r.func](f"__e_{r.name}").alias(f"__t_{r.name}") for r in running],
            [_AGGS[r.func](f"__t_{r.name}").over(earlier).alias(f"__p_{r.name}") for r in running])
        for r in running:
            past, here = F.col(f"__p_{r.name}"), F.col(r.name)
            both = past + here if r.func == "sum" else (F.greatest if r.func == "max" else F.least)(past, here)
            local = local.withColumn(r.name, F.coalesce(both, past, here))
    return local.select(*df.columns, *([position] if position else []), *lags, *leads, *latest, *[r.name for r in running])

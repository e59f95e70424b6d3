"""Key-value store delivery.

The transforms compute what the store must hold; the writer delivers it from
the executors through a client made per partition, in chunks.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_values(df: DataFrame, client_factory: Callable[[], object], op: str,
                 columns: tuple[str, ...], chunk: int = 500) -> None:
    """Send ``op`` commands for each row of ``df``.

    ``op`` is ``set`` (``key, value``), ``hset`` (``hash_key, field, value``),
    ``sadd`` (``key, member``), or ``grow`` or ``lset`` (see :func:`write_list`). The client, made by
    ``client_factory()`` on the executor, must offer ``pipeline(op, rows)``.
    All of these are idempotent, so a replayed micro-batch leaves the store unchanged.
    """
    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        batch = []
        for row in rows:
            batch.append(tuple(row[c] for c in columns))
            if len(batch) >= chunk:
                client.pipeline(op, batch)
                batch = []
        if batch:
            client.pipeline(op, batch)

    df.select(*columns).foreachPartition(write_partition)


def write_list(df: DataFrame, client_factory: Callable[[], object], key: str, number: str, value: str) -> None:
    """Write lists as if each ``value`` had been pushed onto the head of list ``key`` in the order of ``number``.

    ``number`` counts a list's values from 0 as they are pushed. Counted from the tail, a value's place never
    changes, so parallel tasks write by place: first every list grows at its head to its new length
    (``grow``: key, length; a list that is long enough stays), then the values are set (``lset``: key, -1 for the
    value pushed first, -2 for the next, value). Repeated and later deliveries leave the right list.
    """
    lengths = df.groupBy(key).agg((F.max(number) + 1).alias("length"))
    write_values(lengths, client_factory, "grow", (key, "length"))
    write_values(df.select(key, (-F.col(number) - 1).alias("place"), value), client_factory, "lset", (key, "place", value))

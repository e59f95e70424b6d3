"""Delivery of rows to an outside store or topic, each row once although tasks and micro-batches may run again.

Registered with ``spark.dataSource.register(StagedSink)``, it is used like any other format, for
batches and streams::

    cells.write.format("staged").mode("append").option("client", "my_stores:cell_table").option("table", "user").save()

``client`` names a function by module and name. It gets the options and returns an object that offers

- ``stage(part, rows)``: keep a list of rows (tuples) under the name ``part``, out of readers' sight; parts come in several calls;
- ``publish(delivery, parts)``: make the rows of ``parts`` visible together, or do nothing if ``delivery`` was published before;
- ``discard(parts)``: forget them.

A task that fails and runs again stages its rows under a new name, and only the parts of tasks that succeeded are
published. A stream's micro-batch is published under its number, so that a repeated one changes nothing. The option
``delivery`` does the same for a batch job; without it, each run is a delivery of its own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from importlib import import_module
from itertools import batched
from typing import Iterator, Mapping

from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

ROWS_PER_CALL = 1000


@dataclass
class StagedPart(WriterCommitMessage):
    """Name under which a task has staged its rows."""

    name: str


class _Writer:
    def __init__(self, options: Mapping[str, str]):
        self.options = dict(options)
        self.delivery = self.options.get("delivery") or uuid.uuid4().hex

    def _client(self):
        module, name = self.options["client"].split(":")
        return getattr(import_module(module), name)(self.options)

    def write(self, iterator: Iterator[Row]) -> StagedPart:
        client, part = self._client(), uuid.uuid4().hex
        for rows in batched(iterator, ROWS_PER_CALL):
            client.stage(part, [tuple(row) for row in rows])
        return StagedPart(part)

    def _publish(self, delivery: str, messages: list[StagedPart | None]) -> None:
        self._client().publish(delivery, [m.name for m in messages if m])

    def _discard(self, messages: list[StagedPart | None]) -> None:
        self._client().discard([m.name for m in messages if m])


class _BatchWriter(_Writer, DataSourceWriter):
    def commit(self, messages: list[StagedPart | None]) -> None:
        self._publish(self.delivery, messages)

    def abort(self, messages: list[StagedPart | None]) -> None:
        self._discard(messages)


class _StreamWriter(_Writer, DataSourceStreamWriter):
    def commit(self, messages: list[StagedPart | None], batchId: int) -> None:
        self._publish(str(batchId), messages)

    def abort(self, messages: list[StagedPart | None], batchId: int) -> None:
        self._discard(messages)


class StagedSink(DataSource):
    """The format ``staged``, see the module's description."""

    @classmethod
    def name(cls) -> str:
        return "staged"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _BatchWriter(self.options)

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
        return _StreamWriter(self.options)

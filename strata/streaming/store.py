"""Tables that take in batch after batch, change together and stay small.

A batch adds its own rows as a new part of each table; readers choose the
rows that still count over all parts.  One small state file names the parts
of all tables and the last batch taken in, so a batch counts for every table
or for none, and a repeated batch changes nothing.

Parts are merged as they come in: whenever the newest ones, ``MERGED_AT_ONCE``
or more, together reach the size of the one before them, they all become one.
So the number of parts grows with the logarithm of the rows at most, and a row
is rewritten as rarely.  Parts lie in
numbered folders.  One that is no longer named is emptied and used again,
unless a reader still works on it.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: State files, written in turn: one that is being written never is the latest complete one.
STATES = 8
#: Fewer parts than this are left as they are: merging them would rewrite rows for little.
MERGED_AT_ONCE = 4
#: A reader that has not ended after so many hours is taken for lost.
READER_HOURS = 24


@dataclass(frozen=True)
class Kept:
    """A table's schema, and which rows of its parts still count.  ``newest``
    may be applied to any parts first and to the result with others later."""

    schema: StructType | str
    newest: Callable[[DataFrame], DataFrame]


class Store:
    """The tables below ``root``, for one writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Kept]):
        self.spark, self.root, self.tables = spark, root, dict(tables)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._emptied: set[str] = set()

    # Small files.

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _write(self, name: str, content: dict) -> None:
        out = self._fs.create(self._path(f"{self.root}/{name}"), True)
        try:
            out.write(json.dumps(content).encode())
        finally:
            out.close()

    def _read(self, name: str) -> dict | None:
        """The content of a small file, or None while it is incomplete or gone."""
        try:
            source = self._fs.open(self._path(f"{self.root}/{name}"))
            try:
                return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
            finally:
                source.close()
        except Exception:
            return None

    def state(self) -> dict:
        """The latest complete state: ``turn``, ``taken`` (the last batch of
        each stream) and ``parts`` (folder number and rows) of each table."""
        found = [s for name in self._names("state") if (s := self._read(f"state/{name}"))]
        return max(found, key=lambda s: s["turn"], default={"turn": 0, "taken": {}, "parts": {}})

    # Parts.

    def _folder(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/part={number:04d}"

    def _in_use(self, table: str, *states: dict) -> set[int]:
        """Numbers of the parts that these states or present readers name."""
        oldest = 1000 * (time.time() - 3600 * READER_HOURS)
        path = self._path(f"{self.root}/readers")
        leases = self._fs.listStatus(path) if self._fs.exists(path) else []
        held = [self._read(f"readers/{s.getPath().getName()}") for s in leases if s.getModificationTime() > oldest]
        return {number for s in [*states, *held] if s for number, _ in s["parts"].get(table, [])}

    def _add(self, table: str, rows: DataFrame, used: set[int]) -> list[list[int]]:
        """Write rows to a free folder; returns the new part, or none without rows."""
        number = next(n for n in range(len(used) + 1) if n not in used)
        folder = self._folder(table, number)
        self._emptied.discard(folder)
        rows.write.mode("overwrite").parquet(folder)
        n = self.spark.read.schema(self.tables[table].schema).parquet(folder).count()
        used.add(number)
        return [[number, n]] if n else []

    def _rows(self, table: str, parts: list[list[int]]) -> DataFrame:
        folders = [self._folder(table, number) for number, _ in parts]
        if not folders:
            return self.spark.createDataFrame([], self.tables[table].schema)
        return self.spark.read.schema(self.tables[table].schema).parquet(*folders)

    def _merged(self, table: str, parts: list[list[int]], used: set[int], everything: bool) -> list[list[int]]:
        """Merge the newest parts, as many as can be: each time, those after the first of them reach its size."""
        def due(i: int) -> bool:
            return len(parts) - i >= MERGED_AT_ONCE and sum(n for _, n in parts[i + 1:]) >= parts[i][1]

        first = 0 if everything else next((i for i in range(len(parts)) if due(i)), len(parts))
        if len(parts) - first < 2:
            return parts
        return parts[:first] + self._add(table, self.tables[table].newest(self._rows(table, parts[first:])), used)

    def _commit(self, before: dict, taken: dict, parts: dict) -> None:
        turn = before["turn"] + 1
        self._write(f"state/{turn % STATES}.json", {"turn": turn, "taken": taken, "parts": parts})
        now = self.state()
        for table, kept in self.tables.items():
            used = self._in_use(table, now)
            for name in self._names(table):
                number = int(name.split("=")[1])
                if number not in used and (folder := self._folder(table, number)) not in self._emptied:
                    self.spark.createDataFrame([], kept.schema).coalesce(1).write.mode("overwrite").parquet(folder)
                    self._emptied.add(folder)

    # What callers use.

    def has_taken(self, stream: str, batch: int) -> bool:
        """Whether this batch of the stream is in the tables already."""
        return self.state()["taken"].get(stream, -1) >= batch

    def take(self, stream: str, batch: int, changes: Mapping[str, DataFrame]) -> None:
        """Add a batch's rows to the tables, all at once; a batch taken before changes nothing."""
        before = self.state()
        if before["taken"].get(stream, -1) >= batch:
            return
        parts = dict(before["parts"])
        for table, rows in changes.items():
            used = self._in_use(table, before)
            parts[table] = self._merged(table, parts.get(table, []) + self._add(table, rows, used), used, everything=False)
        self._commit(before, before["taken"] | {stream: batch}, parts)

    def compact(self) -> None:
        """Merge each table into one part.  Readers get the same rows as before."""
        before = self.state()
        parts = {t: self._merged(t, p, self._in_use(t, before), everything=True) for t, p in before["parts"].items()}
        self._commit(before, before["taken"], parts)

    def read(self, table: str) -> DataFrame:
        """The rows that count now.  For work that may outlast the next batches use ``reading``."""
        return self.tables[table].newest(self._rows(table, self.state()["parts"].get(table, [])))

    @contextmanager
    def reading(self) -> Iterator[Callable[[str], DataFrame]]:
        """All tables as they are now: yields a function from a table's name to
        its rows, which stay in place until the block ends."""
        name = f"readers/{uuid.uuid4().hex}.json"
        state = None
        # Held before it is certain that no batch came between: only then are the parts safe.
        while state != (now := self.state()):
            state = now
            self._write(name, {"parts": state["parts"]})
        try:
            yield lambda table: self.tables[table].newest(self._rows(table, state["parts"].get(table, [])))
        finally:
            self._fs.delete(self._path(f"{self.root}/{name}"), False)

    def stored_rows(self, table: str) -> int:
        """Rows in all files that the table occupies, those that no longer count included."""
        folders = [f"{self.root}/{table}/{name}" for name in self._names(table)]
        return self.spark.read.schema(self.tables[table].schema).parquet(*folders).count() if folders else 0

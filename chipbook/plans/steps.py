"""Keyed tables that several jobs can write at the same time.

A table is a folder of steps, each a Parquet dataset that one write has added, and a log.
Every version of the table is one small file in the log that names the steps in force. A
write first puts its rows into a step of its own and then tries to add the next version. Only
one of several writers can add it; the others look at the new version and try again. A write
that dies before is never read, and no stored row is ever replaced in place.

Steps hold only the rows that a write brings. Reading settles which row of a key counts: the
greatest by the table's `order`, then the one of the later step. So the order in which two
writers end doesn't matter, and a write costs the same however large the table is. When
several steps of like size have gathered, the writer puts them together in a new step. Their
number thus grows with the logarithm of the rows. Steps no longer in force stay on disk, for
readers that still use them.

The file system must refuse to rename a file to a name that is taken, as HDFS does. On an
object store that doesn't, keep to one writer at a time.
"""

import json
import os
import random
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_AT = 8  # steps of like size that are put together
GROWTH = 2  # a step is alike if it has at most this many times the rows of all later ones


@dataclass(frozen=True)
class Step:
    name: str
    rows: int
    first: str | None = None  # the earliest date among its rows, if they have any
    days: str = "0"  # which days from `first` on it holds, one bit each, as a hexadecimal number

    def holds(self, day: str) -> bool:
        if self.first is None:
            return False
        gap = (date.fromisoformat(day) - date.fromisoformat(self.first)).days
        return gap >= 0 and bool(int(self.days, 16) >> gap & 1)


def _described(rows: DataFrame, name: str) -> Step:
    if "date" not in rows.columns:
        return Step(name, rows.count())
    per_day = rows.groupBy("date").count().collect()  # at most a row per calendar day
    days = [r[0] for r in per_day if r[0] is not None]
    if not days:
        return Step(name, sum(r[1] for r in per_day))
    first = min(days)
    bits = sum(1 << (day - first) // timedelta(1) for day in days)
    return Step(name, sum(r[1] for r in per_day), first.isoformat(), f"{bits:x}")


class VersionTaken(Exception):
    """Another writer has added this version."""


@dataclass(frozen=True)
class Table:
    """A table at `path`. Without `keys` it keeps all rows that were ever added."""
    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    # ------------------------------------------------------------ versions

    def _hadoop(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where, where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> tuple[int, list[Step]]:
        """The newest version and its steps, oldest first; version 0 is the table before any write."""
        log, fs = self._hadoop(f"{self.path}/log")
        names = [x.getPath().getName() for x in fs.listStatus(log)] if fs.exists(log) else []
        newest = max((x for x in names if x.endswith(".json")), default=None)
        if newest is None:
            return 0, []
        file, _ = self._hadoop(f"{self.path}/log/{newest}")
        stream = fs.open(file)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(newest.removesuffix(".json")), [Step(**x) for x in json.loads(text)]

    def _add_version(self, version: int, steps: list[Step]) -> None:
        """Write a version whole, or raise VersionTaken if it is there already."""
        draft, fs = self._hadoop(f"{self.path}/log/{uuid.uuid4().hex}.draft")
        final, _ = self._hadoop(f"{self.path}/log/{version:09d}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps([asdict(s) for s in steps]).encode()))
        out.close()
        try:
            if fs.getScheme() == "file":  # Hadoop's local rename replaces files; a hard link doesn't
                os.link(draft.toUri().getPath(), final.toUri().getPath())
            else:
                jvm = self.spark.sparkContext._jvm
                none = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                    fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration()).rename(draft, final, none)
        except Exception as error:
            if isinstance(error, FileExistsError) or fs.exists(final):
                raise VersionTaken(str(final)) from error
            raise
        finally:
            fs.delete(draft, False)

    def _commit(self, change: Callable[[list[Step]], list[Step] | None]) -> list[Step] | None:
        """Add the version that `change` makes of the newest one, however many others do so too."""
        while True:
            version, steps = self.current()
            changed = change(steps)
            if changed is None:
                return None
            try:
                self._add_version(version + 1, changed)
                return changed
            except VersionTaken:
                time.sleep(random.uniform(0, 0.1))

    # ------------------------------------------------------------ rows

    def exists(self) -> bool:
        return self.current()[0] > 0

    def _write(self, rows: DataFrame) -> Step:
        name = f"step-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return _described(self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}"), name)

    def add(self, rows: DataFrame) -> None:
        """Add rows; those of a key that the table holds already count if they come later in its order."""
        step = self._write(rows)
        self._merge(self._alike(self._commit(lambda steps: [*steps, step])))

    def read(self, schema: T.StructType = None, day: str = None) -> DataFrame:
        """The rows in force; with `day`, only those of that date, from the steps that hold it."""
        _, steps = self.current()
        if day is not None:
            steps = [s for s in steps if s.holds(day)]
        rows = self._settled(steps, schema)
        return rows if day is None else rows.where(F.col("date") == F.lit(day).cast("date"))

    def _settled(self, steps: list[Step], schema: T.StructType = None) -> DataFrame:
        if not steps:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.parquet(*(f"{self.path}/{s.name}" for s in steps))
        if len(steps) == 1 or not self.keys:
            return rows
        columns = rows.columns
        names = F.array(*(F.lit(s.name) for s in steps))
        own = F.regexp_extract("_metadata.file_path", "/(step-[0-9a-f]+)/[^/]*$", 1)
        rows = rows.withColumn("_step", F.array_position(names, own))
        # Within a step, all rows of a key have the same order.
        last = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, "_step"))["_step"].alias("_step"))
        return rows.join(last, [*self.keys, "_step"], "left_semi").select(*columns)

    # ------------------------------------------------------------ compaction

    @staticmethod
    def _alike(steps: list[Step]) -> list[Step]:
        """The newest steps if MERGE_AT of them or more are of like size, else none."""
        n, rows = 1, steps[-1].rows
        while n < len(steps) and steps[-n - 1].rows <= GROWTH * rows + MERGE_AT:
            rows += steps[-n - 1].rows
            n += 1
        return steps[-n:] if n >= MERGE_AT else []

    def _merge(self, old: list[Step]) -> None:
        """Put neighbouring steps together in one that takes their place, unless another writer has."""
        if not old:
            return
        merged = self._write(self._settled(old))

        def swap(steps: list[Step]) -> list[Step] | None:
            if not set(old) <= set(steps):
                return None
            return [merged if s == old[-1] else s for s in steps if s not in old[:-1]]

        self._commit(swap)

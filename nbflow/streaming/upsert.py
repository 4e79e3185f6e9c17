"""An upsert table for batches of changes, built on plain Parquet folders.

A row has the key columns, a struct ``version`` and, if wanted, counts. The
current row of a key is the one whose ``version`` sorts first; counts add up
over all rows. Every batch is reduced on its own and written to a new folder;
readers merge the folders, so no state is kept between batches. A batch that a
restarted query writes again counts once. ``compact`` stores the merged rows
as a snapshot from which later reads start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertTable:
    """The table at ``path``. Batch numbers must grow from batch to batch, and
    a number that comes again must bring the same rows."""

    def __init__(self, path: str, keys: tuple[str, ...], counts: tuple[str, ...] = ()) -> None:
        self.path, self.keys, self.counts = path.rstrip("/"), keys, counts
        self._written: list[str] = []

    def _merged(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in self.counts]
        return rows.groupBy(*self.keys).agg(F.min("version").alias("version"), *sums)

    def _write(self, rows: DataFrame, kind: str, number: int) -> str:
        name = f"{kind}-{number:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{name}")
        self._written.append(name)
        return name

    def _store(self, spark: SparkSession):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path, path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _current(self, spark: SparkSession) -> dict[int, str]:
        """Complete folders that make up the table, by batch number: the latest
        snapshot and one folder of each batch after it."""
        path, store = self._store(spark)
        names = [f.getPath().getName() for f in store.listStatus(path(self.path))]
        complete = sorted(n for n in names if store.exists(path(f"{self.path}/{n}/_SUCCESS")))
        found: dict[str, dict[int, str]] = {"batch": {}, "snapshot": {}}
        for name in complete:
            kind, number, _ = name.split("-")
            found[kind][int(number)] = name
        last = max(found["snapshot"], default=-1)
        return {n: f for n, f in found["snapshot"].items() if n == last} | {
            n: f for n, f in found["batch"].items() if n > last
        }

    def write_batch(self, batch: DataFrame, number: int) -> None:
        """Add a batch; can be given to ``foreachBatch``."""
        self._write(self._merged(batch), "batch", number)

    def write_merged(self, batch: DataFrame, number: int) -> None:
        """Add a batch that has one row for each key already; nothing is shuffled."""
        self._write(batch, "batch", number)

    def _rows(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        rows = spark.read.parquet(*[f"{self.path}/{name}" for name in folders.values()])
        return self._merged(rows) if len(folders) > 1 else rows

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: keys, the fields of ``version``, and counts."""
        return self._rows(spark, self._current(spark)).select(*self.keys, "version.*", *self.counts)

    def compact(self, spark: SparkSession) -> None:
        """Store the current rows as a snapshot. Once it is complete, the folders
        it replaces go, as far as this object wrote them; readers pass over
        those of earlier runs, which their owner can delete."""
        folders = self._current(spark)
        if len(folders) < 2:
            return
        kept = self._write(self._rows(spark, folders), "snapshot", max(folders))
        path, store = self._store(spark)
        for name in [n for n in self._written if n != kept]:
            store.delete(path(f"{self.path}/{name}"), True)
        self._written = [kept]

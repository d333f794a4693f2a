"""Keyed tables that absorb batches of versioned records.

A keyed table keeps one row per key: the version that sorts first by the
table's ``order``.  A merge only appends the batch's own winners as a numbered
delta, so its work follows the batch and not the table.  Reading picks the winner
per key over the newest full copy and the deltas after it; ``compact`` writes such
a full copy now and then.  A part only counts once Spark has written its
``_SUCCESS`` marker, so a merge that dies half-way leaves the table as it was and
simply runs again.  Because the winner rule is a total order, merging the same
records again, or in other batches, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def keep_winners(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


class KeyedTable:
    """A folder of numbered parts (``delta-…`` and ``full-…``) that add up to one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Callable[[], Sequence[Column]],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order

    # Hadoop's file system API reaches every storage the cluster can read.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(conf), root, jvm

    def _parts(self) -> list[tuple[int, str, bool]]:
        """Number, name and completeness of every part, oldest first."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        names = [n for n in names if n.startswith(("delta-", "full-"))]
        path = jvm.org.apache.hadoop.fs.Path
        return sorted((int(n.split("-")[1]), n, fs.exists(path(f"{self.path}/{n}/_SUCCESS"))) for n in names)

    def _write(self, rows: DataFrame, kind: str) -> int:
        # A part that an interrupted write left without its marker keeps its number.
        number = max((n for n, _, _ in self._parts()), default=0) + 1
        rows.write.parquet(f"{self.path}/{kind}-{number:06d}")
        return number

    def read(self) -> DataFrame | None:
        """The current table, or None before the first merge."""
        names = [name for _, name, complete in self._parts() if complete]
        full = max((i for i, name in enumerate(names) if name.startswith("full-")), default=0)
        if not names:
            return None
        rows = self.spark.read.parquet(*[f"{self.path}/{name}" for name in names[full:]])
        return keep_winners(rows, self.keys, self.order())

    def merge(self, batch: DataFrame) -> int:
        """Fold ``batch`` into the table; returns the number of the new delta."""
        return self._write(keep_winners(batch, self.keys, self.order()), "delta")

    def compact(self) -> int | None:
        """Write the current table as one full copy, from which later reads start."""
        current = self.read()
        return None if current is None else self._write(current, "full")

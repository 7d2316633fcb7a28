"""Keyed upsert and a table that is replaced one complete snapshot at a time.

Plain Parquet cannot be overwritten while it is being read, and a partial
overwrite would let readers see a customer twice or not at all. A
:class:`SnapshotTable` therefore writes every new version of the table into
its own numbered folder under one root. Spark's commit protocol writes the
``_SUCCESS`` marker only after every file is in place, and readers only ever
open the newest folder that has it: a version is visible whole or not at all,
and a failed write leaves the previous version current. Earlier versions are
kept, so a bad refresh can be rolled back by reading an older one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from rentalens.operators.buckets import BucketTable

_VERSION = re.compile(r"^v(\d{8})$")


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str | list[str]) -> DataFrame:
    """Every delta row plus every target row whose key is not in the delta.

    Both inputs must be unique on ``key``; applying the same delta twice
    gives the same rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


class SnapshotTable:
    """A Parquet table stored as complete, numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory() and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def latest_path(self) -> str | None:
        v = self.versions()
        return self.path_of(v[-1]) if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest complete version (or the given one); None if there is none."""
        path = self.path_of(version) if version is not None else self.latest_path()
        return self.spark.read.parquet(path) if path else None

    def next_path(self) -> str:
        """Folder of the version after all that were ever begun."""
        fs, jvm = self._fs()
        taken = []
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if fs.exists(root):
            for st in fs.listStatus(root):
                m = _VERSION.match(st.getPath().getName())
                if m:
                    taken.append(int(m.group(1)))
        return self.path_of(max(taken, default=0) + 1)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path.

        The rows are computed and written before the version becomes visible,
        so ``df`` may read the current version of this same table. One writer
        per table is assumed.
        """
        path = self.next_path()
        df.write.mode("errorifexists").parquet(path)
        return path


class TableRelease(SnapshotTable):
    """Several tables that are published together: each version is a folder with one of each.

    Write the tables below ``next_path()``, then ``publish`` that folder. Readers see none of them
    before, and all of them after.
    """

    def publish(self, path: str) -> None:
        """Make the tables under ``path`` the current ones, in a single step."""
        fs, jvm = self._fs()
        if not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            raise FileExistsError(f"{path} is published already")

    def table(self, name: str, version: int | None = None) -> DataFrame | None:
        """One table of the newest version (or the given one); None if nothing is published."""
        path = self.path_of(version) if version is not None else self.latest_path()
        return self.spark.read.parquet(f"{path}/{name}") if path else None


def upsert(table: BucketTable | SnapshotTable, delta: DataFrame, key: str) -> None:
    """Put ``delta`` in place of the rows of ``table`` with the same keys.

    A bucket table rewrites the buckets of these keys, a snapshot table everything.
    """
    if isinstance(table, BucketTable):
        if table.key != key:
            raise ValueError(f"the table is split by {table.key}, not by {key}")
        table.upsert(delta)
    else:
        current = table.read()
        table.commit(delta if current is None else upsert_by_key(current, delta.checkpoint(), key))

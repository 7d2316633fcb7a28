"""A Parquet table split into buckets by key, so that a refresh rewrites only what it touches.

Every write goes to a folder of its own, with one subfolder for each bucket it has rows for. A
small manifest then names the folders that make up each bucket. Readers open the newest manifest, so they
see a write whole or not at all, and buckets that a write does not touch keep their files.

``upsert`` replaces the rows of the keys it brings, ``append`` adds rows beside those that are
there. A lookup by key reads the buckets of its keys and no others. One writer per table is
assumed.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
#: Appended folders after which a bucket is written anew in one piece.
MAX_FOLDERS = 24
_BUCKET = "key_bucket"
_MANIFEST = re.compile(r"^v(\d{8})\.json$")


class BucketTable:
    """A table under ``root`` whose rows are dealt to buckets by a hash of ``key``.

    With ``keep``, files that none of the newest ``keep`` versions uses are removed after each
    write, as long as this object wrote them. Files of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS,
                 keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.keep = keep
        self._own: dict[int, set[int]] = {}

    # Files

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        fs, path = self._fs(), self._path(*parts)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def versions(self) -> list[int]:
        """Version numbers, oldest first."""
        return sorted(int(m.group(1)) for m in map(_MANIFEST.match, self._names("manifests")) if m)

    def _manifest(self, version: int | None) -> dict | None:
        if version is None:
            version = max(self.versions(), default=None)
            if version is None:
                return None
        path = self._path("manifests", f"v{version:08d}.json").toString()
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def layout(self, version: int | None = None) -> dict[int, list[int]]:
        """The writes that make up each bucket, of the newest version or the given one."""
        manifest = self._manifest(version)
        return {int(b): w for b, w in manifest["buckets"].items()} if manifest else {}

    # Reading

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _rows(self, manifest: dict, buckets: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.root}/data/v{w:08d}/{_BUCKET}={b}" for b, writes in manifest["buckets"].items()
                 if buckets is None or int(b) in buckets for w in writes]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest version's rows, or the given one's; None if nothing was written yet."""
        manifest = self._manifest(version)
        return self._rows(manifest) if manifest else None

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}  # at most all buckets

    def matching(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in ``keys``, read from the buckets that can hold them."""
        manifest = self._manifest(None)
        if manifest is None:
            raise ValueError(f"no table at {self.root}")
        keys = keys.select(self.key)
        return self._rows(manifest, self._buckets_of(keys)).join(keys, self.key, "left_semi")

    # Writing

    def _write(self, rows: DataFrame, manifest: dict | None, replaced: set[int] | None) -> None:
        """Write ``rows`` and make them visible; ``replaced`` buckets (None: all) lose what they had."""
        taken = [int(n[1:]) for n in self._names("data") if re.match(r"^v\d{8}$", n)]
        version = max([*taken, *self.versions()], default=0) + 1
        folder = f"data/v{version:08d}"
        # Rebalancing gives about one file for each bucket, and several for a very large one.
        (rows.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}"))
        written = {int(n.split("=")[1]) for n in self._names(folder) if n.startswith(f"{_BUCKET}=")}
        before = {} if manifest is None or replaced is None else {
            int(b): w for b, w in manifest["buckets"].items() if int(b) not in replaced}
        now = before | {b: [*before.get(b, []), version] for b in written}
        text = json.dumps({"schema": json.loads(rows.schema.json()), "buckets": now})
        fs, draft = self._fs(), self._path("manifests", f".v{version:08d}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(draft, self._path("manifests", f"v{version:08d}.json")):
            raise RuntimeError(f"version {version} of {self.root} could not be made visible")
        self._own[version] = written
        if self.keep:
            self._remove_unused()

    def _remove_unused(self) -> None:
        used = {(w, b) for v in self.versions()[-self.keep:] for b, writes in self.layout(v).items()
                for w in writes}
        for version, buckets in self._own.items():
            for b in [b for b in buckets if (version, b) not in used]:
                self._fs().delete(self._path("data", f"v{version:08d}", f"{_BUCKET}={b}"), True)
                buckets.remove(b)
        for version in [v for v in self.versions()[:-self.keep] if v in self._own]:
            self._fs().delete(self._path("manifests", f"v{version:08d}.json"), False)

    def commit(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(rows, None, None)

    def upsert(self, delta: DataFrame) -> None:
        """Put ``delta`` in place of all rows that have one of its keys.

        Only the buckets of these keys are read and written. The same delta twice gives the same
        rows.
        """
        manifest = self._manifest(None)
        delta = delta.checkpoint()
        if manifest is None:
            return self.commit(delta)
        touched = self._buckets_of(delta)
        kept = self._rows(manifest, touched).join(delta.select(self.key), self.key, "left_anti")
        self._write(kept.select(*delta.columns).unionByName(delta), manifest, touched)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``; keys may repeat. Buckets in very many pieces are put together on the way."""
        manifest = self._manifest(None)
        if manifest is None:
            return self.commit(rows)
        scattered = {int(b) for b, w in manifest["buckets"].items() if len(w) >= MAX_FOLDERS}
        if scattered:
            rows = rows.unionByName(self._rows(manifest, scattered))
        self._write(rows, manifest, scattered)

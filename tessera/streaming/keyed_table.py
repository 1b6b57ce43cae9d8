"""A table with one row per key that streams can update in part.

Rows lie in buckets by a hash of their key. A micro-batch reads and rewrites
only the buckets that hold its keys; a manifest names the current folders of
every bucket. Data and manifests always go to new folders, and a manifest
counts once its ``_SUCCESS`` marker exists, so readers see whole versions.

Every version belongs to a micro-batch. A batch starts from the newest version
before its own, so one that is delivered again gives the same table again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32
COMPACT_AFTER = 16  # folders of a bucket that is only appended to
_VERSION = re.compile(r"^v=(-?\d+)\.[0-9a-f]+$")


def _hadoop_path(spark: SparkSession, path: str):
    """Hadoop file system and path objects, so listing works on any cluster store."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def replace_rows(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge where new rows replace the old ones of their keys."""
    return lambda old, new: old.join(new.select(key), key, "left_anti").unionByName(new)


class KeyedTable:
    """The table at ``path``; all users of a table must give the same key, schema and number of buckets."""

    def __init__(self, path: str, schema: str, key: str = "location", buckets: int = BUCKETS):
        self.path, self.schema, self.key, self.buckets = path.rstrip("/"), schema, key, buckets
        self.written: set[str] = set()  # bucket folders of this object
        self.manifests: list[tuple[int, str, set[str]]] = []  # its batches' manifests and the folders they name

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        """Batch id -> folder of its manifest."""
        fs, root = _hadoop_path(spark, f"{self.path}/manifests")
        found: dict[int, str] = {}
        for status in fs.listStatus(root) if fs.exists(root) else ():
            name = status.getPath().getName()
            if (m := _VERSION.match(name)) and fs.exists(_hadoop_path(spark, f"{self.path}/manifests/{name}/_SUCCESS")[1]):
                found.setdefault(int(m[1]), f"{self.path}/manifests/{name}")
        return found

    def versions(self, spark: SparkSession) -> list[int]:
        """Batch ids of all versions, ascending."""
        return sorted(self._committed(spark))

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, list[str]]:
        """Bucket -> its folders in the newest version (optionally the newest older than ``before``)."""
        committed = {v: p for v, p in self._committed(spark).items() if before is None or v < before}
        if not committed:
            return {}
        return {r["bucket"]: r["folders"] for r in spark.read.parquet(committed[max(committed)]).collect()}

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]

    def read(self, spark: SparkSession, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        return self._read(spark, [f for b, fs in self.folders(spark, before).items() if buckets is None or b in buckets for f in fs])

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame],
              append: bool = False) -> None:
        """Write the version of a micro-batch.

        ``merge`` gets the stored rows of the buckets that ``rows`` touch, and
        ``rows``, and returns these buckets' new rows. With ``append`` the
        stored rows stay where they are, so ``merge`` gets none of them, but
        for buckets that consist of many folders by now.
        """
        spark = rows.sparkSession
        rows = rows.persist()
        try:
            touched = self.buckets_of(rows)
            if not touched:
                return
            current = self.folders(spark, before=batch_id)
            rewritten = [b for b in touched if not append or len(current.get(b, ())) >= COMPACT_AFTER]
            old = self._read(spark, [f for b in rewritten for f in current.get(b, ())])
            folder = f"{self.path}/data/{uuid.uuid4().hex}"
            (merge(old, rows).withColumn("bucket", self._bucket()).repartition(len(touched), "bucket")
             .write.partitionBy("bucket").parquet(folder))
            new = {b: f"{folder}/bucket={b}" for b in touched}
            current |= {b: [*(() if b in rewritten else current.get(b, ())), f] for b, f in new.items()}
            manifest = f"{self.path}/manifests/v={batch_id}.{uuid.uuid4().hex}"
            spark.createDataFrame(list(current.items()), "bucket int, folders array<string>").coalesce(1).write.parquet(manifest)
        finally:
            rows.unpersist()
        self.written.update(new.values())
        self.manifests.append((batch_id, manifest, {f for fs in current.values() for f in fs}))
        self._drop_older(spark)

    def _drop_older(self, spark: SparkSession) -> None:
        """Remove what this object wrote itself and the versions of its last two batches do not use."""
        last = sorted({batch for batch, _, _ in self.manifests})[-2:]
        old = [path for batch, path, _ in self.manifests if batch not in last]
        self.manifests = [m for m in self.manifests if m[0] in last]
        unused = self.written - set().union(*(folders for _, _, folders in self.manifests))
        self.written -= unused
        for path in [*old, *unused]:
            fs, p = _hadoop_path(spark, path)
            fs.delete(p, True)

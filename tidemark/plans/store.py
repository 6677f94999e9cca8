"""Table storage on any Hadoop-compatible file system.

Three layouts cover the load methods:

* ``VersionedTable``: every write goes to a new ``v=<n>`` folder; readers take the
  newest folder whose Spark job committed (it holds ``_SUCCESS``). A reader sees the
  old or the new version, never a mix, and a failed write leaves the old one current.
  Used for full-load landing tables, the status table and consolidated tables.
* ``BucketedTable``: keyed rows spread over hash buckets, with a versioned manifest
  naming each bucket's current folder. Used for merge landing tables: an upsert
  rewrites only the buckets its batch touches.
* ``PartitionedTable``: one dataset partitioned by ``tenant`` (and ``batch`` for
  appends), written with dynamic partition overwrite. An append writes one ``batch``
  partition per tenant, named after the checkpoint the batch started from, so a
  retried batch replaces its own rows instead of adding them again. Stage tables
  use it too: each tenant's stage is replaced by its newest batch.

Each tenant's landing table is its ``tenant=<name>`` part of the table's dataset, so
one job loads every tenant of a table with a single scan of the source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


class VersionedTable:
    """A table whose writes create new committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        found = []
        for name in _child_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if folder_exists(self.spark, f"{self.path}/{name}/{SUCCESS}"):
                    found.append(int(name[2:]))
        return sorted(found)

    def _next_version(self) -> int:
        taken = [int(n[2:]) for n in _child_dirs(self.spark, self.path) if n.startswith("v=") and n[2:].isdigit()]
        return max(taken, default=0) + 1

    def versions_after(self, version: int) -> list[int]:
        """Committed versions newer than the given one, oldest first."""
        return [v for v in self._versions() if v > version]

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        """The newest committed version, or the given one; an empty table needs its ``schema``."""
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/v={version}")

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        version = self._next_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/v={version}")
        return version


class PartitionedTable:
    """A tenant-partitioned dataset written with dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def exists(self) -> bool:
        # Dynamic partition overwrite commits partition folders without a root marker.
        return folder_exists(self.spark, self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.path)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(self.path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder the caller itself wrote earlier in the same run."""
    fs, jpath, _ = _fs(spark, path)
    fs.delete(jpath, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows to a Parquet table folder (the enrichment job's sink)."""
    df.write.mode(mode).parquet(path)


def save_catalog_table(df: DataFrame, database: str, table: str, mode: str = "append") -> None:
    """Write rows to a catalog table; append matches columns by name."""
    df.write.mode(mode).saveAsTable(f"{database}.{table}")


class BucketedTable:
    """A keyed table whose upserts rewrite only the hash buckets they touch.

    Rows are spread over hash buckets of the key columns. A small manifest (itself a
    ``VersionedTable``: one row per bucket naming its current folder, plus the bucket
    count) says which files make up the table. An upsert reads the touched buckets,
    writes their new contents under a fresh ``w=<n>`` folder, large buckets by several
    tasks, and then commits a new manifest. Committing the manifest is the one switch
    readers see, so they get the old table or the new one, never a mix; a failed
    write leaves unreferenced files and the old manifest.

    A table starts with the given number of buckets, or one per ``ROWS_PER_BUCKET``
    rows. Once its buckets hold ``GROWTH`` times as many on average, the next upsert
    deals the whole table into more buckets.
    """

    BUCKET = "_bucket"
    ROWS_PER_BUCKET = 1_000_000
    GROWTH = 4

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.manifest = VersionedTable(spark, f"{self.path}/_manifest")
        self._requested = buckets

    def _load(self) -> tuple[int | None, dict[int, str]]:
        if not self.manifest.exists():
            return None, {}
        rows = self.manifest.read().collect()
        count = rows[0].buckets if rows else None
        return count, {r.bucket: r.folder for r in rows}

    def bucket_count(self, new_rows: int = 0) -> int:
        """The number of buckets that the table should have once ``new_rows`` more are in it."""
        count, entries = self._load()
        if count is None and self._requested:
            return self._requested
        held = self.spark.read.parquet(*entries.values()).count() if entries else 0  # from the files' footers
        wanted = max(1, -(-(held + new_rows) // self.ROWS_PER_BUCKET))
        return wanted if count is None or wanted > self.GROWTH * count else count

    def upsert(
        self,
        changed: DataFrame,
        new_rows: int,
        schema,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        note: Callable[[DataFrame], int] | None = None,
    ) -> None:
        """Replace the buckets that ``changed`` touches with ``merge(their current rows, changed)``.

        ``note`` gets the current rows before anything is replaced; its number is kept with the new version.
        """
        buckets = self.bucket_count(new_rows)
        if self._load()[0] in (None, buckets):
            touched = sorted(r[0] for r in changed.select(self.bucket_of(buckets)).distinct().collect())
            current = self.read(schema, touched)
        else:
            touched, current = list(range(buckets)), self.read(schema)
        number = note(current) if note and touched else None
        self.upsert_buckets(merge(current, changed), touched, buckets, number)

    def note(self, version: int | None = None) -> int | None:
        """The number kept with a version (the newest, unless given); None if there is none."""
        row = self.manifest.read(version).first() if self.manifest.exists() else None
        return row.note if row else None

    def bucket_of(self, buckets: int):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)).cast("int")

    def exists(self) -> bool:
        return self.manifest.exists()

    def folders(self, buckets: list[int] | None = None) -> list[str]:
        """Where the rows lie (those of the given buckets only, when listed)."""
        _, entries = self._load()
        return [f for b, f in sorted(entries.items()) if buckets is None or b in buckets]

    def read(self, schema, buckets: list[int] | None = None) -> DataFrame:
        """The table's rows (of the given buckets only, when listed)."""
        folders = self.folders(buckets)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def upsert_buckets(self, new_rows: DataFrame, touched: list[int], buckets: int, note: int | None = None) -> None:
        """Replace the touched buckets with ``new_rows`` (their complete new contents)."""
        if not touched:
            return
        taken = [int(n[2:]) for n in _child_dirs(self.spark, self.path) if n.startswith("w=") and n[2:].isdigit()]
        folder = f"{self.path}/w={max(taken, default=0) + 1}"
        rows = new_rows.withColumn(self.BUCKET, self.bucket_of(buckets))
        rows.hint("rebalance", F.col(self.BUCKET)).write.mode("errorifexists").partitionBy(self.BUCKET).parquet(folder)
        count, entries = self._load()
        entries = entries if count == buckets else {}
        for b in touched:
            if folder_exists(self.spark, f"{folder}/{self.BUCKET}={b}"):
                entries[b] = f"{folder}/{self.BUCKET}={b}"
            else:
                entries.pop(b, None)
        manifest = self.spark.createDataFrame(
            [(b, f, buckets, note) for b, f in sorted(entries.items())], "bucket int, folder string, buckets int, note long"
        ).coalesce(1)
        self.manifest.write(manifest)

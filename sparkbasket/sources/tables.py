"""Table sources and sinks: parquet tables, generic scans, and keyed tables with versioned upserts.

A keyed table is a folder of immutable, numbered versions (``version-00000001`` ...).  A version is
visible only once Spark's job commit has written its ``_SUCCESS`` marker, so a reader never sees a
half-written table, a failed or stopped run leaves the previous version readable, and a single
writer publishes a new version atomically by finishing its write.  On a table format with ``MERGE``
(Delta, Iceberg) the same upsert is one ``MERGE INTO`` statement; this layout gives the same
guarantees on plain parquet.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store_load(good: DataFrame, set_aside: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write loaded rows to ``target`` and what was set aside to ``{target}-set-aside``; returns both tables."""
    target = target.rstrip("/")
    set_aside.write.mode("errorifexists").parquet(f"{target}-set-aside")
    good.write.mode("errorifexists").parquet(target)  # last: once the table is there, so are its rejects
    return good.sparkSession.read.parquet(target), good.sparkSession.read.parquet(f"{target}-set-aside")


def scan_table(spark: SparkSession, source: str | None = None, columns: Sequence[str | Column] | None = None,
               where: Column | str | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan a table through any Spark data source, keeping only ``columns`` under ``where``.

    ``fmt`` and ``options`` pass straight to ``spark.read`` (for a Cassandra table:
    ``fmt="org.apache.spark.sql.cassandra"`` with ``keyspace`` and ``table`` options and no
    ``source``).  The predicate and the projection are declared before any action, so Catalyst pushes
    them into the scan: parquet shows them as ``PushedFilters`` and a pruned ``ReadSchema``.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(source) if source is not None else reader.load()
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern`` on its (Hadoop-compatible) file system."""
    fs, hpath = _hadoop_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    return [] if statuses is None else [s.getPath().toString() for s in statuses]


def version_numbers(spark: SparkSession, root: str, committed_only: bool = False) -> list[int]:
    """Numbers of the ``version-N`` folders under ``root`` (only those with ``_SUCCESS`` if
    ``committed_only``), ascending."""
    pattern = f"{root.rstrip('/')}/{VERSION_PREFIX}*" + ("/_SUCCESS" if committed_only else "")
    found = set()
    for path in glob_names(spark, pattern):
        match = re.search(VERSION_PREFIX + r"(\d+)", path)
        if match:
            found.add(int(match.group(1)))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than a single file."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


class KeyedTable:
    """A table with declared key columns, stored as numbered immutable versions under ``root``.

    ``base`` optionally names an existing parquet table that serves as the contents before the
    first version (version 0); it is only ever read, so migrating a table in place does not copy
    it first.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType | None = None,
                 base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.base = base

    # -- versions -------------------------------------------------------------------------------
    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return version_numbers(self.spark, self.root, committed_only=True)

    def current_version(self) -> int | None:
        """The newest committed version; None before the first."""
        committed = self.versions()
        return committed[-1] if committed else None

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: the current one; 0 is the base table); ``None``
        before the first version when there is no base."""
        version = self.current_version() if version is None else version
        if version is None or version == 0:
            return self.spark.read.parquet(self.base) if self.base else None
        return self.spark.read.parquet(self._version_path(version))

    def next_version(self) -> int:
        """The number the next write will take: one above every version ever started, committed
        or not, so a failed write's folder is never reused."""
        started = version_numbers(self.spark, self.root)
        return (started[-1] if started else 0) + 1

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; it becomes current once the write commits."""
        version = self.next_version()
        df.write.mode("errorifexists").parquet(self._version_path(version))
        return version

    # -- upsert ---------------------------------------------------------------------------------
    def upsert(self, changes: DataFrame, columns: Sequence[str] | None = None,
               order_by: str | None = None) -> tuple[int, DataFrame]:
        """Insert or replace rows by key; returns (new version, rejected change rows).

        Only ``columns`` (default: all non-key columns of ``changes``) are written; other columns
        keep their stored values, and are null on new keys.  A change row with a null key is
        rejected.  With ``order_by``, several changes of one key reduce to the greatest
        ``order_by`` value and replace a stored row only if not older than it, so applying a change
        set twice or in any order gives the same table; without it, one change per key wins.
        Values are taken from a present change row even when null, so an explicit null overwrites.
        """
        keys = self.keys
        columns = [c for c in (columns or changes.columns) if c not in keys]
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        rejected = changes.where(null_key)
        valid = changes.where(~null_key)

        payload = [c for c in columns if c != order_by]
        if order_by is not None:
            packed = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None)
            reduced = valid.groupBy(*keys).agg(
                F.max(order_by).alias(order_by),
                F.max_by(packed, F.col(order_by)).alias("_payload"))
            reduced = reduced.select(*keys, order_by, *[F.col("_payload")[c].alias(c) for c in payload])
        else:
            reduced = valid.groupBy(*keys).agg(*[F.first(c).alias(c) for c in columns])
        incoming = reduced.withColumn("_present", F.lit(True))

        current = self.read()
        if current is None:
            base_schema = self.schema
            if base_schema is None:
                merged = incoming.drop("_present")
            else:
                merged = incoming.select(*[
                    (F.col(f.name) if f.name in incoming.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in base_schema.fields])
        else:
            stored = current.alias("t")
            new = incoming.alias("c")
            joined = stored.join(new, on=keys, how="full_outer")
            take_new = F.col("c._present").isNotNull()
            if order_by is not None:
                take_new = take_new & (F.col(f"t.{order_by}").isNull() | (F.col(f"c.{order_by}") >= F.col(f"t.{order_by}")))
            out = [F.col(k) for k in keys]
            for name in current.columns:
                if name in keys:
                    continue
                if name in columns:
                    out.append(F.when(take_new, F.col(f"c.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
                else:
                    out.append(F.col(f"t.{name}").alias(name))
            for name in columns:
                if name not in current.columns:
                    out.append(F.when(take_new, F.col(f"c.{name}")).alias(name))
            merged = joined.select(*out)
        version = self.publish(merged)
        return version, rejected


def upsert_table(df: DataFrame, target: KeyedTable, columns: Sequence[str] | None = None,
                 order_by: str | None = None) -> DataFrame:
    """Upsert ``df`` into ``target`` by its keys and return the table after the write."""
    target.upsert(df, columns=columns, order_by=order_by)
    return target.read()

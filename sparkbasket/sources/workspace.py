"""Shared working folders for checkpoints, versioned tables, models and stream state.

All intermediate data lives under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster), never under a machine-local temporary folder.  Every run takes a fresh
sub-folder so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``materialize`` wrote in this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The tables written so far in the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[DataFrame] | None] = ContextVar("temporary_tables", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the SparkContext or from ``spark.checkpoint.dir``.  Only a local-mode session with
    neither set gets a fresh folder of its own (as in tests); a cluster session without a shared
    folder is an error, because executors could not read a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="sparkbasket-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, named after its purpose."""
    return f"{checkpoint_root(spark)}/sparkbasket/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor's work is re-read, not
    recomputed), and later passes that need only a few columns read only those.  The shuffle files of
    the write are removed as soon as it ends, not when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    table = spark.read.parquet(path)
    _folders[table] = path
    if (made := _temporary.get()) is not None:
        made.append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``materialize`` returned, once no later step reads them.

    Any other table is an error, so only folders made in this run are ever removed.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Discard all tables that ``materialize`` writes within this block when it ends.

    A table taken out of the given list stays.
    """
    made: list[DataFrame] = []
    outer = _temporary.set(made)
    try:
        yield made
    finally:
        _temporary.reset(outer)
        discard(*[table for table in made if table in _folders])

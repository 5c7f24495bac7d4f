"""Intermediate tables in the shared folder."""

import re
import time

import pytest
from pyspark.sql import functions as F

from sparkbasket.sources.tables import path_exists
from sparkbasket.sources.workspace import discard, materialize, temporary_tables


def test_written_intermediate_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_(\d+)_", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    table = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 10  # Spark removes them in the background
    while shuffles() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before and table.count() == 7


def test_only_tables_written_here_can_be_discarded(spark, tmp_path):
    table = materialize(spark.range(10), "numbers")
    folder = table.inputFiles()[0].rpartition("/")[0]
    discard(table)
    assert not path_exists(spark, folder)
    spark.range(10).write.parquet(f"{tmp_path}/given")
    with pytest.raises(KeyError):
        discard(spark.read.parquet(f"{tmp_path}/given"))
    assert path_exists(spark, f"{tmp_path}/given")


def test_temporary_tables_go_with_their_block(spark):
    with temporary_tables() as made:
        kept, gone, discarded = (materialize(spark.range(10), "numbers") for _ in range(3))
        folders = [table.inputFiles()[0].rpartition("/")[0] for table in (kept, gone, discarded)]
        made.remove(kept)
        discard(discarded)
    assert [path_exists(spark, folder) for folder in folders] == [True, False, False] and kept.count() == 10

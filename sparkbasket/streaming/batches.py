"""Tables that a stream extends batch by batch, readable at any time.

Each run of a micro-batch writes into a folder of its own and counts once its last table is complete.
A batch that runs again after a failure holds the same rows, so readers take one complete folder per
batch: nothing is lost, repeated or overwritten.  Running results are condensed into snapshots, so a
reader opens one snapshot and the batches after it, however long the stream has been running.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import glob_names

SNAPSHOT_EVERY = 50


class BatchStore:
    """The batches of one stream under ``root``.  ``last`` names the table that each batch writes last."""

    def __init__(self, spark: SparkSession, root: str, last: str):
        self.spark, self.root, self.last = spark, root.rstrip("/"), last

    def new_folder(self, batch_id: int, kind: str = "batch") -> str:
        """An unused folder for one run of a batch."""
        return f"{self.root}/{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"

    def complete(self, kind: str = "batch") -> dict[int, str]:
        """One complete folder for each number."""
        done = sorted(name.removesuffix(f"/{self.last}/_SUCCESS") for name in glob_names(self.spark, f"{self.root}/{kind}-*/{self.last}/_SUCCESS"))
        return {int(re.search(rf"/{kind}-(\d+)-\w+$", folder)[1]): folder for folder in done}

    def read(self, table: str, schema: str) -> DataFrame:
        """``table`` of all complete batches that have one; it may be a part of a partitioned table."""
        complete = {f"{folder}/{table}" for folder in self.complete().values()}
        return self._tables(sorted(complete.intersection(glob_names(self.spark, f"{self.root}/batch-*/{table}"))), schema)

    def read_running(self, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The last table of all batches, ``merge`` having made one of them: the newest snapshot and what came after it."""
        snapshots = self.complete("snapshot")
        newest = max(snapshots, default=-1)
        folders = [snapshots[newest]] if snapshots else []
        folders += [folder for number, folder in self.complete().items() if number > newest]
        return merge(self._tables([f"{folder}/{self.last}" for folder in folders], schema))

    def condense(self, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = SNAPSHOT_EVERY) -> None:
        """After every ``every``-th batch, write a snapshot of all batches so far."""
        if (batch_id + 1) % every == 0:
            self.read_running(schema, merge).write.parquet(f"{self.new_folder(batch_id, 'snapshot')}/{self.last}")

    def _tables(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

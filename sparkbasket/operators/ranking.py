"""Sorting, global numbering and top-k.

A global ``row_number()`` over an unpartitioned window moves every row into one task.  Numbering
here stays distributed instead: rows are range-partitioned on the sort key (Spark samples the keys
to choose the bounds, so a hot key value cannot hold back more than its own rows), each partition
is sorted and numbered locally, and the per-partition row counts (one row per partition, a bound
that does not grow with the data) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _range_partition(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``order``: into ``num_partitions`` ranges if given, else into
    ``spark.sql.shuffle.partitions`` ranges that adaptive execution may merge when small (merged
    ranges stay adjacent and in order, so partition ids still follow the sort order)."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                         num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global ``order`` (and, with
    ``total_name``, the total row count as a column).

    The order should identify rows up to exact copies; tied rows get consecutive positions in an
    unspecified order.  The sorted, numbered rows are written once to the shared checkpoint folder,
    which fixes the numbering for both passes and cuts the lineage; the count pass reads only the
    partition column.
    """
    numbered = (_range_partition(df, order, num_partitions)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.select(
        "*",
        F.shiftrightunsigned("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    ).drop("_mid")
    numbered = materialize(numbered, "numbered")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is small by construction.
    by_part = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"))
    out = (numbered.join(F.broadcast(offsets), "_part")
           .withColumn(name, F.col("_offset") + F.col("_local") + 1))
    if total_name:
        out = out.withColumnRenamed("_total", total_name)
    return out.drop("_part", "_local", "_offset", "_total")


def rank_by_count(counts: DataFrame, count_col: str, key: str, name: str = "rank") -> DataFrame:
    """Rank keys by ``count_col`` descending, ties by ``key`` ascending; rank is the 1-based position."""
    return with_global_position(counts, [F.col(count_col).desc(), F.col(key).asc()], name=name)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (each task keeps its own top ``k`` before the final merge)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based ``rank_name``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so a group holding a
    large share of all rows sends at most ``k`` rows per input partition to its final task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Globally sort rows by ``keys`` (range-partitioned sort; no single-task step)."""
    return df.orderBy(*keys)


def with_running_sums(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str],
                      num_partitions: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``{c}{suffix}``: the running sum of each column in ``sums`` over the global ``order``
    (inclusive of the row itself).  The order must be strict (no ties).

    Rows are range-partitioned on the order and written once to the shared checkpoint folder; each
    range partition adds the totals of all earlier partitions (one row per partition) to its own
    running sums.
    """
    ranged = materialize(_range_partition(df, order, num_partitions).withColumn("_part", F.spark_partition_id()),
                         "ranged")
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in sums])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select("*", *[F.sum(c).over(within).alias(f"_r_{c}") for c in sums])
    out = running.join(F.broadcast(offsets), "_part").select(
        "*", *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"{c}{suffix}") for c in sums])
    return out.drop("_part", *[f"_r_{c}" for c in sums], *[f"_o_{c}" for c in sums])

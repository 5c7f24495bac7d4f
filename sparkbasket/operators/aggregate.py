"""Aggregations.  All are single declarative ``agg`` calls, so Spark runs a map-side partial
aggregate before the shuffle: a key holding a third of all rows still sends one partial row per
input partition, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cents(col: Column | str) -> Column:
    """A money amount with two decimals as an exact count of cents (64-bit)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100)).cast("long")


def sum_money(col: Column | str) -> Column:
    """Exact sum of a two-decimal money column, summed in cents; 0.0 when no value is present."""
    return F.coalesce(F.sum(cents(col)), F.lit(0)).cast("double") / F.lit(100.0)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_unique(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row: the exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(F.col(col)).alias(name or f"n_{col}"))


def approx_count_unique(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct count of ``col``.

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate well inside 5% while the
    sketch stays a fixed 16K registers however many rows are read.
    """
    return df.agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias(name))


def approx_distinct_per_group(df: DataFrame, group: str, col: str, name: str, log2_slots: int = 14) -> DataFrame:
    """Per ``group``, an estimate of its number of distinct ``col`` values, in one scan and one shuffle.

    Sketches grow with their group up to ``2 ** log2_slots`` slots, so many small groups stay cheap;
    at 14 the relative standard deviation is below 1%.
    """
    sketch = F.hll_sketch_agg(col, log2_slots)
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name))


def sum_column(df: DataFrame, col: str, name: str = "revenue") -> DataFrame:
    """One row: the exact cent sum of ``col`` as a double (0.0 on no values)."""
    return df.agg(sum_money(col).alias(name))


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """One row per distinct ``key``: its number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, population standard deviation, max and min of a numeric column, in one pass.

    Spark orders NaN above every number, so a NaN value is the max, and makes mean and stdev NaN.
    """
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_pop(c).alias("stdev"),
        F.max(c).alias("max_sum"),
        F.min(c).alias("min_sum"),
    )


def column_stats(df: DataFrame, vector_col: str, position: str = "position") -> DataFrame:
    """Per-position summary of an ``array<double>`` column: mean, sample variance, min, max,
    non-zero count and row count.

    Rows are exploded to (position, value) and aggregated by position; the partial aggregate keeps
    the shuffle at one row per position and input partition.
    """
    exploded = df.select(F.posexplode(vector_col).alias(position, "_v"))
    stats = exploded.groupBy(position).agg(
        F.avg("_v").alias("mean"),
        F.var_samp("_v").alias("variance"),
        F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"),
        F.count_if(F.col("_v") != 0).alias("num_nonzeros"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select(F.col(position).cast("int").alias(position), "mean", "variance", "min_value",
                        "max_value", "num_nonzeros", "n")


def profile_token_sets(df: DataFrame, tokens: str, label: str) -> DataFrame:
    """One row: distinct tokens over all lists (compared exactly), rows, and distinct non-null
    labels.  Empty lists add no tokens.

    One scan: each row is exploded into its tokens (a row with an empty or null list keeps one row
    with a null token), so the first position counts the rows.
    """
    exploded = df.select(label, F.posexplode_outer(tokens).alias("_pos", "_t"))
    return exploded.agg(
        F.count_distinct("_t").alias("n_tokens"),
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1))).alias("n_rows"),
        F.count_distinct(label).alias("n_labels"))


def group_counts(df: DataFrame, keys: Sequence[str], **named: Column) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate columns."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in named.items()])

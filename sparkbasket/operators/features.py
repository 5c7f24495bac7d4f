"""Feature preparation: category indexes, one-hot slots, vector assembly, standardization,
vocabularies and multi-hot encodings.

Indexes and vocabularies are DataFrames numbered in ascending code-point order with the
distributed numbering of ``ranking``; rows pick up their index through an equi-join (broadcast by
adaptive execution when the vocabulary is small), so no step collects the values on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array

from .ranking import with_global_position


def index_values(df: DataFrame, col: str, index: str = "index", size: str | None = None) -> DataFrame:
    """Distinct values of ``col`` (nulls excluded) with their dense 0-based ``index`` in ascending
    code-point order; with ``size``, also the number of distinct values on every row."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = with_global_position(distinct, [F.col(col).asc()], name="_pos", total_name=size)
    return numbered.withColumn(index, (F.col("_pos") - 1).cast("int")).drop("_pos")


def one_hot(index: Column, size: Column) -> Column:
    """``array<double>`` of ``size`` slots with 1.0 at ``index`` and 0.0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(i == index, 1.0).otherwise(0.0))


def add_one_hot(df: DataFrame, col: str, name: str = "one_hot") -> DataFrame:
    """Add the one-of-k encoding of ``col`` with a slot for every distinct value (no slot dropped)."""
    index = index_values(df, col, "_idx", size="_k")
    return df.join(index, col, "left").withColumn(name, one_hot(F.col("_idx"), F.col("_k").cast("int"))) \
             .drop("_idx", "_k")


def assemble(*arrays: Column) -> Column:
    """Concatenate ``array<double>`` feature blocks in order."""
    return F.concat(*arrays)


def clamp_non_negative(values: Column) -> Column:
    """Every negative value replaced by 0.0."""
    return F.transform(values, lambda x: F.greatest(x, F.lit(0.0)))


def standardize(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Centre and scale each position of an ``array<double>`` column by its mean and sample standard
    deviation over all rows; a position whose deviation is 0 (or undefined) gives 0.0.

    The per-position means and deviations are one aggregate of fixed width (the vector length);
    they are attached to every row by a broadcast join on a constant key.
    """
    name = name or col
    width = df.agg(F.max(F.size(col)).alias("w")).first()["w"] or 0
    stats = df.agg(
        F.array(*[F.avg(F.get(col, i)) for i in range(width)]).alias("_m"),
        F.array(*[F.stddev_samp(F.get(col, i)) for i in range(width)]).alias("_sd"),
    ).withColumn("_one", F.lit(1))
    scaled = F.zip_with(F.col(col), F.arrays_zip("_m", "_sd"), lambda x, ms: F.when(
        ms["_sd"].isNull() | (ms["_sd"] == 0), F.lit(0.0)).otherwise((x - ms["_m"]) / ms["_sd"]))
    return (df.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
            .withColumn(name, scaled).drop("_one", "_m", "_sd"))


def to_vector(values: Column) -> Column:
    """``array<double>`` to an ML vector."""
    return array_to_vector(values)


def to_array(vector: Column) -> Column:
    """ML vector to ``array<double>``."""
    return vector_to_array(vector)


def build_vocabulary(df: DataFrame, tokens: str, name: str = "ingredient", position: str = "position") -> DataFrame:
    """Distinct tokens over all lists, in ascending code-point order, numbered from 0."""
    exploded = df.select(F.explode(tokens).alias(name))
    return index_values(exploded, name, position).select(position, name)


def multi_hot_positions(df: DataFrame, key: str, tokens: str, vocabulary: DataFrame, token: str,
                        position: str = "position", name: str = "positions") -> DataFrame:
    """Per row of ``df`` (by ``key``): the ascending distinct vocabulary positions of its tokens.

    Repeated tokens count once; tokens missing from the vocabulary are ignored; an empty list gives
    an empty array.
    """
    pairs = df.select(key, F.explode_outer(F.array_distinct(tokens)).alias(token))
    hits = pairs.join(vocabulary.select(token, position), token, "left")
    # collect_list skips the null positions of empty lists and unknown tokens.
    return hits.groupBy(key).agg(F.array_sort(F.collect_list(F.col(position).cast("int"))).alias(name))

"""Evaluation metrics of binary and multi-class predictions, computed as distributed aggregates.

The curve areas follow the usual definitions: one curve point per distinct score taken as the
threshold (score >= t predicted positive) in descending order, joined by trapezoids; the ROC curve
starts at (0, 0) and the precision-recall curve at (0, precision of the first point).  Points come
from running sums of positives and negatives over the distinct scores, computed with range
partitioning (see ``with_running_sums``), so no step collects the scores in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import with_running_sums


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label",
             by: Sequence[str] = ()) -> DataFrame:
    """n and the share of rows with prediction equal to label (null when n = 0): one row, or one
    row per group of the ``by`` columns."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))


def curve_areas(df: DataFrame, score: Column | str, label: Column | str, positive: float = 1.0,
                by: Sequence[str] = ()) -> DataFrame:
    """area_roc and area_pr of ``score`` as a ranking of rows whose label is ``positive``: one row,
    or one row per group of the ``by`` columns (each group its own curve).

    area_roc is null when either class is absent; area_pr is null when no row is positive.
    """
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    keys = list(by)
    per_score = df.select(*keys, s.cast("double").alias("_s"), (y == F.lit(positive)).alias("_pos")).groupBy(
        *keys, "_s").agg(F.count_if(F.col("_pos")).alias("tp"), F.count_if(~F.col("_pos")).alias("fp"))
    points = with_running_sums(per_score, [*[F.col(k).asc() for k in keys], F.col("_s").desc()], ["tp", "fp"])
    if keys:
        # Running sums run across groups in key order: subtract what the earlier groups hold.
        totals = per_score.groupBy(*keys).agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
        earlier = with_running_sums(totals, [F.col(k).asc() for k in keys], ["tp", "fp"]).select(
            *keys, (F.col("tp_cum") - F.col("tp")).alias("_tp_before"), (F.col("fp_cum") - F.col("fp")).alias("_fp_before"))
        points = points.join(earlier, keys).select(
            *keys, "_s", "tp", "fp", (F.col("tp_cum") - F.col("_tp_before")).alias("tp_cum"),
            (F.col("fp_cum") - F.col("_fp_before")).alias("fp_cum"))
    # A point's predecessor is the running sum before its own counts.  The totals P and N factor
    # out of both sums, so one aggregate over the points gives both areas.
    tp, fp = F.col("tp_cum").cast("double"), F.col("fp_cum").cast("double")
    tp0, fp0 = tp - F.col("tp"), fp - F.col("fp")
    precision = tp / (tp + fp)
    precision0 = F.when(tp0 + fp0 == 0, precision).otherwise(tp0 / (tp0 + fp0))
    sums = points.groupBy(*keys).agg(
        F.sum(F.col("tp").cast("double")).alias("P"), F.sum(F.col("fp").cast("double")).alias("N"),
        F.sum((fp - fp0) * (tp + tp0)).alias("A"), F.sum((tp - tp0) * (precision + precision0)).alias("B"))
    P, N = F.col("P"), F.col("N")
    return sums.select(
        *keys,
        F.when((P > 0) & (N > 0), F.col("A") / (2 * P * N)).alias("area_roc"),
        F.when(P > 0, F.col("B") / (2 * P)).alias("area_pr"))


def area_under_roc(df: DataFrame, score: Column | str, label: Column | str, positive: float = 1.0) -> DataFrame:
    """One row: area_roc of ``score`` (see ``curve_areas``)."""
    return curve_areas(df, score, label, positive).select("area_roc")


def area_under_pr(df: DataFrame, score: Column | str, label: Column | str, positive: float = 1.0) -> DataFrame:
    """One row: area_pr of ``score`` (see ``curve_areas``)."""
    return curve_areas(df, score, label, positive).select("area_pr")


def multiclass_precision(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: n and the overall precision of single-label predictions, which equals accuracy."""
    return accuracy(df, prediction, label).withColumnRenamed("accuracy", "precision")

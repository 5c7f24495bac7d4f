"""Classifiers: full-batch logistic gradient descent, and ``pyspark.ml`` trainers for naive Bayes,
logistic regression, linear SVM, decision trees and multinomial logistic regression.

Inputs are DataFrames with ``features array<double>`` and ``label double``; ``pyspark.ml``
estimators get an ML vector column made by ``array_to_vector`` (a native expression).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes,
                                       NaiveBayesModel)
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import to_vector

VECTOR = "features_vec"


def with_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the ML vector column the estimators read."""
    return df.withColumn(VECTOR, to_vector(F.col(features)))


def _sql_double(value: float) -> str:
    """A SQL literal for exactly this double."""
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(value):
        return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({float(value)!r}D)"


def logistic_gradient_descent(points: DataFrame, iterations: int = 100, step: float = 1.0,
                              initial: Sequence[float] | None = None, features: str = "features",
                              label: str = "label") -> list[float]:
    """Plain full-batch gradient descent for logistic regression without intercept or penalty.

    Labels 1 map to +1 and anything else to -1.  Each pass is one distributed aggregate over all
    rows: ``w := w - step * sum(x * y * (sigmoid(y * w.x) - 1))`` (a sum, not a mean).  Only the
    weight vector travels between the driver and the executors; the input is persisted (memory,
    spilling to disk) across passes and released at the end.

    A pass is one SQL statement over the persisted rows, with the current weights as exact double
    literals: the dot product and the per-position sums are unrolled over the vector width, so
    they run in generated code, and the statement is built in one call instead of hundreds of
    column-expression calls.
    """
    spark = points.sparkSession
    data = points.select(F.col(features).alias("x"),
                         F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("y"))
    width = data.agg(F.max(F.size("x")).alias("w")).first()["w"] or 0
    weights = [0.0] * width if initial is None else [float(v) for v in initial]
    if len(weights) != width:
        raise ValueError(f"initial weights have {len(weights)} entries, features have {width}")
    if iterations <= 0 or width == 0:
        return weights
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    view = f"gradient_points_{uuid.uuid4().hex[:12]}"
    data.createOrReplaceTempView(view)
    # A missing position of a shorter vector counts as 0.
    xs = [f"coalesce(get(x, {j}), 0D)" for j in range(width)]
    sums = ", ".join(f"sum({xj} * c) AS g{j}" for j, xj in enumerate(xs))
    try:
        for _ in range(iterations):
            dot = " + ".join(f"{xj} * {_sql_double(w)}" for xj, w in zip(xs, weights))
            grad = spark.sql(f"SELECT {sums} FROM (SELECT x, y * (1.0D / (1.0D + exp(-y * ({dot}))) - 1.0D) AS c "
                             f"FROM {view})").collect()[0]
            weights = [wj - step * (grad[j] or 0.0) for j, wj in enumerate(weights)]
    finally:
        spark.catalog.dropTempView(view)
        data.unpersist()
    return weights


def train_naive_bayes(df: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Multinomial naive Bayes; features must be non-negative (clamp them first)."""
    return NaiveBayes(featuresCol=VECTOR, labelCol="label", smoothing=smoothing,
                      modelType="multinomial").fit(with_vectors(df))


def train_logistic(df: DataFrame, max_iter: int = 10, reg: float = 0.0):
    """Binary logistic regression without intercept and without standardizing features."""
    return LogisticRegression(featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=reg,
                              fitIntercept=False, standardization=False).fit(with_vectors(df))


def train_svm(df: DataFrame, max_iter: int = 10, reg: float = 0.01):
    """Linear SVM (hinge loss, L2 penalty ``reg``) without intercept or feature standardization."""
    return LinearSVC(featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=reg,
                     fitIntercept=False, standardization=False).fit(with_vectors(df))


def train_decision_tree(df: DataFrame, max_depth: int = 5, impurity: str = "entropy", seed: int = 42):
    """Binary classification tree."""
    return DecisionTreeClassifier(featuresCol=VECTOR, labelCol="label", maxDepth=max_depth, impurity=impurity,
                                  seed=seed).fit(with_vectors(df))


def train_multinomial(training: DataFrame, tokens: str, label: str, vocabulary: Sequence[str],
                      max_iter: int = 100, prediction: str = "predicted", classes: Sequence[str] | None = None) -> PipelineModel:
    """Multinomial logistic regression over the binary bag of ``tokens`` (repeats count once,
    tokens outside ``vocabulary`` are ignored), returned as a prediction pipeline that holds the
    vocabulary, the coefficients and the class labels and adds ``prediction`` as a label string.

    ``classes`` are all class labels the model knows, some perhaps without a training row; by default
    the distinct ones of ``training``.  They stand in code-point order.  Rows with a null label or an
    unknown one (see ``unknown_labels``) are not used.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=tokens, outputCol="_bag",
                                                      binary=True)
    labelled = training.where(F.col(label).isNotNull())
    classes = sorted(classes if classes is not None else (r[0] for r in labelled.select(label).distinct().collect()))
    indexer = StringIndexerModel.from_labels(classes, inputCol=label, outputCol="_label", handleInvalid="skip")
    train = indexer.transform(vectorizer.transform(labelled))
    model = LogisticRegression(featuresCol="_bag", labelCol="_label", family="multinomial", maxIter=max_iter,
                               regParam=0.0).fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol=prediction, labels=indexer.labels)
    return PipelineModel(stages=[vectorizer, model, to_label])


def unknown_labels(training: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """The training rows that are set aside because their label is none of ``classes``."""
    return training.where(F.col(label).isNotNull() & ~F.col(label).isin(list(classes)))


def predict_labels(model, df: DataFrame, keep: Sequence[str] = ("page_id", "label")) -> DataFrame:
    """Hard 0/1 predictions of a fitted model: ``keep`` columns plus ``prediction``."""
    return model.transform(with_vectors(df)).select(*keep, F.col("prediction").cast("double"))


def coefficients_table(df: DataFrame, weights: Sequence[float], name: str = "weight") -> DataFrame:
    """Model weights (a fixed-width, model-sized list) as rows of (position, ``name``)."""
    spark = df.sparkSession
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], f"position int, {name} double")

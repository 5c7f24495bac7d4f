"""Evergreen-page classification jobs: feature preparation from raw cells, category encodings,
splits, classifiers, and their evaluation.

Features are the 22 raw cells with all double quotes removed, the missing-value marker '?' read as
0.0 and every other cell read as a decimal number.  A row holding an unreadable cell is set aside
(``unusable_pages``) rather than guessed at.  Every row counts, exact copies included.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import decimal_number, fill_marker, strip_quotes, threshold_scores
from ..operators.aggregate import column_stats
from ..operators.classification import (coefficients_table, logistic_gradient_descent as descend, predict_labels,
                                        train_decision_tree, train_logistic, train_naive_bayes, train_svm)
from ..operators.features import add_one_hot, assemble, clamp_non_negative, index_values, standardize
from ..operators.metrics import accuracy, area_under_pr, area_under_roc, curve_areas
from ..operators.splits import train_test_split
from ..sources.tables import read_table
from ..sources.workspace import materialize

FEATURE_COUNT = 22
MODEL_NAMES = ["logistic", "svm", "naive_bayes", "decision_tree"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_pages")


def cell_values(cells):
    """Raw cells to doubles: quotes removed, '?' as 0.0, null where a cell is unreadable."""
    return F.transform(cells, lambda c: fill_marker(strip_quotes(c), "?", 0.0))


def parse_features(pages: DataFrame) -> DataFrame:
    """Add ``features`` (see ``cell_values``) and ``label`` as 0.0/1.0."""
    return pages.select("page_id", "category", F.col("label").cast("double").alias("label"),
                        cell_values(F.col("cells")).alias("features"))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Rows whose cells all read as numbers: page_id, category, label, features."""
    parsed = parse_features(pages)
    return parsed.where(~F.exists("features", lambda v: v.isNull()))


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Rows set aside because a cell is unreadable, with their page_id and raw cells."""
    return pages.where(F.exists(cell_values(F.col("cells")), lambda v: v.isNull())).select("page_id", "cells")


def page_rows_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page row (copies included) that the classifiers never see, with the 0-based
    positions and raw text of its unreadable cells."""
    pages = _pages(spark, data_dir).withColumn("_v", cell_values(F.col("cells")))
    bad = F.filter(F.sequence(F.lit(0), F.size("cells") - 1), lambda i: F.col("_v")[i].isNull())
    flagged = pages.where(F.exists("_v", lambda v: v.isNull())).withColumn("bad_positions", bad)
    return flagged.select("page_id", F.col("bad_positions").cast("array<int>").alias("bad_positions"),
                          F.transform("bad_positions", lambda i: F.col("cells")[i]).alias("bad_cells"))


def page_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable labelled pages of a table folder, with their features."""
    return usable_pages(_pages(spark, data_dir))


def coerce_page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable page's numeric feature vector."""
    return page_points(spark, data_dir).select("page_id", "label", "features")


def clamp_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors with negatives replaced by zero (naive Bayes input)."""
    return page_points(spark, data_dir).select("page_id", "label", clamp_non_negative(F.col("features")).alias("features"))


def page_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: mean, sample variance, min, max, non-zero count and row count."""
    return column_stats(page_points(spark, data_dir), "features")


def page_feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred and scaled by their mean and sample standard deviation."""
    return standardize(page_points(spark, data_dir).select("page_id", "label", "features"), "features")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category with its 0-based index in code-point order ('?' included)."""
    return index_values(_pages(spark, data_dir), "category", "index").select("category", "index")


def distinct_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct category values."""
    return _pages(spark, data_dir).select("category").distinct()


def page_category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's category as a one-of-k vector over all categories."""
    return add_one_hot(_pages(spark, data_dir).select("page_id", "category"), "category").select(
        "page_id", "category", "one_hot")


def assembled_features(pages: DataFrame) -> DataFrame:
    """Usable pages with the 22 numeric features followed by the category one-hot slots, the
    categories indexed over all rows."""
    encoded = add_one_hot(parse_features(pages), "category")
    usable = encoded.where(~F.exists("features", lambda v: v.isNull()))
    return usable.select("page_id", "label", assemble(F.col("features"), F.col("one_hot")).alias("features"))


def page_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features followed by category slots for every usable page."""
    return assembled_features(_pages(spark, data_dir))


def page_train_test_split(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """60/40 train/test split by a seeded hash of page_id (copies land together)."""
    return train_test_split(_pages(spark, data_dir).select("page_id"), "page_id", 0.6, 0.4, seed)


def logistic_gradient_descent(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Logistic weights after ``iterations`` full passes of plain gradient descent from zero."""
    points = page_points(spark, data_dir)
    weights = descend(points, iterations=iterations, step=1.0)
    return coefficients_table(points, weights, "weight")


def _clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_points(spark, data_dir).withColumn("features", clamp_non_negative(F.col("features")))


def train_page_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-feature likelihoods of multinomial naive Bayes (smoothing 1)."""
    clamped = _clamped(spark, data_dir)
    model = train_naive_bayes(clamped, 1.0)
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    # The fitted parameters are model-sized (classes x features).
    rows = [(c, j, float(pi[c]), float(theta[c][j])) for c in range(len(pi)) for j in range(len(theta[c]))]
    params = spark.createDataFrame(rows, "class int, position int, log_prior double, log_likelihood double")
    return params.select("class", "position", F.exp("log_prior").alias("prior"),
                         F.exp("log_likelihood").alias("likelihood"))


def page_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions for every usable page, the model fitted on all of them."""
    clamped = _clamped(spark, data_dir)
    return predict_labels(train_naive_bayes(clamped, 1.0), clamped)


def naive_bayes_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy and curve areas of the naive Bayes model's hard predictions."""
    return evaluate_predictions(page_model_predictions(spark, data_dir)).select("n", "accuracy", "area_roc", "area_pr")


def evaluate_predictions(predictions: DataFrame, score: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """n, accuracy, area_roc, area_pr of predictions (the score defaults to the hard prediction):
    one row, or one row per group of the ``by`` columns."""
    keys = list(by or [])
    acc = accuracy(predictions, by=keys)
    areas = curve_areas(predictions, score, "label", by=keys)
    if keys:
        return acc.join(areas, keys)
    return acc.withColumn("_one", F.lit(1)).join(areas.withColumn("_one", F.lit(1)), "_one").drop("_one")


def train_page_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 entropy tree trained on all usable pages, predicting each of them."""
    points = page_points(spark, data_dir)
    return predict_labels(train_decision_tree(points, 5, "entropy"), points)


def train_page_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of logistic regression without intercept after ten iterations."""
    points = page_points(spark, data_dir)
    return coefficients_table(points, train_logistic(points, 10).coefficients.toArray().tolist(), "weight")


def train_page_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a linear SVM (L2 penalty 0.01) after ten iterations."""
    points = page_points(spark, data_dir)
    return coefficients_table(points, train_svm(points, 10, 0.01).coefficients.toArray().tolist(), "weight")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and curve areas of four classifiers, each trained and evaluated on all usable pages
    with hard predictions as scores (naive Bayes on clamped features).

    The parsed pages are persisted while the four models train and are scored, and the four-row
    result is written to the shared folder before they are released.
    """
    points = page_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clamped = points.withColumn("features", clamp_non_negative(F.col("features")))
        models = {
            "logistic": (train_logistic(points, 10), points),
            "svm": (train_svm(points, 10, 0.01), points),
            "naive_bayes": (train_naive_bayes(clamped, 1.0), clamped),
            "decision_tree": (train_decision_tree(points, 5, "entropy"), points),
        }
        predictions = None
        for name in MODEL_NAMES:
            model, data = models[name]
            rows = predict_labels(model, data).withColumn("model", F.lit(name))
            predictions = rows if predictions is None else predictions.unionByName(rows)
        # All four models are evaluated by one grouped metric job.
        result = evaluate_predictions(predictions, by=["model"]).select("model", "accuracy", "area_pr", "area_roc")
        return materialize(result, "classifier_comparison")
    finally:
        points.unpersist()


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve areas of logistic regression on raw, standardized, and standardized-plus-category
    features, each model evaluated on its own features with hard predictions."""
    pages = _pages(spark, data_dir)
    raw = usable_pages(pages).select("page_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    with_category = standardize(assembled_features(pages), "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaled = standardize(raw, "features")
        predictions = None
        for name, data in [("raw", raw), ("standardized", scaled), ("standardized_with_category", with_category)]:
            rows = predict_labels(train_logistic(data, 10), data).withColumn("feature_set", F.lit(name))
            predictions = rows if predictions is None else predictions.unionByName(rows)
        result = evaluate_predictions(predictions, by=["feature_set"]).select(
            "feature_set", "accuracy", "area_pr", "area_roc")
        return materialize(result, "feature_set_comparison")
    finally:
        raw.unpersist()
        with_category.unpersist()


# -- category-score baseline -----------------------------------------------------------------------

def category_scores(pages: DataFrame) -> DataFrame:
    """Pages whose first cell (quotes removed) is a number: page_id, score, label."""
    score = decimal_number(strip_quotes(F.get(F.col("cells"), 0)))
    return pages.select("page_id", score.alias("score"), F.col("label").cast("double").alias("label")).where(
        F.col("score").isNotNull())


def score_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard prediction 1.0 when the category score is strictly above ``threshold``."""
    scores = category_scores(_pages(spark, data_dir))
    return scores.select("page_id", "score", threshold_scores(F.col("score"), threshold).alias("prediction"))


def score_accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy of thresholded category scores against labels."""
    scores = category_scores(_pages(spark, data_dir)).withColumn(
        "prediction", threshold_scores(F.col("score"), threshold))
    return accuracy(scores)


def score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the raw category score."""
    return area_under_roc(category_scores(_pages(spark, data_dir)), "score", "label")


def score_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the raw category score."""
    return area_under_pr(category_scores(_pages(spark, data_dir)), "score", "label")


# Reference SQL (DuckDB) over labeled_pages, used by the tests.
_FEATURES = r"""
WITH parsed AS (
  SELECT page_id, category, label::DOUBLE AS label, cells,
         list_transform(cells, lambda c: CASE WHEN replace(c, '"', '') = '?' THEN 0.0
              WHEN regexp_full_match(replace(c, '"', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN replace(c, '"', '')::DOUBLE END) AS features
  FROM labeled_pages),
points AS (SELECT * FROM parsed WHERE len(list_filter(features, lambda v: v IS NULL)) = 0)
"""

COERCE_CELLS_SQL = _FEATURES + "SELECT page_id, label, features FROM points"

CLAMP_SQL = _FEATURES + "SELECT page_id, label, list_transform(features, lambda v: greatest(v, 0.0)) AS features FROM points"

FEATURE_STATS_SQL = _FEATURES + """,
cells AS (SELECT unnest(features) AS v, unnest(range(len(features))) AS position FROM points)
SELECT position::INTEGER AS position, avg(v) AS mean, var_samp(v) AS variance, min(v) AS min_value,
       max(v) AS max_value, count(*) FILTER (WHERE v <> 0)::BIGINT AS num_nonzeros, count(*)::BIGINT AS n
FROM cells GROUP BY position
"""

STANDARDIZE_SQL = _FEATURES + """,
cells AS (SELECT unnest(features) AS v, unnest(range(len(features))) AS position FROM points),
s AS (SELECT position, avg(v) AS m, stddev_samp(v) AS sd FROM cells GROUP BY position),
arr AS (SELECT list(m ORDER BY position) AS m, list(sd ORDER BY position) AS sd FROM s)
SELECT page_id, label,
       list_transform(range(len(features)), lambda i: CASE WHEN arr.sd[i + 1] IS NULL OR arr.sd[i + 1] = 0 THEN 0.0
                      ELSE (features[i + 1] - arr.m[i + 1]) / arr.sd[i + 1] END) AS features
FROM points, arr
"""

CATEGORY_INDEX_SQL = """
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS index
FROM (SELECT DISTINCT category FROM labeled_pages)
"""

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM labeled_pages"

ONE_HOT_SQL = """
WITH idx AS (SELECT category, (row_number() OVER (ORDER BY category) - 1) AS i, count(*) OVER () AS k
             FROM (SELECT DISTINCT category FROM labeled_pages))
SELECT p.page_id, p.category, list_transform(range(idx.k), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END) AS one_hot
FROM labeled_pages p JOIN idx USING (category)
"""

ASSEMBLY_SQL = _FEATURES + """,
idx AS (SELECT category, (row_number() OVER (ORDER BY category) - 1) AS i, count(*) OVER () AS k
        FROM (SELECT DISTINCT category FROM labeled_pages))
SELECT p.page_id, p.label,
       list_concat(p.features, list_transform(range(idx.k), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END)) AS features
FROM points p JOIN idx USING (category)
"""

SPLIT_SQL = """
SELECT page_id, CASE WHEN ('0x' || substr(md5('123:' || page_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.6
                     THEN 'train' ELSE 'test' END AS split
FROM labeled_pages
"""

NAIVE_BAYES_SQL = _FEATURES + """,
clamped AS (SELECT label, list_transform(features, lambda v: greatest(v, 0.0)) AS f FROM points),
cls AS (SELECT label, count(*) AS n_c FROM clamped GROUP BY label),
tot AS (SELECT count(*) AS n FROM clamped),
cells AS (SELECT label, unnest(f) AS v, unnest(range(len(f))) AS position FROM clamped),
s AS (SELECT label, position, sum(v) AS s_cj FROM cells GROUP BY label, position),
sc AS (SELECT label, sum(s_cj) AS s_c FROM s GROUP BY label)
SELECT cls.label::INTEGER AS class, s.position::INTEGER AS position, (cls.n_c + 1.0) / (tot.n + 2) AS prior,
       (s.s_cj + 1.0) / (sc.s_c + 22) AS likelihood
FROM s JOIN cls USING (label) JOIN sc USING (label), tot
"""

SCORE_THRESHOLD_SQL = r"""
WITH s AS (SELECT page_id, replace(cells[1], '"', '') AS c FROM labeled_pages)
SELECT page_id, c::DOUBLE AS score, CASE WHEN c::DOUBLE > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM s WHERE regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
"""

SCORE_ACCURACY_SQL = r"""
WITH s AS (SELECT label, replace(cells[1], '"', '') AS c FROM labeled_pages),
k AS (SELECT label, c::DOUBLE AS score FROM s WHERE regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
SELECT count(*)::BIGINT AS n, avg(CASE WHEN (score > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM k
"""

_SCORE_POINTS = r"""
WITH s AS (SELECT label, replace(cells[1], '"', '') AS c FROM labeled_pages),
k AS (SELECT label, c::DOUBLE AS score FROM s WHERE regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp
      FROM k GROUP BY score),
c AS (SELECT score, tp, fp, sum(tp) OVER (ORDER BY score DESC) AS tpc, sum(fp) OVER (ORDER BY score DESC) AS fpc,
             sum(tp) OVER () AS P, sum(fp) OVER () AS N FROM g),
t AS (SELECT *, tpc - tp AS tp0, fpc - fp AS fp0 FROM c)
"""

SCORE_ROC_SQL = _SCORE_POINTS + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((fpc - fp0) * (tpc + tp0)) / (2.0 * max(P) * max(N)) END AS area_roc
FROM t
"""

SCORE_PR_SQL = _SCORE_POINTS + """
SELECT CASE WHEN max(P) > 0 THEN sum((tpc - tp0) * (tpc / (tpc + fpc) +
            CASE WHEN tp0 + fp0 = 0 THEN tpc / (tpc + fpc) ELSE tp0 / (tp0 + fp0) END)) / (2.0 * max(P)) END AS area_pr
FROM t
"""

ROWS_SET_ASIDE_SQL = _FEATURES + """,
bad AS (SELECT page_id, cells, features FROM parsed WHERE len(list_filter(features, lambda v: v IS NULL)) > 0)
SELECT page_id, list_filter(range(len(cells)), lambda i: features[i + 1] IS NULL)::INTEGER[] AS bad_positions,
       list_transform(list_filter(range(len(cells)), lambda i: features[i + 1] IS NULL), lambda i: cells[i + 1]) AS bad_cells
FROM bad
"""

PAGE_PREDICTIONS_SQL = _FEATURES + """,
clamped AS (SELECT page_id, label, list_transform(features, lambda v: greatest(v, 0.0)) AS f FROM points),
cls AS (SELECT label, count(*) AS n_c FROM clamped GROUP BY label),
tot AS (SELECT count(*) AS n FROM clamped),
cells AS (SELECT label, unnest(f) AS v, unnest(range(len(f))) AS position FROM clamped),
s AS (SELECT label, position, sum(v) AS s_cj FROM cells GROUP BY label, position),
sc AS (SELECT label, sum(s_cj) AS s_c FROM s GROUP BY label),
nb AS (SELECT s.label, s.position, ln((cls.n_c + 1.0) / (tot.n + 2)) AS lp, ln((s.s_cj + 1.0) / (sc.s_c + 22)) AS ll
       FROM s JOIN cls USING (label) JOIN sc USING (label), tot),
pages AS (SELECT DISTINCT page_id, f FROM clamped),
score AS (SELECT pg.page_id, nb.label, max(nb.lp) + sum(pg.f[nb.position + 1] * nb.ll) AS sc
          FROM pages pg, nb GROUP BY pg.page_id, nb.label),
pred AS (SELECT page_id, CASE WHEN max(sc) FILTER (WHERE label = 1) > max(sc) FILTER (WHERE label = 0)
                              THEN 1.0 ELSE 0.0 END AS prediction FROM score GROUP BY page_id)
SELECT c.page_id, c.label, pred.prediction FROM clamped c JOIN pred USING (page_id)
"""

NB_METRICS_SQL = PAGE_PREDICTIONS_SQL.replace(
    "SELECT c.page_id, c.label, pred.prediction FROM clamped c JOIN pred USING (page_id)",
    """, k AS (SELECT c.label, pred.prediction AS score FROM clamped c JOIN pred USING (page_id)),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp
      FROM k GROUP BY score),
cum AS (SELECT score, tp, fp, sum(tp) OVER (ORDER BY score DESC) AS tpc, sum(fp) OVER (ORDER BY score DESC) AS fpc,
               sum(tp) OVER () AS P, sum(fp) OVER () AS N FROM g),
t AS (SELECT *, tpc - tp AS tp0, fpc - fp AS fp0 FROM cum),
areas AS (
  SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((fpc - fp0) * (tpc + tp0)) / (2.0 * max(P) * max(N)) END AS area_roc,
         CASE WHEN max(P) > 0 THEN sum((tpc - tp0) * (tpc / (tpc + fpc) +
              CASE WHEN tp0 + fp0 = 0 THEN tpc / (tpc + fpc) ELSE tp0 / (tp0 + fp0) END)) / (2.0 * max(P)) END AS area_pr
  FROM t)
SELECT (SELECT count(*) FROM k)::BIGINT AS n,
       (SELECT avg(CASE WHEN score = label THEN 1.0 ELSE 0.0 END) FROM k) AS accuracy,
       areas.area_roc, areas.area_pr
FROM areas""")

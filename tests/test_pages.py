
import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkbasket.operators.classification import logistic_gradient_descent
from sparkbasket.operators.metrics import curve_areas
from sparkbasket.plans import pages as G
from conftest import assert_matches_sql

CASES = [
    (G.page_model_predictions, G.PAGE_PREDICTIONS_SQL),
    (G.naive_bayes_metrics, G.NB_METRICS_SQL),
    (G.page_rows_set_aside, G.ROWS_SET_ASIDE_SQL),
    (G.coerce_page_cells, G.COERCE_CELLS_SQL),
    (G.clamp_page_features, G.CLAMP_SQL),
    (G.page_feature_stats, G.FEATURE_STATS_SQL),
    (G.page_feature_standardize, G.STANDARDIZE_SQL),
    (G.category_index, G.CATEGORY_INDEX_SQL),
    (G.distinct_page_categories, G.DISTINCT_CATEGORIES_SQL),
    (G.page_category_one_hot, G.ONE_HOT_SQL),
    (G.page_feature_assembly, G.ASSEMBLY_SQL),
    (G.page_train_test_split, G.SPLIT_SQL),
    (G.train_page_naive_bayes, G.NAIVE_BAYES_SQL),
    (G.score_threshold, G.SCORE_THRESHOLD_SQL),
    (G.score_accuracy, G.SCORE_ACCURACY_SQL),
    (G.score_roc_area, G.SCORE_ROC_SQL),
    (G.score_pr_area, G.SCORE_PR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_page_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_areas_golden_hard_predictions(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "prediction double, label double")
    r = curve_areas(df, "prediction", "label").collect()[0]
    assert r.area_roc == pytest.approx(0.708333, abs=1e-6) and r.area_pr == pytest.approx(0.575)
    none_pos = curve_areas(spark.createDataFrame([(0.3, 0.0)], "prediction double, label double"), "prediction", "label")
    assert tuple(none_pos.collect()[0]) == (None, None)


def test_roc_area_equals_pairwise_probability(spark):
    rng = np.random.default_rng(7)
    scores = rng.integers(0, 20, 300) / 4.0
    labels = (rng.random(300) < 0.4).astype(float)
    df = spark.createDataFrame([(float(s), float(l)) for s, l in zip(scores, labels)], "s double, label double")
    r = curve_areas(df, "s", "label").collect()[0]
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert r.area_roc == pytest.approx(wins, abs=1e-9)


def test_gradient_descent_matches_numpy(spark, sf001):
    points = G.page_points(spark, sf001)
    rows = points.select("features", "label").collect()
    X = np.array([r.features for r in rows])
    y = np.where(np.array([r.label for r in rows]) == 1, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    for _ in range(100):
        s = 1.0 / (1.0 + np.exp(-y * (X @ w)))
        w = w - (X * (y * (s - 1.0))[:, None]).sum(axis=0)
    got = [r.weight for r in G.logistic_gradient_descent(spark, sf001).orderBy("position").collect()]
    assert np.allclose(got, w, rtol=1e-6, atol=1e-6)


def test_gradient_descent_golden_steps(spark):
    df = spark.createDataFrame([([1.0, 0.0], 1.0), ([0.0, 1.0], 0.0), ([1.0, 1.0], 1.0)], "features array<double>, label double")
    assert logistic_gradient_descent(df, iterations=0) == [0.0, 0.0]
    assert logistic_gradient_descent(df, iterations=1) == pytest.approx([1.0, 0.0])
    assert logistic_gradient_descent(df, iterations=2) == pytest.approx([1.537883, -0.231059], abs=1e-6)


def test_naive_bayes_golden(spark):
    from sparkbasket.operators.classification import train_naive_bayes
    df = spark.createDataFrame([([2.0, 0.0], 0.0), ([1.0, 1.0], 0.0), ([0.0, 3.0], 1.0)], "features array<double>, label double")
    m = train_naive_bayes(df, 1.0)
    assert np.exp(m.pi.toArray()) == pytest.approx([0.6, 0.4])
    assert np.exp(m.theta.toArray()) == pytest.approx(np.array([[2 / 3, 1 / 3], [0.2, 0.8]]))


def test_nb_metrics_equal_comparison_row(spark, sf001):
    nb = G.naive_bayes_metrics(spark, sf001).collect()[0]
    comp = {r.model: r for r in G.classifier_comparison(spark, sf001).collect()}
    assert set(comp) == set(G.MODEL_NAMES)
    row = comp["naive_bayes"]
    assert (row.accuracy, row.area_pr, row.area_roc) == pytest.approx((nb.accuracy, nb.area_pr, nb.area_roc))
    labels = [r.label for r in G.page_points(spark, sf001).select("label").collect()]
    majority = max(labels.count(1.0), labels.count(0.0)) / len(labels)
    assert comp["decision_tree"].accuracy >= majority - 1e-12
    for r in comp.values():
        for v in (r.accuracy, r.area_pr, r.area_roc):
            assert 0.0 <= v <= 1.0


def test_tree_predictions_consistent(spark, sf001):
    out = G.train_page_decision_tree(spark, sf001)
    pts = G.page_points(spark, sf001)
    assert out.count() == pts.count()
    same = out.join(pts.select("page_id", "features"), "page_id").groupBy(F.col("features").cast("string")).agg(
        F.countDistinct("prediction").alias("k"))
    assert same.where("k > 1").count() == 0


def test_linear_models_and_feature_sets(spark, sf001):
    assert G.train_page_logistic(spark, sf001).count() == 22
    assert G.train_page_svm(spark, sf001).count() == 22
    fs = {r.feature_set: r for r in G.feature_set_comparison(spark, sf001).collect()}
    assert set(fs) == {"raw", "standardized", "standardized_with_category"}


def test_unreadable_cells_are_set_aside(spark):
    # made-up pages: one clean, one with a junk cell
    cells_ok = ['"?"'] + ['"1"'] * 21
    cells_bad = ["1.2.3"] + ["2"] * 21
    df = spark.createDataFrame([(1, "u", "b", "news", cells_ok, 1), (2, "u", "b", "?", cells_bad, 0)],
                               "page_id long, url string, boilerplate string, category string, cells array<string>, label int")
    usable = G.usable_pages(df).collect()
    assert [r.page_id for r in usable] == [1] and usable[0].features[0] == 0.0
    assert [r.page_id for r in G.unusable_pages(df).collect()] == [2]


def test_grouped_areas_equal_separate_areas(spark):
    import random
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 6)), float(rng.random() < 0.4)) for g in ("a", "b", "c") for _ in range(80)]
    rows += [("d", 1.0, 0.0)]  # a group with no positives
    df = spark.createDataFrame(rows, "g string, s double, label double")
    grouped = {r.g: (r.area_roc, r.area_pr) for r in curve_areas(df, "s", "label", by=["g"]).collect()}
    for g in ("a", "b", "c", "d"):
        one = curve_areas(df.where(F.col("g") == g), "s", "label").collect()[0]
        assert grouped[g] == pytest.approx((one.area_roc, one.area_pr)) if one.area_roc is not None else \
            grouped[g] == (None, None)


def test_classifiers_learn_separable_data(spark):
    import random
    from sparkbasket.operators.classification import (predict_labels, train_decision_tree, train_logistic,
                                                       train_naive_bayes, train_svm)
    rng = random.Random(2)
    # made-up points: class 1 has a large first feature, class 0 a large second feature
    rows = []
    for i in range(300):
        y = float(i % 2)
        a, b = (rng.uniform(3, 5), rng.uniform(0, 1)) if y else (rng.uniform(0, 1), rng.uniform(3, 5))
        rows.append((i, [a, b], y))
    df = spark.createDataFrame(rows, "page_id long, features array<double>, label double")
    for train in (lambda d: train_logistic(d, 10), lambda d: train_svm(d, 10, 0.01),
                  lambda d: train_naive_bayes(d, 1.0), lambda d: train_decision_tree(d, 5)):
        out = predict_labels(train(df), df).collect()
        assert sum(r.prediction == r.label for r in out) / len(out) > 0.95

"""Small hand-built cases for the generic operators, with odd rows."""

import pytest
from pyspark.sql import functions as F
from sparkbasket.operators.aggregate import column_stats, summary_stats
from sparkbasket.operators.features import standardize
from sparkbasket.sources.models import load_model, persist_model
from sparkbasket.sources.workspace import fresh_folder


def test_summary_stats_population_stdev(spark):
    df = spark.createDataFrame([(766.0,), (767.0,), (720.0,)], "s double")
    r = summary_stats(df, "s").collect()[0]
    assert r.mean == pytest.approx(751.0) and r.stdev == pytest.approx(21.924112, abs=1e-6)
    assert (r.max_sum, r.min_sum, r.n) == (767.0, 720.0, 3)


def test_vector_stats_and_standardize(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "id int, v array<double>")
    stats = {r.position: r for r in column_stats(df, "v").collect()}
    assert (stats[0].mean, stats[0].variance, stats[1].mean, stats[1].variance) == (2.0, 1.0, 5.0, 0.0)
    assert stats[1].num_nonzeros == 3 and stats[0].n == 3
    scaled = {r.id: r.v for r in standardize(df, "v").collect()}
    assert scaled == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def test_model_round_trip(spark):
    from pyspark.ml.feature import StringIndexer, StringIndexerModel
    df = spark.createDataFrame([("b",), ("a",)], "c string")
    model = StringIndexer(inputCol="c", outputCol="i", stringOrderType="alphabetAsc").fit(df)
    path = persist_model(model, fresh_folder(spark, "model-test"))
    again = load_model(path, StringIndexerModel)
    assert again.labels == ["a", "b"]


def test_per_batch_counts_reset(spark):
    from sparkbasket.streaming.words import batch_word_counts
    from datetime import datetime, timezone
    t0, t1 = datetime(2019, 1, 1, 0, 0, 1, tzinfo=timezone.utc), datetime(2019, 1, 1, 0, 0, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([(t0, "a b a"), (t1, "a c")], "received_at timestamp, value string")
    got = sorted((r.batch_start.second, r.word, r["count"]) for r in batch_word_counts(df).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (4, "a", 1), (4, "c", 1)]


def test_token_profile_counts_rows_with_empty_lists(spark):
    from sparkbasket.operators.aggregate import profile_token_sets
    df = spark.createDataFrame([(1, ["a", "a", "b"], "x"), (2, [], "y"), (3, None, None), (4, ["B"], "x")],
                               "id int, tokens array<string>, label string")
    r = profile_token_sets(df, "tokens", "label").collect()[0]
    assert (r.n_tokens, r.n_rows, r.n_labels) == (3, 4, 2)

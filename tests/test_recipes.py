import json

import pytest
from pyspark.sql import functions as F

from sparkbasket.plans import recipes as C
from conftest import assert_matches_sql

CASES = [
    (C.ingredient_profile, C.INGREDIENT_PROFILE_SQL),
    (C.ingredient_vocabulary, C.VOCABULARY_SQL),
    (C.recipe_multi_hot, C.MULTI_HOT_SQL),
    (C.recipe_weighted_split, C.WEIGHTED_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recipe_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_multi_hot_golden(spark):
    from sparkbasket.operators.features import build_vocabulary, multi_hot_positions
    df = spark.createDataFrame([(1, ["c", "c", "a"]), (2, []), (3, ["b"])], "recipe_id long, ingredients array<string>")
    vocab = build_vocabulary(df, "ingredients")
    assert [tuple(r) for r in vocab.orderBy("position").collect()] == [(0, "a"), (1, "b"), (2, "c")]
    out = {r.recipe_id: r.positions for r in multi_hot_positions(df, "recipe_id", "ingredients", vocab, "ingredient").collect()}
    assert out == {1: [0, 2], 2: [], 3: [1]}


def test_json_reader_arrays_lines_and_escapes(spark, tmp_path):
    # made-up recipes; the last JSON Lines object lacks its id on purpose
    rows = [{"id": 1, "cuisine": "thai", "ingredients": ["café", " SALT"]},
            {"id": 2, "cuisine": None, "ingredients": []}]
    (tmp_path / "a.json").write_text(json.dumps(rows, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps([dict(rows[0], id=3)], ensure_ascii=True), encoding="utf-8")
    (tmp_path / "c.json").write_text(json.dumps(dict(rows[0], id=4)) + "\n" + json.dumps({"cuisine": "x"}) + "\n")
    good, bad = C.read_recipe_files(spark, str(tmp_path))
    got = {r.recipe_id: (r.cuisine, r.ingredients) for r in good.collect()}
    assert got == {1: ("thai", ["café", " SALT"]), 2: (None, []), 3: ("thai", ["café", " SALT"]),
                   4: ("thai", ["café", " SALT"])}
    assert bad.count() == 1


def test_cuisine_classifier_and_persist(spark, sf001):
    preds = C.cuisine_classifier(spark, sf001)
    split = C.recipe_weighted_split(spark, sf001)
    recipes = C._recipes(spark, sf001)
    expected_n = split.join(recipes, "recipe_id").where((F.col("split") == 1) & F.col("cuisine").isNotNull()).count()
    rows = preds.collect()
    assert len(rows) == expected_n and all(r.predicted is not None for r in rows)
    trained = {r.cuisine for r in split.join(recipes, "recipe_id").where("split = 0 AND cuisine IS NOT NULL").collect()}
    assert {r.predicted for r in rows} <= trained
    precision = C.cuisine_model_precision(spark, sf001).collect()[0]
    assert precision.n == expected_n and 0.0 <= precision.precision <= 1.0
    reloaded = {r.recipe_id: r.predicted for r in C.cuisine_model_persist(spark, sf001).collect()}
    assert reloaded == {r.recipe_id: r.predicted for r in rows}


def test_json_reader_native_layouts(spark, tmp_path):
    # made-up recipes; one object lacks its ingredients on purpose
    rows = [{"id": 1, "cuisine": "thai", "ingredients": ["café"]}, {"id": 2, "cuisine": None}]
    arrays = tmp_path / "arrays"
    arrays.mkdir()
    (arrays / "a.json").write_text(json.dumps(rows, ensure_ascii=True), encoding="utf-8")
    good, bad = C.read_recipe_files(spark, str(arrays), layout="array")
    assert [(r.recipe_id, r.ingredients) for r in good.collect()] == [(1, ["café"])] and bad.count() == 1
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "b.json").write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in rows) + "\n{oops\n")
    good, bad = C.read_recipe_files(spark, str(lines), layout="lines")
    assert [(r.recipe_id, r.ingredients) for r in good.collect()] == [(1, ["café"])] and bad.count() == 2


def test_multinomial_trainer_held_out_accuracy(spark):
    import random
    from sparkbasket.operators.classification import train_multinomial
    rng = random.Random(11)
    # made-up baskets: each class has its own signal tokens plus shared noise tokens
    signal = {"alpha": ["a1", "a2", "a3"], "beta": ["b1", "b2", "b3"], "gamma": ["g1", "g2", "g3"]}
    noise = ["salt", "water", "oil", "x", "y"]

    def basket(c):
        return rng.sample(signal[c], 2) + rng.sample(noise, 3) + [rng.choice(noise)]

    rows = [(i, c, basket(c)) for i, c in enumerate(rng.choice(list(signal)) for _ in range(400))]
    rows += [(1000, None, ["a1", "salt"])]
    df = spark.createDataFrame(rows, "id long, label string, tokens array<string>")
    train, test = df.where("id % 4 <> 0"), df.where("id % 4 = 0 AND label IS NOT NULL")
    vocab = sorted({t for _, _, ts in rows for t in ts})
    model = train_multinomial(train, "tokens", "label", vocab, max_iter=50)
    out = model.transform(test).select("label", "predicted").collect()
    assert sum(r.label == r.predicted for r in out) / len(out) > 0.9
    assert {r.predicted for r in out} <= set(signal)


def test_cuisine_model_knows_all_cuisines_and_sets_unknown_labels_aside(spark, sf001):
    from sparkbasket.operators.classification import unknown_labels
    recipes, training, _ = C._split_recipes(spark, sf001)
    cuisines = sorted(r[0] for r in recipes.where("cuisine IS NOT NULL").select("cuisine").distinct().collect())
    model = C.fit_cuisine_model(recipes, training, max_iter=2)
    assert model.stages[-1].getLabels() == cuisines and model.stages[1].numClasses == len(cuisines)
    made_up = training.limit(1).withColumn("cuisine", F.lit("martian"))
    assert [r.cuisine for r in unknown_labels(training.union(made_up), "cuisine", cuisines).collect()] == ["martian"]


def test_mixed_layouts_go_to_their_own_readers(spark, tmp_path):
    # made-up files: an array over many lines with a blank start, one object per line, a broken array, an empty file
    rows = [{"id": i, "cuisine": "thai", "ingredients": ["é[", "+"]} for i in range(500)]
    (tmp_path / "a b+c.json").write_text("\n  \n" + json.dumps(rows[:300], indent=1))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, rows[300:])))
    (tmp_path / "broken.json").write_text(json.dumps(rows)[:-500])
    (tmp_path / "empty.json").write_text("\n")
    good, bad = C.read_recipe_files(spark, str(tmp_path))
    ids = [r.recipe_id for r in good.collect()]
    assert set(range(500)) <= set(ids) and bad.count() >= 1
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "empty.json").write_text("\n")
    good, bad = C.read_recipe_files(spark, str(tmp_path / "none"))
    assert good.count() == bad.count() == 0

"""Recipe jobs: JSON ingest, ingredient profile and vocabulary, multi-hot encoding, weighted splits,
and the multinomial cuisine classifier with its evaluation and persistence.

Ingredient strings are compared exactly (' SALT' and 'salt' are different ingredients).  The
vocabulary is numbered in ascending code-point order with distributed numbering; the classifier
receives it as its feature space (a model parameter, like its coefficients).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..operators.aggregate import profile_token_sets
from ..operators.classification import train_multinomial
from ..operators.features import build_vocabulary, multi_hot_positions
from ..operators.metrics import multiclass_precision
from ..operators.splits import weighted_split
from ..sources.models import load_model, persist_model
from ..sources.tables import read_table
from ..sources.text import read_json_records
from ..sources.workspace import fresh_folder

# Split weights of the cuisine experiment (normalized by their sum): training, test, unused.
SPLIT_WEIGHTS = [0.01, 0.25, 0.5]
SPLIT_SEED = 11

RECIPE_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("cuisine", StringType()),
    StructField("ingredients", ArrayType(StringType())),
])


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipes")


def read_recipe_files(spark: SparkSession, path: str, layout: str = "auto") -> tuple[DataFrame, DataFrame]:
    """Recipe files (JSON arrays of {id, cuisine, ingredients}, or one object per line) to typed
    rows (recipe_id, cuisine, ingredients); objects missing id or ingredients are set aside.
    ``layout`` is passed to ``read_json_records`` (``"array"`` streams large array files)."""
    good, rejected = read_json_records(spark, path, RECIPE_SCHEMA, required=["id", "ingredients"], layout=layout)
    return good.select(F.col("id").alias("recipe_id"), "cuisine", "ingredients"), rejected


def ingredient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ingredients, recipes and distinct non-null cuisines, in one row."""
    profile = profile_token_sets(_recipes(spark, data_dir), "ingredients", "cuisine")
    return profile.select(F.col("n_tokens").alias("n_ingredients"), F.col("n_rows").alias("n_recipes"),
                          F.col("n_labels").alias("n_cuisines"))


def ingredient_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted ingredient vocabulary with 0-based positions."""
    vocab = build_vocabulary(_recipes(spark, data_dir), "ingredients", "ingredient", "position")
    return vocab.select(F.col("position").cast("int").alias("position"), "ingredient")


def recipe_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe as the ascending distinct vocabulary positions of its ingredients."""
    recipes = _recipes(spark, data_dir)
    vocab = build_vocabulary(recipes, "ingredients", "ingredient", "position")
    return multi_hot_positions(recipes, "recipe_id", "ingredients", vocab, "ingredient")


def recipe_weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 0, 1 or 2 for every recipe by a seeded hash of its id against weights 0.01/0.25/0.5."""
    return weighted_split(_recipes(spark, data_dir).select("recipe_id"), "recipe_id", SPLIT_WEIGHTS, SPLIT_SEED)


def fit_cuisine_model(recipes: DataFrame, training: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Fit the cuisine classifier and return it as a prediction pipeline holding its vocabulary
    (binary bag of ingredients over the code-point-sorted vocabulary of ``recipes``), the
    multinomial logistic regression, and the class labels (all cuisines of ``recipes``, also those
    without a training row, in code-point order)."""
    # The vocabulary is the model's feature space (one coefficient column per entry): model-sized.
    vocabulary = [r.ingredient for r in build_vocabulary(recipes, "ingredients", "ingredient", "position")
                  .orderBy("position").select("ingredient").collect()]
    cuisines = [r.cuisine for r in recipes.where("cuisine IS NOT NULL").select("cuisine").distinct().collect()]
    return train_multinomial(training, "ingredients", "cuisine", vocabulary, max_iter, prediction="predicted", classes=cuisines)


def _split_recipes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    recipes = _recipes(spark, data_dir)
    split = weighted_split(recipes, "recipe_id", SPLIT_WEIGHTS, SPLIT_SEED)
    return recipes, split.where(F.col("split") == 0), split.where((F.col("split") == 1) & F.col("cuisine").isNotNull())


def predict_cuisines(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """recipe_id, cuisine and the predicted cuisine of each row."""
    return model.transform(rows).select("recipe_id", "cuisine", "predicted")


def cuisine_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted cuisine of every labelled test recipe, from a model trained on the training set;
    the model is saved with its vocabulary and class labels to a fresh folder."""
    recipes, train, test = _split_recipes(spark, data_dir)
    model = fit_cuisine_model(recipes, train)
    persist_model(model, fresh_folder(spark, "cuisine_model"))
    return predict_cuisines(model, test)


def cuisine_model_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows and overall precision (the share predicted correctly)."""
    return multiclass_precision(cuisine_classifier(spark, data_dir), "predicted", "cuisine")


def save_cuisine_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the prediction pipeline (vocabulary, coefficients, labels) and load it back."""
    persist_model(model, path)
    return load_model(path, PipelineModel)


def cuisine_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save to a fresh folder, reload, and predict the test split with the reloaded model."""
    recipes, train, test = _split_recipes(spark, data_dir)
    reloaded = save_cuisine_model(fit_cuisine_model(recipes, train), fresh_folder(spark, "cuisine_model"))
    return predict_cuisines(reloaded, test)


# Reference SQL (DuckDB) over recipes, used by the tests.
INGREDIENT_PROFILE_SQL = """
SELECT (SELECT count(DISTINCT i) FROM (SELECT unnest(ingredients) AS i FROM recipes))::BIGINT AS n_ingredients,
       (SELECT count(*) FROM recipes)::BIGINT AS n_recipes,
       (SELECT count(DISTINCT cuisine) FROM recipes)::BIGINT AS n_cuisines
"""

VOCABULARY_SQL = """
SELECT (row_number() OVER (ORDER BY i) - 1)::INTEGER AS position, i AS ingredient
FROM (SELECT DISTINCT unnest(ingredients) AS i FROM recipes)
"""

MULTI_HOT_SQL = """
WITH v AS (SELECT (row_number() OVER (ORDER BY i) - 1)::INTEGER AS position, i
           FROM (SELECT DISTINCT unnest(ingredients) AS i FROM recipes)),
e AS (SELECT recipe_id, unnest(list_distinct(ingredients)) AS i FROM recipes)
SELECT r.recipe_id, coalesce((SELECT list_sort(list(v.position)) FROM e JOIN v USING (i) WHERE e.recipe_id = r.recipe_id),
                             []::INTEGER[]) AS positions
FROM recipes r
"""

WEIGHTED_SPLIT_SQL = """
WITH h AS (SELECT recipe_id, ('0x' || substr(md5('11:' || recipe_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS h
           FROM recipes)
SELECT recipe_id, CASE WHEN h < 0.01 / 0.76 THEN 0 WHEN h < 0.26 / 0.76 THEN 1 ELSE 2 END::INTEGER AS split FROM h
"""

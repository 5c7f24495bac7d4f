"""Catalogue of the named jobs over a folder of tables, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import identity, landed, pages, purchases, ratings, recipes, recommend
from .streaming import words

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    "purchases": (purchases, ["purchase_report", "purchase_count_total", "unique_buyers", "approx_unique_buyers",
                              "total_revenue", "purchases_per_product", "product_popularity_ranking",
                              "most_popular_product", "buyer_spend_ranking", "normalized_buyers",
                              "duplicate_purchases"]),
    "ratings": (ratings, ["user_top_rated_titles", "movie_rating_summary", "latest_rating_per_pair",
                          "ratings_lookup_by_user", "attach_movie_titles", "approx_movie_raters", "ratings_sorted",
                          "rating_kfold_splits", "rating_holdout_per_user", "genre_rating_summary", "rating_changes"]),
    "recommend": (recommend, ["als_train", "als_rating_prediction", "similar_movies", "top_recommendations"]),
    "landed": (landed, ["number_cells_parse", "row_sums_stats", "dirty_number_stats", "parse_failure_count",
                        "staff_state_filter"]),
    "pages": (pages, ["coerce_page_cells", "clamp_page_features", "page_feature_stats", "page_feature_standardize",
                      "category_index", "distinct_page_categories", "page_category_one_hot",
                      "page_feature_assembly", "page_train_test_split", "logistic_gradient_descent",
                      "train_page_naive_bayes", "page_model_predictions", "naive_bayes_metrics",
                      "train_page_decision_tree", "train_page_logistic", "train_page_svm", "classifier_comparison",
                      "feature_set_comparison", "score_threshold", "score_accuracy", "score_roc_area",
                      "score_pr_area", "page_rows_set_aside"]),
    "recipes": (recipes, ["ingredient_profile", "ingredient_vocabulary", "recipe_multi_hot", "recipe_weighted_split",
                          "cuisine_classifier", "cuisine_model_precision", "cuisine_model_persist"]),
    "identity": (identity, ["account_backfill", "account_role_counts", "project_transactions", "first_rows_by_key",
                            "transaction_state_join", "fsm_state_counts", "image_scan_by_step", "image_type_summary",
                            "transaction_image_copy", "client_config_json", "config_entry_put", "config_defaults",
                            "upsert_client_configs", "orphan_sessions", "conflicting_images"]),
    "streams": (words, ["chat_words", "stream_word_counts", "stream_preview", "stream_word_totals"]),
}


def catalogue() -> dict[str, Job]:
    """Job name to function, for every job that reads a folder of ``{table}.parquet`` files."""
    return {name: getattr(module, name) for module, names in _MODULES.values() for name in names}

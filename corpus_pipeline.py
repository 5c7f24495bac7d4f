"""The training-text pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a table; ``run`` writes it to the shared folder
and hands what it reads back to the next stage, so a lost executor costs one stage at most.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.llm import line_dedup, ngram_join, packing, quality, secrets
from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the character count of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones among them, doesn't reject."""
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("score") >= quality.KEEP_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; one that loses all its text this way goes."""
    return with_text(line_dedup.dedup_lines(docs).where("lines_dropped = 0 OR trim(text) <> ''"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares four fifths of its five-word shingles."""
    groups = ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    return with_text(secrets.find_secrets(docs).withColumn("text", F.col("redacted")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, piece by piece, in training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, one after the other."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

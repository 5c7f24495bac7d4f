"""Exact duplicate documents: equal text up to white space, found by content hash and confirmed byte by byte.

Documents are grouped by the 128-bit hash of their normalised text *and* by that text, so the
grouping itself compares bytes and two texts that share a hash stay apart.  Each map task folds its
own copies into one row before the shuffle, so a text that fills a third of the table costs one row
per task.  Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_hash(text: Column) -> Column:
    """The 128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id stays.  Null and empty texts are equal to each
    other.  Rows that repeat an id with the same text all count in ``group_size`` and share
    ``kept``; a null id never stays while another copy has an id.  An empty table gives no rows.
    Other columns of ``docs`` are not read.

    ``hash_of`` may be any function of the text: a weak one only costs time, never a wrong group.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    rows = rows.withColumn("hash", hash_of(F.col("body")))
    texts = (rows.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    texts = materialize(texts, "equal-texts")
    shared = texts.groupBy("hash").count().where("count > 1").select("hash")
    if shared.isEmpty():
        found = rows.select("doc_id", "hash").join(texts, "hash")
    else:  # different texts met under one hash: the text's own digest tells them apart
        found = rows.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256")).join(texts, ["hash", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, so that only one of each stays in the training set."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM d WINDOW w AS (PARTITION BY body)
"""

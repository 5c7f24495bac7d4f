"""Exact top-k vector search with an impact-ordered index, read score at a time.

Components are quantised to integers, whose size is their impact.  Every block of vectors keeps its
postings in segments of falling impact.  A search adds whole segments to all scores at once and
stops as soon as the rest, bounded by Cauchy-Schwarz, can lift no other vector into the first k;
the vectors that may still belong there are then scored exactly.  Queries and vectors meet block by
block, so memory depends on the block sizes and not on the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbasket.sources.tables import read_table

#: Vectors and queries per block.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024
#: Lower bounds of the segments' impacts, highest first, as shares of the block's largest component.
SEGMENTS = (0.3, 0.15, 0.05, 0.0)


def quantised(vector: Column, steps: int = 64) -> Column:
    """Each component as ``floor(steps * x)``; null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(steps)) * x.cast("double"))))


def segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The postings of each impact segment, with the norms of all that later segments hold."""
    size = np.abs(vectors)
    top = size.max(initial=1)
    index, above = [], np.inf
    for share in SEGMENTS:
        least = share * top
        rest = np.where(size < least, vectors, 0)
        index.append((np.where((size >= least) & (size < above), vectors, 0), np.sqrt((rest * rest).sum(1))))
        above = least
    return index


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of this block by inner product, ties to the smaller id, never the query's own id."""
    own = query_ids[:, None] == ids[None, :]
    k = min(k, len(ids))
    query_norms = np.sqrt((queries * queries).sum(1))
    scores = np.where(own, -np.inf, 0.0)
    open_queries = np.arange(len(queries))
    found = []
    for postings, rest in segments(vectors):
        if not len(open_queries):
            break
        scores += queries[open_queries] @ postings.T
        slack = query_norms[open_queries, None] * rest
        least = np.partition(scores - slack, -k, axis=1)[:, -k]
        possible = scores + slack >= least[:, None]
        proved = (possible.sum(1) <= 4 * k) | (rest.max(initial=0) == 0)
        for q, row in zip(open_queries[proved], possible[proved]):
            members = np.flatnonzero(row & (ids != query_ids[q]))
            exact = vectors[members] @ queries[q]
            best = np.lexsort((ids[members], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[members][best], "score": exact[best]}))
        open_queries, scores = open_queries[~proved], scores[~proved]
    columns = {"query_id": "int64", "vec_id": "int64", "score": "int64"}
    return (pd.concat(found) if found else pd.DataFrame(columns=list(columns))).astype(columns)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``vector``, an integer array.  A vector is never returned for the
    query with its own id; ties go to the smaller id.  Rows without an id or a vector take no part;
    shorter vectors count as filled up with zeros; rows that repeat an id are separate candidates and
    one query (the first by vector).  Fewer than ``k`` candidates give fewer rows, and empty tables none.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_vectors, n_queries = (max(1, -(-df.count() // size)) for df, size in ((vectors, vector_block), (queries, query_block)))
    shared = F.xxhash64("vec_id")
    by_block = vectors.select("*", F.pmod(shared, F.lit(n_vectors)).alias("v"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"))
    asked = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))).alias("v"), F.pmod(shared, F.lit(n_queries)).alias("q"))
    by_block, asked = (df.withColumns({"v": F.col("v").cast("long"), "q": F.col("q").cast("long")}) for df in (by_block, asked))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, left["vector"]), *map(len, right["vector"])])
        table = [np.array([np.pad(v, (0, width - len(v))) for v in df["vector"]], np.float64).reshape(len(df), width) for df in (left, right)]
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_block(left["vec_id"].to_numpy(), table[0], right["vec_id"].to_numpy(), table[1], k)

    found = by_block.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty closest other embeddings of every twentieth one, to judge what an embedding places together."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)

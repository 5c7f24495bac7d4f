"""Ranked lexical search: every document against a set of queries, by exact inner products of term vectors.

A document's vector has the impact of each term, a query's the terms' weights, and the score is their
inner product.  Vectors are compared in buckets of falling length.  A whole bucket is out if no vector
so long can reach a query's k-th best score (Cauchy-Schwarz).  Within a bucket, only the query's
heaviest coordinates are added up; the lengths of what is left bound the rest.  What may still belong
to the best is scored again in integers.

Queries come in blocks of bounded size.  Each block's terms are broadcast, every task goes through its
own documents, and only each task's best ones are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize

#: Queries, and characters of their texts, in a block; a longer text is a block of its own.
BLOCK_QUERIES, BLOCK_CHARS = 512, 1 << 20
#: Documents in a bucket, and terms in the documents that are sorted by length together.
BUCKET, SORTED_TERMS = 1024, 1 << 22
#: The share of a query's length that may be left to the bound.
LEFT_OUT = 0.2
#: Rounding errors of the bounds, as a share.
SLACK = 1e-9
#: Bytes of terms, A-Z in lower case, and a space for all others.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


class QueryBlock:
    """Queries as sparse vectors over their own terms: how often each query has each term."""

    def __init__(self, texts: list[bytes]):
        found = [Counter(terms(t)) for t in texts]
        self.number = {term: i for i, term in enumerate(dict.fromkeys(t for f in found for t in f))}
        self.counts = np.zeros((len(texts), len(self.number)), np.int64)
        for row, f in zip(self.counts, found):
            row[[self.number[t] for t in f]] = list(f.values())


def term_vectors(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, size, terms, times``: each document's number of terms, and those with a ``number``, with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py() or b"")
                known = Counter(map(shared.value.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                found += known.keys()
                times += known.values()
                offsets.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    numbers = ArrayType(IntegerType())
    schema = StructType([docs.schema["doc_id"], StructField("size", LongType()), StructField("terms", numbers), StructField("times", numbers)])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(work, schema)


class Best:
    """The ``k`` best documents of each query so far; of equal scores the smaller id is better."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.doc, self.score = k, *(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # a score that reaches this may change the result

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.append(a, b) for a, b in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        last = order[place == self.k - 1]
        self.least[query[last]] = score[last]


class Search:
    """A block's queries with the terms' weights, ready to be compared with document vectors."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        self.weighted = counts * weights  # exact
        self.scale = np.sqrt(weights)  # each side carries the root of a term's weight
        vectors = counts * self.scale
        self.lengths = np.sqrt((vectors ** 2).sum(1))
        order = np.argsort(vectors, axis=1)
        rest = np.sqrt(np.cumsum(np.take_along_axis(vectors, order, 1) ** 2, axis=1))
        light = np.zeros(vectors.shape, bool)
        np.put_along_axis(light, order, rest <= LEFT_OUT * self.lengths[:, None], 1)
        self.left_out = np.sqrt((vectors ** 2 * light).sum(1))
        term, query = np.nonzero((vectors * ~light).T)
        self.first = np.searchsorted(term, np.arange(counts.shape[1] + 1))  # where each term's heavy queries stand
        self.query, self.value = query, vectors[query, term]

    def scan(self, ids: np.ndarray, offsets: np.ndarray, term: np.ndarray, impact: np.ndarray, best: Best) -> None:
        """Compare documents, ``offsets`` telling where the terms of each start, with all queries."""
        scaled = impact * self.scale[term]
        squares = np.diff(np.append(0, np.cumsum(scaled ** 2))[offsets])
        falling = np.argsort(-squares)
        for at in range(0, len(ids), BUCKET):
            rows = falling[at:at + BUCKET]
            sizes = np.diff(offsets)[rows]
            inside = np.repeat(offsets[rows] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            active = self.lengths * np.sqrt(squares[rows[0]]) * (1 + SLACK) >= best.least
            if not active.any():
                break  # all further vectors are shorter
            self.bucket(ids[rows], squares[rows], sizes, term[inside], impact[inside], scaled[inside], active, best)

    def bucket(self, ids: np.ndarray, squares: np.ndarray, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, scaled: np.ndarray,
               active: np.ndarray, best: Best) -> None:
        shape = len(self.lengths), len(ids)
        row = np.repeat(np.arange(len(ids)), sizes)
        heavy = np.diff(self.first)[term]  # one entry for each query that has the term among its heavy ones
        source = np.repeat(np.arange(len(term)), heavy)
        entry = np.repeat(self.first[term] - np.append(0, np.cumsum(heavy)[:-1]), heavy) + np.arange(len(source))
        cell = self.query[entry] * shape[1] + row[source]
        added = np.bincount(cell, self.value[entry] * scaled[source], minlength=shape[0] * shape[1]).reshape(shape)
        seen = np.bincount(cell, scaled[source] ** 2, minlength=shape[0] * shape[1]).reshape(shape)
        bound = added + self.left_out[:, None] * np.sqrt(np.maximum(squares * (1 + SLACK) - seen, 0))
        query, doc = np.nonzero((bound * (1 + SLACK) >= best.least[:, None]) & active[:, None])
        begins = np.append(0, np.cumsum(sizes))
        for part in np.array_split(np.arange(len(query)), 1 + int(sizes[doc].sum()) // SORTED_TERMS):
            q, d = query[part], doc[part]
            entries = np.repeat(begins[d] - np.append(0, np.cumsum(sizes[d])[:-1]), sizes[d]) + np.arange(sizes[d].sum())
            products = np.append(0, np.cumsum(self.weighted[np.repeat(q, sizes[d]), term[entries]] * impact[entries]))
            score = np.diff(products[np.append(0, np.cumsum(sizes[d]))])
            best.add(q[score > 0], ids[d[score > 0]], score[score > 0])


def search_block(vectors: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """``query, doc_id, score``: each task's best documents for the queries of a block, by their number."""
    totals = vectors.where("size > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("terms")).first()
    holders = np.zeros(len(block.number), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the block
        holders[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * totals["docs"] + 2) / (2 * holders + 1))).astype(np.int64)
    search = vectors.sparkSession.sparkContext.broadcast((block.counts, weights))
    n_docs, n_terms = totals["docs"], totals["terms"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Search(*search.value)
        best = Best(len(queries.lengths), k)
        for batch in batches:
            ids, found, times = batch.column("doc_id").to_numpy(), batch.column("terms"), batch.column("times")
            offsets = found.offsets.to_numpy().astype(np.int64)
            base = np.array([75 + 25 * size * n_docs // n_terms for size in batch.column("size").to_pylist()], np.int64)
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(offsets[:-1] // SORTED_TERMS)) + 1):
                inside = slice(offsets[rows[0]], offsets[rows[-1] + 1])
                own = offsets[rows[0]:rows[-1] + 2] - inside.start
                tf = times.values.to_numpy()[inside].astype(np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(base[rows], np.diff(own)))
                queries.scan(ids[rows], own, found.values.to_numpy()[inside], impact, best)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    return vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(work, "query long, doc_id long, score long")


def query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``queries`` in blocks of bounded size, one after the other."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        if block and (len(block) == BLOCK_QUERIES or chars + len(row["text"]) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(row)
        chars += len(row["text"])
    if block:
        yield block


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each query.

    ``docs`` has an integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Equal scores
    go by the smaller id.  Null, empty and blank texts have no terms: such queries return nothing, such
    documents are never returned.  Documents without an id count for the terms' weights only; rows that
    repeat an id are documents of their own.  Equal rows of ``queries`` are one query; rows that share an
    id but not a text are ranked separately.  Empty tables give no rows.
    """
    docs, queries = docs.select("doc_id", "text"), queries.where("text IS NOT NULL").select("item_id", "text").distinct()
    found = []
    for rows in query_blocks(queries):
        block = QueryBlock([row["text"].encode() for row in rows])
        vectors = materialize(term_vectors(docs, block.number), "term-vectors")
        names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], StructType([StructField("query", LongType()), queries.schema["item_id"]]))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = search_block(vectors, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(materialize(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search-results"))
    if not found:
        return docs.join(queries, F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, found)


def documents_like_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents most like each benchmark item, to find out where a test set leaked into the collection."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

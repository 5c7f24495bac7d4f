"""Document quality by nearest labelled neighbours in a latent-semantic space.

A text becomes a vector of hashed character trigrams and of words that repeat the one before them,
weighted by how few labelled texts hold them, and is projected onto the leading singular directions of the labelled sample.  The labelled vectors
are broadcast (their number is a parameter, so their size is bounded), every document is compared
with all of them in exact blocked matrix products, and its nearest neighbours vote with their
cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkbasket.llm.chunks import chunks, fingerprints
from sparkbasket.sources.tables import read_table

#: Labelled texts that the model keeps at most; drawn by a hash of their id, so the draw is even and repeatable.
MAX_LABELLED = 8192
#: Hash slots for trigrams, latent dimensions, neighbours that vote, and documents compared at a time.
SLOTS, DIMENSIONS, NEIGHBOURS, BLOCK = 2048, 64, 15, 512
#: The first slot counts repeated words, each as much as so many trigrams.
REPEAT_WEIGHT = 8
CHUNK_BYTES = 1 << 21


class QualityModel(NamedTuple):
    """Weights per slot, the projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, shares: np.ndarray) -> np.ndarray:
        """The neighbours' mean label weighted by similarity, from 0 to 1; the share of label 1 where nothing is similar."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(shares), prior)
        docs = unit_rows((shares * self.weights) @ self.projection)
        scores = []
        for at in range(0, len(docs), BLOCK):
            cosine = docs[at:at + BLOCK] @ self.vectors.T
            k = min(NEIGHBOURS, cosine.shape[1])
            near = np.argpartition(cosine, -k, axis=1)[:, -k:]
            vote = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64)
            total = vote.sum(1)
            scores.append(np.where(total > 0, (vote * self.labels[near]).sum(1) / np.maximum(total, 1e-12), prior))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)


def term_counts(texts: list[bytes]) -> np.ndarray:
    """How often each slot's trigrams occur in each text; slot 0 has its repeated words."""
    data = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.uint32)
    lengths = np.array([len(t) + 2 for t in texts])
    of, ends = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths)
    slot = 1 + ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) >> np.uint32(13)) % (SLOTS - 1)
    inside = np.ones(len(data), bool)
    for back in (1, 2, 3, 4):  # trigrams that touch the gap between two texts
        inside[np.maximum(ends - back, 0)] = False
    inside = inside[:len(slot)]
    counts = np.bincount((of[:len(slot)] * SLOTS + slot)[inside], minlength=len(texts) * SLOTS).reshape(-1, SLOTS)
    blank = np.append(data <= 0x20, True)
    starts, stops = np.flatnonzero(~blank & np.append(True, blank[:-1])), np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if len(starts):
        words = fingerprints(data, starts, np.append(starts[1:], len(data)), stops)
        again = (words[1:] == words[:-1]) & (of[starts[1:]] == of[starts[:-1]])
        counts[:, 0] = REPEAT_WEIGHT * np.bincount(of[starts[1:]][again], minlength=len(texts))
    return counts


def term_shares(texts: list[str]) -> np.ndarray:
    """Square roots of each slot's share in each whole text; an empty text has none."""
    shares = np.zeros((len(texts), SLOTS), np.float32)
    row = 0
    for part in chunks([t.encode() for t in texts], CHUNK_BYTES):
        counts = term_counts(part)
        shares[row:row + len(part)] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        row += len(part)
    return shares


def fit_model(shares: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Slot weights and the leading singular directions of the labelled texts, found by subspace iteration."""
    if not len(shares):
        return QualityModel(np.ones(SLOTS, np.float32), np.zeros((SLOTS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(0))).astype(np.float32) + 1
    terms = shares * weights
    basis = np.random.default_rng(seed).standard_normal((SLOTS, min(DIMENSIONS, SLOTS))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return QualityModel(weights, basis, unit_rows(terms @ basis), labels.astype(np.float64))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled rows of ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    Null labels and labels of unknown documents are left out.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = F.broadcast(chosen).join(docs.select("doc_id", "text"), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = term_shares([t or "" for t in batch.column("text").to_pylist()]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array([s.tobytes() for s in shares], pa.binary())],
                                             ["doc_id", "quality", "shares"])

    schema = StructType([rows.schema["doc_id"], rows.schema["quality"]]).add("shares", "binary")
    found = rows.select("doc_id", "quality", "text").mapInArrow(measure, schema).toArrow().sort_by("doc_id")
    shares = np.frombuffer(b"".join(found.column("shares").to_pylist()), np.float16).reshape(-1, SLOTS).astype(np.float32)
    return fit_model(shares, np.array(found.column("quality").to_pylist(), float))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely each whole text has label 1, from 0 to 1.

    A null or empty text has no trigrams and gets the labelled texts' share of label 1.  Every row
    comes back once with all its columns (a column already named ``score`` is replaced).
    """
    rows = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                scores = fitted.score(term_shares([t or "" for t in part.column(text_col).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id as text is a multiple of ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == 0


#: Documents scored at or above this count as good.
KEEP_SCORE = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))

"""Packing documents into training sequences, in their order, with the cuts chosen by dynamic programming.

The documents of a partition form one stream of tokens.  Sequences are windows of that stream; a
window may end where a document or a sentence ends.  The best cuts minimise padding plus a penalty
for each document that is cut.  The cheapest window start is the front of a monotone queue, so the
work grows with the number of sentences.  Cuts are settled, and their tokens released, as soon as
every way to go on shares them, so memory depends on the sequence length and not on the partition.
Partitions are packed on their own: no shuffle.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sparkbasket.llm.byte_bpe import CHUNK_CHARS, codec_of, read_rank_file
from sparkbasket.llm.chunks import chunks
from sparkbasket.sources.tables import read_table

SEQUENCE = 2048
#: Token id that closes every document.
END_ID = 1
#: What a cut costs, in tokens of padding: at a document's end, at a sentence's end, within a sentence.
NO_CUT, SENTENCE_CUT, HARD_CUT = 1.0, 3.0, 64.0
#: Sequences shorter than this don't count as free of padding, though their length is a power of two.
LEAST_FULL = 64


class Cuts:
    """The cheapest way to cut a growing stream into windows of at most ``length`` tokens.

    Positions count from the last settled cut.
    """

    def __init__(self, length: int = SEQUENCE):
        self.length = length
        self.places, self.costs, self.origins = [0], [0.0], [0]
        self.starts = deque([0])  # possible window starts, cheapest first

    def extend(self, places: np.ndarray, penalties: np.ndarray) -> None:
        """Add possible cuts, ascending, at most ``length`` apart."""
        known, length, starts = np.append(self.places, places), self.length, self.starts
        full = []  # windows whose length is a smaller power of two need no padding
        for size in (1 << k for k in range(LEAST_FULL.bit_length() - 1, (length - 1).bit_length())):
            at = np.searchsorted(known, places - size)
            hits = np.flatnonzero(known[at] == places - size)
            full += zip((hits + len(self.places)).tolist(), at[hits].tolist())
        full.sort(reverse=True)
        for place, penalty in zip(places.tolist(), penalties.tolist()):
            here = len(self.places)
            while self.places[starts[0]] < place - length:
                starts.popleft()
            origin = starts[0]
            cost = self.costs[origin] + self.places[origin] + length - place
            while full and full[-1][0] == here:
                start = full.pop()[1]
                if self.costs[start] < cost:
                    cost, origin = self.costs[start], start
            self.places.append(place)
            self.costs.append(cost + penalty)
            self.origins.append(origin)
            while starts and self.costs[starts[-1]] + self.places[starts[-1]] >= cost + penalty + place:
                starts.pop()
            starts.append(here)

    def settle(self, finish: bool = False) -> list[int]:
        """The cuts that no later token can change (all of them at the end), from 0 on; positions restart at the last."""
        last = len(self.places) - 1
        if not finish:  # windows still to come start within the last ``length`` tokens: where do their pasts meet?
            live = bisect_left(self.places, self.places[-1] - self.length)
            marked, ways = set(range(live, last + 1)), last + 1 - live
            while ways > 1:
                if last in marked:
                    ways -= self.origins[last] in marked
                    marked.add(self.origins[last])
                last -= 1
            while last not in marked:
                last -= 1
        cuts = [last]
        while cuts[-1]:
            cuts.append(self.origins[cuts[-1]])
        bounds = [self.places[i] for i in reversed(cuts)]
        self.places = [p - bounds[-1] for p in self.places[last:]]
        self.costs = [c - self.costs[last] for c in self.costs[last:]]
        self.origins = [max(0, i - last) for i in self.origins[last:]]
        self.starts = deque(i - last for i in self.starts if i >= last)
        return bounds


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``ids`` may be cut and what each cut costs; longer sentences may be cut at every ``length``-th token too."""
    sentence = np.flatnonzero(closes[ids]) + 1
    places = np.union1d(sentence, doc_ends)
    gaps = np.diff(places, prepend=0)
    inner = [np.arange(places[i] - gaps[i] + length, places[i], length) for i in np.flatnonzero(gaps > length)]
    hard = np.concatenate(inner) if inner else np.zeros(0, np.int64)
    places = np.union1d(places, hard)
    return places, np.where(np.isin(places, doc_ends), NO_CUT, np.where(np.isin(places, hard), HARD_CUT, SENTENCE_CUT))


def pack_stream(parts: Iterator[tuple[list, list[np.ndarray]]], closes: np.ndarray, length: int = SEQUENCE) -> Iterator[dict[str, list]]:
    """Columns of pieces for a stream of (document ids, token ids of each), settled part by part."""
    cuts, tokens, sequence = Cuts(length), np.zeros(0, np.uint32), 0
    names, begins, sizes = [], np.zeros(0, np.int64), np.zeros(0, np.int64)  # of the documents that the open tokens belong to

    def settled(bounds: list[int]) -> dict[str, list]:
        nonlocal tokens, sequence, names, begins, sizes
        bounds = np.array(bounds)
        edges = np.union1d(bounds, begins[(begins > 0) & (begins < bounds[-1])])
        starts, stops = edges[:-1], edges[1:]
        doc, window = np.searchsorted(begins, starts, "right") - 1, np.searchsorted(bounds, starts, "right") - 1
        out = {"doc_id": [names[d] for d in doc], "start": starts - begins[doc], "length": stops - starts,
               "tokens": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts, stops)], "doc_tokens": sizes[doc],
               "sequence_id": sequence + window, "offset": starts - bounds[window]}
        sequence += len(bounds) - 1
        open_from = int(np.searchsorted(begins + sizes, bounds[-1], "right"))
        names, begins, sizes = names[open_from:], begins[open_from:] - bounds[-1], sizes[open_from:]
        tokens = tokens[bounds[-1]:]
        return out

    for ids, texts in parts:
        counts = np.array([len(t) for t in texts])
        ends, at = np.cumsum(counts), len(tokens)
        new = np.concatenate(texts)
        places, penalties = possible_cuts(new, ends, closes, length)
        names, begins, sizes = names + ids, np.append(begins, at + ends - counts), np.append(sizes, counts)
        tokens = np.append(tokens, new)
        cuts.extend(at + places, penalties)
        yield settled(cuts.settle())
    if len(tokens):
        yield settled(cuts.settle(finish=True))


def pack_documents(docs: DataFrame, rank_file: bytes, length: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in training sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, start`` (tokens of its document before it), ``length, tokens``
    (32-bit little-endian ids), ``doc_tokens, sequence_id, offset`` (where it stands in its sequence).
    ``rank_file`` is the content of a byte-level tokenizer's rank file.  Every document ends with ``END_ID``, so null and
    empty texts have that one token.  Rows that repeat an id are packed as documents of their own.
    Documents keep their order within a partition; an empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file)
        closes = np.zeros(len(codec.lengths), bool)
        closes[[rank for token, rank in codec.ranks.items() if token.rstrip(b" \"'").endswith((b".", b"!", b"?", b"\n"))]] = True

        def encoded() -> Iterator[tuple[list, list[np.ndarray]]]:
            for batch in batches:
                ids, at = batch.column(0).to_pylist(), 0
                for part in chunks(batch.column(1).to_pylist(), CHUNK_CHARS):
                    found, counts = codec.encode(part)
                    ends = np.cumsum(counts)
                    found = np.insert(found.astype(np.uint32), ends, END_ID)
                    yield ids[at:at + len(part)], np.split(found, ends[:-1] + np.arange(1, len(part)))
                    at += len(part)

        first = TaskContext.get().partitionId() << 33
        for columns in pack_stream(encoded(), closes, length):
            columns["sequence_id"] = columns["sequence_id"] + first
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], kind) for f, kind in zip(schema, kinds)], schema.names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    numbers = {n: StructField(n, LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")}
    schema = StructType([rows.schema["doc_id"], numbers["start"], numbers["length"], StructField("tokens", BinaryType()),
                         numbers["doc_tokens"], numbers["sequence_id"], numbers["offset"]])
    kinds = [to_arrow_type(f.dataType) for f in schema]
    return rows.mapInArrow(pack, schema)


def read_tokenizer(path: str | None = None) -> bytes:
    """A rank file's content; the default is the English vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return read_rank_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pack_table(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with each piece's tokens given by their CRC-32."""
    return pack_documents(docs, read_tokenizer()).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_table(read_table(spark, data_dir, "documents"))

"""Byte-level BPE: whole texts to token ids and back, with pre-token boundaries found by array scans.

Splitting text into pre-tokens is a small automaton over character classes.  Each character stands
for a transition function on the automaton's states; composing functions is associative, so the
state before every character comes from a blocked prefix scan over arrays instead of a regular
expression.  The slices between boundaries are merged pair by pair once each and then looked up.
Token ends are kept as byte offsets, and decoding writes each token's bytes to its own place.

Encoding and decoding need no shuffle: each task works through its rows in chunks of bounded size.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from sparkbasket.llm.chunks import chunks, fingerprints
from sparkbasket.sources.tables import read_table

#: Characters per chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 1 << 18
#: Distinct pre-tokens whose ids a worker remembers before it starts afresh, at about 40 bytes each.
CACHE_ENTRIES = 1 << 20

# Character classes.  A contraction is an apostrophe with s, t, m, d, re, ve or ll behind it.
LETTER, NUMBER, OTHER, SPACE, INNER_SPACE, LAST_SPACE, LAST_BLANK, SHORT_FORM, LONG_FORM, TEXT_END = range(10)
# States: what the current pre-token is made of so far.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of this class, and whether a pre-token starts at it."""
    if kind == TEXT_END:
        return FRESH, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if kind == INNER_SPACE:
        return IN_SPACES, state != IN_SPACES
    if kind == LAST_SPACE:
        return FRESH, True
    if kind == LAST_BLANK:
        return AFTER_BLANK, True
    if kind in (SHORT_FORM, LONG_FORM) and state not in (IN_OTHERS, AFTER_BLANK):
        return (ONE_LEFT if kind == SHORT_FORM else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)
    return run, state not in (run, AFTER_BLANK)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the classes' transition functions, numbered.

    Returns each class's function, the flattened product table of functions, the state that each
    function leads to from a fresh start, and whether a pre-token starts, by state and class.
    """
    kinds = [tuple(_step(s, k)[0] for s in range(8)) for k in range(10)]
    functions, number = [tuple(range(8))], {tuple(range(8)): 0}
    for f in functions:  # grows while it is walked, until closed under composition
        for g in kinds:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(functions)
                functions.append(h)
    product = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.intp).ravel()
    starts = np.array([[_step(s, k)[1] for k in range(10)] for s in range(8)])
    return np.array([number[k] for k in kinds], np.intp), product, np.array([f[FRESH] for f in functions], np.uint8), starts


def _running_products(functions: np.ndarray, product: np.ndarray, width: int = 64) -> np.ndarray:
    """The composition of each function with all before it: within blocks side by side, then across blocks."""
    n, size = len(functions), math.isqrt(len(product))
    rows = -(-n // width)
    blocks = np.zeros(rows * width, np.intp)
    blocks[:n] = functions
    blocks = np.ascontiguousarray(blocks.reshape(rows, width).T)
    for i in range(1, width):
        blocks[i] = product.take(blocks[i - 1] * size + blocks[i])
    if rows > 1:
        before = _running_products(blocks[-1], product, width)[:-1]
        blocks[:, 1:] = product.take(before * size + blocks[:, 1:])
    return blocks.T.reshape(-1)[:n]


@lru_cache(1)
def _codepoint_classes() -> np.ndarray:
    """The class of every code point, by the same Unicode tables that the tokenizer library uses."""
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = bytes(matcher.encode_ordinary(everything)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return classes


def pre_token_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined by one mark each, its code points, where pre-tokens and marks start, and where the marks are."""
    joined = "\0".join([*texts, ""])
    marks = np.cumsum([len(t) + 1 for t in texts]) - 1
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    kinds = _codepoint_classes()[chars]
    kinds[marks] = TEXT_END
    after = np.append(kinds[1:], TEXT_END)
    spaces = kinds == SPACE
    kinds[spaces] = np.where((after == SPACE) | (after == TEXT_END), INNER_SPACE, np.where(chars == 0x20, LAST_BLANK, LAST_SPACE))[spaces]
    quotes = np.flatnonzero(chars[:-1] == ord("'"))
    for q in quotes.tolist():
        if joined[q + 1] in "stmd":
            kinds[q] = SHORT_FORM
        elif joined[q + 1:q + 3] in ("re", "ve", "ll"):
            kinds[q] = LONG_FORM
    function_of, product, state_of, starts = _automaton()
    states = state_of[_running_products(function_of[kinds], product)]
    return joined, chars, np.flatnonzero(starts.ravel().take(np.append(np.uint8(FRESH), states[:-1]) * 10 + kinds)), marks


class ByteBpe:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, rank_file: bytes):
        rows = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        #: Merges the pairs of one pre-token: whatever it is given counts as a single piece.
        self.merger = tiktoken.Encoding("pair merging", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        #: Fingerprints of the pre-tokens merged so far, ascending; where the ids of each start in ``merged``, and how many there are.
        self.known, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.merged = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many ids each text has."""
        joined, chars, starts, marks = pre_token_starts(texts)
        ends = np.append(starts[1:], len(joined))
        # Equal pre-tokens share a fingerprint, so each distinct one is sliced and merged once.
        prints, first, which = np.unique(fingerprints(chars, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHE_ENTRIES:
            self.forget()
        place = np.searchsorted(self.known, prints)
        new = np.append(self.known, np.uint64(0))[place] != prints
        new |= place == len(self.known)
        if new.any():
            found = [self.merger.encode_ordinary(joined[a:b]) for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.known = np.insert(self.known, place[new], prints[new])
            self.begins = np.insert(self.begins, place[new], len(self.merged) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, place[new], sizes)
            self.merged = np.append(self.merged, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())))
            place = np.searchsorted(self.known, prints)
        counts = self.sizes[place][which]
        at = np.searchsorted(starts, marks)
        counts[at] = 0  # the marks between texts are no tokens
        so_far = np.cumsum(counts)
        source = np.repeat(self.begins[place][which] - (so_far - counts), counts)
        return self.merged[source + np.arange(len(source))], np.diff(so_far[at], prepend=0)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of ``ids``, each token written up to its own end offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.bytes[source + np.arange(len(source))].tobytes()


@lru_cache(2)
def codec_of(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _lists(values: list[np.ndarray], counts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, ends``: each text's token ids and the byte offset at which each token ends.

    Null and empty texts have no tokens; white space alone is encoded like any other text.  One row
    comes out per row in; other columns are not read.  Special tokens' strings are ordinary text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, ends, counts = [], [], []
            for chunk in chunks(batch.column(1).to_pylist(), CHUNK_CHARS):
                found, n = codec.encode(chunk)
                total = np.cumsum(codec.lengths[found])
                before = np.append(0, total)[np.cumsum(n) - n]
                ids.append(found)
                ends.append(total - np.repeat(before, n))
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids, counts), _lists(ends, counts)], ["doc_id", "ids", "ends"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    numbers = ArrayType(IntegerType(), False)
    return rows.mapInArrow(encode, StructType([rows.schema["doc_id"], StructField("ids", numbers), StructField("ends", numbers)]))


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with the columns ``ids`` and ``ends`` replaced by ``decoded``, the text's bytes."""
    kept = [c for c in encoded.columns if c not in ("ids", "ends")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file)
        for batch in batches:
            pairs = zip(batch.column("ids"), batch.column("ends"))
            texts = [codec.decode(i.values.to_numpy(), e.values.to_numpy()) for i, e in pairs]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary())], [*kept, "decoded"])

    schema = StructType([*(encoded.schema[c] for c in kept), StructField("decoded", BinaryType())])
    return encoded.mapInArrow(decode, schema)


def round_trips(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of each text's ids and of the bytes they decode to.

    The texts are encoded and decoded in one go, so that token lists never leave the task.  Null and empty
    texts have no tokens.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_file)
        for batch in batches:
            sizes, digests, decoded = [], [], []
            for chunk in chunks(batch.column(1).to_pylist(), CHUNK_CHARS):
                ids, counts = codec.encode(chunk)
                for found in np.split(ids, np.cumsum(counts)[:-1]):
                    sizes.append(len(found))
                    digests.append(sha256(",".join(map(str, found.tolist())).encode()).hexdigest())
                    decoded.append(sha256(codec.decode(found, np.cumsum(codec.lengths[found]))).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())], schema.names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([rows.schema["doc_id"], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return rows.mapInArrow(work, schema)


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file's content; the default is the multilingual vocabulary in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to, to verify an export."""
    return round_trips(read_table(spark, data_dir, "documents"), read_rank_file())

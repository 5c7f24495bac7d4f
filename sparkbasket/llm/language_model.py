"""Scoring texts with a hierarchical Pitman-Yor language model trained on the collection itself.

Every word is a restaurant whose customers are the words that follow it, and all restaurants share one
parent over the whole vocabulary.  Seatings are drawn by Gibbs sweeps: each pair of words takes its
tables given the parent's probabilities, and each table sends one customer to the parent.  Within a
sweep all pairs are drawn at once, so a very frequent word's restaurant is spread over many tasks.
A pair seen once always has one table, so only repeated pairs are drawn.

The probability of a word after another is then the parent's, times what the restaurant leaves to its
parent, times a gain if the pair was seen.  A text's score is a sum over its words and
pairs.  Both tables grow with the collection; their most frequent entries are broadcast, at a fixed
number, and all other words and pairs meet their entries in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.llm.chunks import chunks, lower_words
from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize, temporary_tables

#: Words and pairs that are broadcast, at most; the rest is joined.
BROADCAST_WORDS, BROADCAST_PAIRS = 1 << 18, 1 << 20
SWEEPS, SEATINGS, STRENGTH = 2, 3, 1.0
#: The number that stands for a text's end.
END = np.uint64(0)
CHUNK_BYTES = 1 << 21
SMOOTHING = 0.1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, each text followed by ``END``; and where each text ends."""
    words, ends = lower_words(texts)
    return np.insert(words, ends, END).view(np.int64), ends + np.arange(1, len(texts) + 1)


def map_tokens(docs: DataFrame, schema: str, work: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], dict]) -> DataFrame:
    """Rows made of each chunk's tokens, text ends and rows of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks([t or "" for t in batch.column("text").to_pylist()], CHUNK_BYTES):
                yield pa.RecordBatch.from_pydict(work(*tokens(part), batch.slice(at, len(part))))
                at += len(part)

    return docs.mapInArrow(run, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all documents, ends included."""
    def count(words: np.ndarray, ends: np.ndarray, rows: pa.RecordBatch) -> dict:
        return dict(zip(("word", "n"), np.unique(words, return_counts=True)))

    return map_tokens(docs, "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n"))


def seat(rng: np.random.Generator, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Tables taken by each dish's customers as they sit down; ``opening`` is the weight of a new table.

    Customers sit down one by one at first and then in groups of a quarter of those seated.
    """
    tables, seated = np.minimum(customers, 1), 1
    at = np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(customers[at] - seated, max(seated // 4, 1))
        tables[at] += rng.binomial(group, opening[at] / (seated - discount * tables[at] + opening[at]))
        seated += max(seated // 4, 1)
        at = at[customers[at] > seated]
    return tables


def restaurant(rng: np.random.Generator, customers: np.ndarray, parent: np.ndarray, discount: float,
               dishes: np.ndarray | float = 1) -> tuple[np.ndarray, np.ndarray]:
    """Mean tables and mean predictive probability of each dish over several seatings.

    ``dishes`` tells how many dishes of the restaurant each entry stands for.
    """
    total = (customers * dishes).sum()
    tables, taken, chance = np.minimum(customers, 1), np.zeros(len(customers)), np.zeros(len(customers))
    for sweep in range(2 * SEATINGS):
        others = np.maximum((tables * dishes).sum() - tables, 0)
        tables = seat(rng, customers, (STRENGTH + discount * others) * parent, discount)
        if sweep >= SEATINGS:  # the first half only settles in
            taken += tables / SEATINGS
            new = (STRENGTH + discount * (tables * dishes).sum()) * parent
            chance += (customers - discount * tables + new) / (STRENGTH + total) / SEATINGS
    return taken, chance


def discount_of(ones: float, twos: float) -> float:
    """The discount that fits how many dishes were ordered once and twice."""
    return float(np.clip(ones / (ones + 2 * twos), 0.05, 0.95)) if ones else 0.5


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Each word with the one before it, as 32 bits of either; a text begins after an end.

    Words whose 32 bits agree share a restaurant.
    """
    code = words.view(np.uint64) >> np.uint64(32)
    return ((np.append(END, code[:-1]) << np.uint64(32)) | code).view(np.int64)


def pair_counts(docs: DataFrame) -> DataFrame:
    """``pair, n`` of all pairs of neighbouring words."""
    def count(words: np.ndarray, ends: np.ndarray, rows: pa.RecordBatch) -> dict:
        return dict(zip(("pair", "n"), np.unique(pairs_of(words), return_counts=True)))

    return map_tokens(docs, "pair long, n long", count).groupBy("pair").agg(F.sum("n").alias("n"))


def vocabulary_model(counts: DataFrame, distinct: int) -> Callable[[np.ndarray], np.ndarray]:
    """The probability of a word by its count, from one restaurant over all words and one unknown word."""
    step = F.when(F.col("n") <= 256, F.col("n").cast("double")).otherwise(F.round(F.log("n") * 32) / 32 + 256)
    rows = counts.groupBy(step.alias("step")).agg(F.avg("n").alias("n"), F.count(F.lit(1)).alias("words")).orderBy("n").collect()
    n = np.array([0, *(round(r["n"]) for r in rows)], np.int64)
    words = np.array([1, *(r["words"] for r in rows)], float)
    by_count = dict(zip(n.tolist(), words.tolist()))
    copies = 16  # seatings of each count, to average over its words
    many = np.repeat(n, copies)
    chance = restaurant(np.random.default_rng(5), many, np.full(len(many), 1 / (distinct + 1)),
                        discount_of(by_count.get(1, 0), by_count.get(2, 0)), np.repeat(words / copies, copies))[1]
    chance = chance.reshape(-1, copies).mean(1)
    return lambda c: np.exp(np.interp(np.log1p(c), np.log1p(n), np.log(chance)))


def word_code(column: str) -> Column:
    return F.shiftrightunsigned(column, 32)


def restaurants(pairs: DataFrame, singles: DataFrame, counts: DataFrame, discount: float) -> tuple[DataFrame, float]:
    """``code, n, open, parent`` of every word, and the parent's probability of an unknown word.

    ``open`` is the weight that the word's restaurant leaves to the parent, and ``parent`` the parent's
    probability of the word, given the ``tables`` of each repeated pair and how many ``singles``, pairs seen
    once, begin with each word.
    """
    kept, joined = F.col("n") - discount * F.col("tables"), F.col("n") - F.col("tables")
    seated = pairs.select(word_code("pair").alias("code"), F.lit(0).alias("n"), kept.alias("kept"), F.lit(0.0).alias("joined")).union(
        pairs.select(F.col("pair").bitwiseAND(0xFFFFFFFF), F.lit(0), F.lit(0.0), joined)).union(
        singles.select("code", F.lit(0), (1 - discount) * F.col("singles"), F.lit(0.0))).union(
        counts.select(word_code("word"), "n", F.lit(0.0), F.lit(0.0)))
    words = seated.groupBy("code").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("joined").alias("joined"))
    sent = F.greatest(F.round(F.col("n") - F.col("joined")).cast("long"), F.lit(1))
    words = materialize(words.select("code", "n", (STRENGTH + F.col("n") - F.col("kept")).alias("open"), sent.alias("sent")), "customers")
    of_word = vocabulary_model(words.select(F.col("sent").alias("n")), words.count())

    def add_parent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(of_word(batch.column("sent").to_numpy()))], ["code", "n", "open", "parent"])

    return materialize(words.mapInArrow(add_parent, "code long, n long, open double, parent double"), "restaurants"), float(of_word(np.zeros(1))[0])


def with_opening(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pair, n, tables, opening``: the weight of a new table for the pair's second word in the first one's restaurant."""
    def side(table: DataFrame, code: str, value: str) -> DataFrame:
        return table.select(F.col("code").alias(code), F.col(value).alias(value))

    frequent = materialize(words.orderBy(F.desc("n"), "code").limit(BROADCAST_WORDS), "frequent-words")
    pairs = pairs.select("pair", "n", "tables", word_code("pair").alias("u"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("w"))
    near = pairs.join(F.broadcast(side(frequent, "u", "open")), "u", "left").join(F.broadcast(side(frequent, "w", "parent")), "w", "left")
    far = near.where("open IS NULL OR parent IS NULL").drop("open", "parent").join(side(words, "u", "open"), "u").join(side(words, "w", "parent"), "w")
    return near.where("open IS NOT NULL AND parent IS NOT NULL").unionByName(far).select("pair", "n", "tables", (F.col("open") * F.col("parent")).alias("opening"))


def seated_pairs(pairs: DataFrame, discount: float, sweep: int) -> DataFrame:
    """The pairs with new ``tables``, the mean of several seatings."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pair, n, opening = (batch.column(c).to_numpy() for c in ("pair", "n", "opening"))
                rng = np.random.default_rng([sweep, int(pair.view(np.uint64)[0])])
                tables = np.mean([seat(rng, n, opening, discount) for _ in range(SEATINGS)], axis=0)
                yield pa.RecordBatch.from_pydict({"pair": pair, "n": n, "tables": tables})

    return pairs.mapInArrow(draw, "pair long, n long, tables double")


def train(docs: DataFrame, counts: DataFrame, total: int) -> tuple[DataFrame, DataFrame, float]:
    """The model: ``word, n, gain`` of every word, ``pair, n, gain`` of every pair, and an unknown word's gain.

    The log10 probability of a text is the sum of the gains of its words, its end and its pairs.  A
    word's gain holds its own probability under the parent and what it leaves to the next word's.
    """
    with temporary_tables() as made:
        pairs = materialize(pair_counts(docs), "word-pairs").withColumn("tables", F.lit(1.0))
        discount = discount_of(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
        once, repeated = pairs.where("n = 1"), pairs.where("n > 1")
        singles = materialize(once.groupBy(word_code("pair").alias("code")).agg(F.count(F.lit(1)).alias("singles")), "single-pairs")
        for sweep in range(SWEEPS):
            with temporary_tables() as of_sweep:
                words, _ = restaurants(repeated, singles, counts, discount)
                repeated = materialize(seated_pairs(with_opening(repeated, words), discount, sweep), "seated-pairs")
                of_sweep.remove(repeated)
            made.append(repeated)
        words, unknown = restaurants(repeated, singles, counts, discount)
        gains = with_opening(once.unionByName(repeated), words).select(
            "pair", "n", F.log10(1 + (F.col("n") - discount * F.col("tables")) / F.col("opening")).alias("gain"))
        gain = F.log10(F.col("open") / (STRENGTH + F.col("n"))) + F.log10("parent")
        of_words = counts.withColumn("code", word_code("word")).join(words.select("code", gain.alias("gain")), "code").select("word", "n", "gain")
        model = materialize(of_words, "word-gains"), materialize(gains, "pair-gains")
        for table in model:
            made.remove(table)
    return *model, float(np.log10(unknown))


def most_frequent(table: DataFrame, key: str, count: int) -> tuple[np.ndarray, ...]:
    """The columns of the ``count`` most frequent rows, sorted by ``key``."""
    top = table.orderBy(F.desc("n"), key).limit(count).toArrow().sort_by(key)
    return tuple(top.column(c).to_numpy() for c in (key, "n", "gain"))


def place_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each key's place among the sorted ``known`` ones, or their number if it isn't one."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, len(known))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model learns from the rows where ``training`` holds.  Both scores are log10 probabilities of
    the whole text with its end: ``base_score`` under smoothed word frequencies, ``score`` under the
    model.  Null, empty and blank texts are just their end.  Without training rows every word is
    unknown and the base score is 0.  Rows that repeat an id are each scored and come back as often.
    """
    docs = docs.select("doc_id", "text", training.alias("training"))
    learned = docs.where("training").select("text")
    counts = materialize(word_counts(learned), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words, pairs, new_gain = train(learned, counts, total)
    shared = docs.sparkSession.sparkContext.broadcast((most_frequent(words, "word", BROADCAST_WORDS), most_frequent(pairs, "pair", BROADCAST_PAIRS)))
    new_base = float(np.log10(SMOOTHING) - np.log10(total + SMOOTHING * (distinct + 1)))

    def score(words: np.ndarray, ends: np.ndarray, rows: pa.RecordBatch) -> dict:
        """A row of sums for each text, as if all open words were new, and one for each open word and pair."""
        (known, n, gain), (known_pairs, _, pair_gain) = shared.value
        pairs, starts = pairs_of(words), np.append(0, ends[:-1])
        at, pair_at = place_in(words, known), place_in(pairs, known_pairs)
        found = at < len(known)
        base = np.log10(1 + np.append(n, 0) / SMOOTHING)[at] + new_base
        sums = [np.add.reduceat(v, starts) for v in (found.astype(np.int64), base, np.append(gain, new_gain)[at] + np.append(pair_gain, 0)[pair_at])]
        open_words, open_pairs = np.flatnonzero(~found), np.flatnonzero(pair_at == len(known_pairs))
        row = rows.column("row").to_numpy()
        text_of = np.repeat(row, ends - starts)
        more = np.zeros(len(open_words) + len(open_pairs), np.int64)
        ids = pa.concat_arrays([rows.column("doc_id").cast(pa.int64()), pa.nulls(len(more), pa.int64())])
        return {"row": np.concatenate([row, text_of[open_words], text_of[open_pairs]]), "key": np.concatenate([row, words[open_words], pairs[open_pairs]]),
                "times": np.append(np.zeros(len(row), np.int32), np.ones(len(more), np.int32)), "doc_id": ids, "n_tokens": np.append(ends - starts, more),
                **{name: np.append(v, more.astype(v.dtype)) for name, v in zip(("n_known", "base_score", "score"), sums)}}

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    parts = map_tokens(numbered, "row long, key long, times int, doc_id long, n_tokens long, n_known long, base_score double, score double", score)
    entries = words.select(F.col("word").alias("key"), F.lit(1).alias("known"), F.log10(1 + F.col("n") / SMOOTHING).alias("base"), (F.col("gain") - new_gain).alias("gain")).union(
        pairs.select("pair", F.lit(0), F.lit(0.0), "gain"))
    plus = lambda a, b: F.sum(F.col(a) + F.col("times") * F.coalesce(F.col(b), F.lit(0))).alias(a)
    scored = parts.join(entries, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), plus("n_known", "known"), plus("base_score", "base"), plus("score", "gain"))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is to a model of the others, to find noise and text unlike the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

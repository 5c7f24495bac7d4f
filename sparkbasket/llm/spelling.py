"""Spelling variants: words that differ from a more frequent one by a single letter, grouped under it.

A word is a binary vector with a dimension for every segment of the word, letter and occurrence: the
letter multisets of its quarters.  One replaced letter changes two dimensions, one letter more or less
changes one, and all of them belong to one segment.  So the vector is partitioned by segment, and the
ways to leave one part out are enumerated: two near words agree exactly in at least one of these
signatures.  Words meet by an equi-join on signatures and are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sparkbasket.sources.workspace import materialize

#: A letter: unaccented or accented Latin.
LETTER = "[A-Za-zÀ-ÿ]"
#: Words with fewer letters have no variants.
MIN_LENGTH = 5
SEGMENTS = 4


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word, n``: the distinct words of each whole text, A-Z in lower case, and how often each stands there.

    Shorter words are left out; null and empty texts have none.
    """
    pattern = re.compile(f"{LETTER}{{{min_length},}}")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(pattern.findall((t.as_py() or b"").lower().decode(errors="replace"))) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            words, times = (pa.array(chain.from_iterable(part), kind) for part, kind in (((f.keys() for f in found), pa.string()), ((f.values() for f in found), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), words, times], ["doc_id", "word", "n"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(work, StructType([rows.schema["doc_id"], StructField("word", StringType()), StructField("n", LongType())]))


def letters(word: Column, start: Column, stop: Column) -> Column:
    """The multiset of the letters from ``start`` (from 0) to before ``stop``, as their sorted string."""
    return F.array_join(F.array_sort(F.split(word.substr((start + 1).cast("int"), (stop - start).cast("int")), "")), "")


def signatures(words: DataFrame) -> DataFrame:
    """``words`` (``word, n``) with one row per signature: ``signature, longer``.

    A word has the signatures of its own length, and those it shares with words that lack one of its
    letters (``longer``): left of the missing letter segments start where they do in the shorter word,
    right of it one place later.
    """
    word, length = F.col("word"), F.length("word")

    def edge(size: Column, i: int) -> Column:
        return F.floor(size * i / SEGMENTS)

    parts = {}
    for i in range(SEGMENTS):
        parts[f"own{i}"] = letters(word, edge(length, i), edge(length, i + 1))
        parts[f"left{i}"] = letters(word, edge(length - 1, i), edge(length - 1, i + 1))
        parts[f"right{i}"] = letters(word, edge(length - 1, i) + 1, edge(length - 1, i + 1) + 1)
    rows = words.select("word", "n", length.alias("size"), *[part.alias(name) for name, part in parts.items()])

    def signature(longer: bool, left_out: int) -> Column:
        kept = [("left" if i < left_out else "right") if longer else "own" for i in range(SEGMENTS)]
        names = [f"{side}{i}" for i, side in enumerate(kept) if i != left_out]
        return F.struct(F.xxhash64(F.lit(left_out), F.col("size") - int(longer), *names).alias("signature"), F.lit(longer).alias("longer"))

    made = [signature(longer, i) for longer in (False, True) for i in range(SEGMENTS)]
    return rows.select("word", "n", F.inline(F.array(*made)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of the distinct words that one inserted, deleted or replaced letter parts, both ways."""
    posts = materialize(signatures(words), "word-signatures")
    shorter = posts.where("NOT longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    others = posts.select("signature", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = shorter.join(others, "signature").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    sides = [F.struct(F.col(w).alias("word"), F.col(o).alias("near"), F.col(f"{o}_n").alias("near_n")) for w, o in ("ab", "ba")]
    return met.select(F.inline(F.array(*sides))).repartition("word").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` from word to word ends.  Each pass doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        steps = materialize(steps, "word-roots")
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = not steps.join(ahead, "root", "left_semi").isEmpty()
        if moved:
            steps = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return steps


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` of the table.

    A word may have many rows; ``n`` of each says how many occurrences it stands for.  Words with fewer than ``min_length`` letters or ``min_count`` occurrences take no part, nor do
    nulls.  ``n_near`` counts the words that are one inserted, deleted or replaced letter away.  The most
    frequent of these (ties: the first in code-point order) is the word's ``form`` if it is at least
    ``ratio`` times as frequent as the word, which is never 1 or less; else ``form`` is null.  ``root``
    follows forms to the last, and is the word itself if there is none.  An empty table gives no rows.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counts = materialize(counts, "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    found = counts.join(best, "word", "left").withColumn("taken", -F.col("best.minus") >= ratio * F.col("n"))
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("taken"), F.col("best.near")).alias("form"),
                                     F.when(F.col("taken"), -F.col("best.minus")).alias("form_n")), "word-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

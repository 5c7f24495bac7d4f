"""Near-duplicate documents: an exact Jaccard join on word shingles, filtered under several global orders.

If two sets are similar enough, they share a shingle among the first few of each, whatever global
order the shingles stand in.  Candidates must pass that test under every order before their full
sets are compared.  All orders put shingles that are known to be frequent last, so a passage that
many documents quote doesn't make them candidates.

Equal sets are folded into one first.  The rest is linked in two steps, so that a large group of
near copies never becomes all of its pairs: first each document is compared, in a few rounds, with the
closest of those drawn for the shingles it shares, then only documents that are still in different groups are
compared pair by pair.  No link between two groups is missed.

How far two sets differ at least is told by their parities: a bit per slot, set if an odd number of
shingles fall into it.  Each bit that differs stands for a shingle that only one of the sets has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sparkbasket.llm.chunks import chunks, lower_words, mixed
from sparkbasket.llm.components import connected_components
from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import discard, materialize

CHUNK_BYTES = 1 << 21
#: Shingles that are put last in every order: the most frequent ones, at most so many (4 bytes each).
FREQUENT = 1 << 18
#: A shingle in more documents than this may count as frequent.
RARE = 8
ORDERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
#: Slots of a set's parities, 64 to a number.
SLOTS = 1024
#: Rounds of the first step; documents drawn for each one in a round, and how many of them are compared in full.
ROUNDS, DRAWN, CLOSEST = 2, 16, 2


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit numbers.

    Words are split at ASCII white space, A-Z in lower case.  A text with fewer words is one shingle,
    and a text without words has none.
    """
    word, ends = lower_words(texts)
    rows = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        rows = mixed(rows * np.uint64(31) + word[i:i + len(rows)])
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        if b - a >= words:
            yield np.unique(rows[a:b - words + 1])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for w in word[a:b]:
                whole = mixed(whole * np.uint64(37) + w)
            yield whole


def short(shingles: np.ndarray) -> np.ndarray:
    """32-bit forms for counting and filtering; that some coincide only adds candidates."""
    return (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)


def prefix(shingles: np.ndarray, percent: int, counted: int, frequent: np.ndarray, order: np.uint64) -> np.ndarray:
    """The first shingles of a set under one global order, enough to meet every similar set's."""
    n = len(shingles)
    size = n - -(-percent * n // 100) + 1
    forms = short(shingles)
    late = np.where(forms.view(np.uint32) % 100 < counted, 0, 1)
    if len(frequent):
        late[frequent[np.minimum(np.searchsorted(frequent, forms), len(frequent) - 1)] == forms] = 2
    rank = (late.astype(np.uint64) << np.uint64(62)) | (mixed(forms.view(np.uint32) * order) >> np.uint64(2))
    return np.unique(forms[np.argpartition(rank, size - 1)[:size]]) if size < n else np.unique(forms)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each slot holds an odd number of the set's shingles, as 64-bit numbers."""
    return np.packbits(np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS).astype(np.uint8) & 1).view(np.int64)


def int_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else [], kind))


#: Ids that are needed again are marked in a broadcast array of so many bits (4 MB).
ID_BITS = 1 << 25


def id_bit(doc_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(ID_BITS)) + 1


def marked_ids(ids: DataFrame) -> np.ndarray:
    """The bit array in which every ``doc_id`` of ``ids`` has its bit set, 32,768 bits per row of Spark's bitmaps."""
    bits = ids.select(id_bit("doc_id").alias("bit"))
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    marks = np.zeros((ID_BITS // 32768, 4096), np.uint8)
    for row in rows.collect():
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


def map_sets(docs: DataFrame, words: int, fields: dict[str, type], columns_of, needed: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and the ``fields`` (element types of arrays, or None for a number) that ``columns_of`` makes of shingle sets.

    With ``needed``, only for its ids and a few that share their bits: no text is shuffled to find them.
    """
    marks = docs.sparkSession.sparkContext.broadcast(marked_ids(needed)) if needed is not None else None
    schema = StructType([docs.schema["doc_id"], *(StructField(n, ArrayType(t()) if t else LongType()) for n, t in fields.items())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if marks is not None:
                bits = batch.column("bit").to_numpy() - 1
                batch = batch.filter(pa.array((marks.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)))
            at = 0
            for part in chunks([t or "" for t in batch.column("text").to_pylist()], CHUNK_BYTES):
                made = columns_of(list(shingle_sets(part, words)))
                kinds = [(pa.int32() if t is IntegerType else pa.int64()) for t in fields.values()]
                arrays = [int_lists(m, k) if t else pa.array(m, k) for m, k, t in zip(made, kinds, fields.values())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), *arrays], ["doc_id", *fields])
                at += len(part)

    return docs.select("doc_id", "text", id_bit("doc_id").alias("bit")).mapInArrow(work, schema)


def frequent_shingles(docs: DataFrame, words: int, counted: int) -> np.ndarray:
    """The most frequent of the counted shingles over all documents, sorted; at most ``FREQUENT``."""
    found = map_sets(docs, words, {"shingle": IntegerType}, lambda sets: [[f[f.view(np.uint32) % 100 < counted] for f in map(short, sets)]])
    top = (found.select(F.explode("shingle").alias("shingle")).groupBy("shingle").count().where(F.col("count") > RARE)
           .orderBy(F.desc("count"), "shingle").limit(FREQUENT))
    top = materialize(top.select("shingle"), "frequent-shingles")  # all counts leave the disk here
    return np.sort(top.toArrow().column(0).to_numpy().astype(np.int32))


def least_difference(parity_a: str, parity_b: str, numbers: int = SLOTS // 64) -> Column:
    """How many shingles at least are in only one of two sets."""
    return reduce(add, [F.bit_count(F.get(parity_a, F.lit(i)).bitwiseXOR(F.get(parity_b, F.lit(i)))) for i in range(numbers)])


def folded(parity: str) -> Column:
    """The parities of half as many slots."""
    half = SLOTS // 128
    return F.array(*[F.get(parity, F.lit(i)).bitwiseXOR(F.get(parity, F.lit(i + half))) for i in range(half)])


def may_link(size_a: Column, size_b: Column, difference: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar enough if no more than ``difference`` shingles are in only one."""
    return F.greatest(difference, F.abs(size_a - size_b)) * (100 + percent) <= (size_a + size_b) * (100 - percent)


def likely_pairs(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, difference`` of the candidates that sizes, parities and the filter under the second order let pass.

    The second order's shingles are only fetched for pairs that pass the rest.
    """
    sides = [sets.select(F.col("doc_id").alias(s), F.col("n").alias(f"{s}_n"), F.col("parity").alias(f"{s}_parity")) for s in "ab"]
    both = candidates.join(sides[0], "a").join(sides[1], "b").withColumn("difference", least_difference("a_parity", "b_parity"))
    near = both.where(may_link(F.col("a_n"), F.col("b_n"), F.col("difference"), percent)).select("a", "b", "difference")
    seconds = [sets.select(F.col("doc_id").alias(s), F.col("second").alias(f"{s}_second")) for s in "ab"]
    return near.join(seconds[0], "a").join(seconds[1], "b").where(F.arrays_overlap("a_second", "b_second")).select("a", "b", "difference")


def verified(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The links among the pairs ``a, b``, by their full sets."""
    likely = materialize(likely.select("a", "b"), "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    full = map_sets(docs, words, {"shingles": LongType}, lambda sets: [[s.view(np.int64) for s in sets]], needed)
    full = materialize(full.dropDuplicates(["doc_id"]), "shingle-sets")
    sides = [full.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"{s}_all")) for s in "ab"]
    shared, total = F.size(F.array_intersect("a_all", "b_all")), F.size("a_all") + F.size("b_all")
    links = materialize(likely.join(sides[0], "a").join(sides[1], "b").where(shared * 100 >= (total - shared) * percent).select("a", "b"), "links")
    discard(likely, full)
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the smallest id that links reach from it.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``.  Null, empty and blank texts have no shingles and link with nothing.  Rows that repeat
    an id are one document to their links.  Rows without an id come back in no component; an empty
    table gives no rows.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counted = min(100, 2 * (100 - percent))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words, counted))

    def outline(sets: list[np.ndarray]) -> list[list]:
        marks = [[int(np.bitwise_xor.reduce(mixed(s * o))) - (1 << 63) for s in sets] for o in ORDERS]
        prefixes = [[prefix(s, percent, counted, frequent.value, o) if len(s) else np.zeros(0, np.int32) for s in sets] for o in ORDERS]
        return [[len(s) for s in sets], *marks, *prefixes, [parities(s) for s in sets]]

    fields = {"n": None, "mark_1": None, "mark_2": None, "first": IntegerType, "second": IntegerType, "parity": LongType}
    outlines = materialize(map_sets(docs, words, fields, outline), "outlines")
    same = ["n", "mark_1", "mark_2"]
    equal = materialize(outlines.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("keeper")), "equal-sets")
    sets = outlines.where("n > 0").join(equal.select(F.col("keeper").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(sets, "distinct-sets")
    marks = materialize(outlines.select("doc_id", *same), "marks")
    discard(outlines)

    def pairs(df: DataFrame, other: str) -> DataFrame:
        return df.where(F.col("doc_id") != F.col(other)).select(F.least("doc_id", other).alias("a"), F.greatest("doc_id", other).alias("b")).distinct()

    def first_of(df: DataFrame, count: int, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("a").orderBy(*order, "b"))
        return df.withColumn("place", place).where(F.col("place") <= count).drop("place")

    def apart(posts: DataFrame) -> DataFrame:
        shingles = posts.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("shingle")
        return materialize(posts.join(shingles, "shingle", "left_semi"), "open-shingles")

    posts = apart(sets.select(F.explode("first").alias("shingle"), "doc_id", "n", F.col("doc_id").alias("group")))
    links = marks.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    for number in range(ROUNDS):
        draw = F.xxhash64("doc_id", "shingle", F.lit(number))  # each shingle draws its own two, so a document meets many others
        one = F.struct(F.col("doc_id").alias("b"), F.col("group").alias("other_group"), F.col("n").alias("other_n"))
        hubs = posts.groupBy("shingle").agg(F.array(F.min_by(one, draw), F.max_by(one, draw)).alias("hubs"))
        met = posts.join(hubs, "shingle").select(F.col("doc_id").alias("a"), "group", "n", F.inline("hubs")).where("group <> other_group")
        met = met.where(may_link(F.col("n"), F.col("other_n"), F.lit(0), percent))
        drawn = first_of(met.select("a", "b").distinct(), DRAWN, F.xxhash64("a", "b"))
        closest = first_of(likely_pairs(drawn, sets, percent), CLOSEST, F.col("difference"))
        links = links.union(verified(pairs(closest.withColumnRenamed("a", "doc_id"), "b"), docs, words, percent))
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        still_open = apart(posts.join(groups, "doc_id", "left").select("shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("group")))
        discard(posts)
        posts = still_open

    open_posts = posts.join(sets.select("doc_id", folded("parity").alias("parity")), "doc_id")
    others = open_posts.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "group", "n", "parity")])
    across = open_posts.join(others, "shingle").where("doc_id < other_doc_id AND group <> other_group").where(
        may_link(F.col("n"), F.col("other_n"), least_difference("parity", "other_parity", SLOTS // 128), percent))
    more = verified(likely_pairs(pairs(across, "other_doc_id"), sets, percent), docs, words, percent)
    discard(posts, sets)

    groups = connected_components(links.union(more)).withColumnRenamed("node", "keeper")
    members = equal.join(groups, "keeper", "left").select(*same, F.coalesce("component", "keeper").alias("component_id"))
    return (marks.join(members, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=90)

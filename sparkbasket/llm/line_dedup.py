"""Line-level deduplication: of lines that are nearly equal anywhere in the collection, one stays.

Lines are compared by the Jaccard similarity of their character shingles.  Candidates come from MinHash
signatures: lines that agree in a whole band of their signature are compared in full.  A pair at the
threshold meets with a probability of about 99 %, a closer one almost surely.  A large group of near copies
never becomes all of its pairs: each line is first compared with two lines drawn for each of its bands,
then only with lines that are still in other groups, and of these only pairs whose sizes and parities
allow a link leave the join.  Only built-in functions are used, and line texts travel only for lines that
share a band.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.llm.components import connected_components
from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import discard, materialize

#: White space within a line that isn't a single space already.
BLANKS = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
#: Shingles start after every character but the frequent small letters a-i, k-p, r-v and y: after each blank, sign,
#: digit and capital, and everywhere in Chinese or Thai.  Listing the others is several times faster than excluding these.
START = r"\x00-`jqwxz{-\xFF\u0100-\x{10FFFF}"
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: A shingle has four characters of those, or else twelve and runs on to the next start; together they cover the line.
SHINGLE = f"(?s)[{START}](?=({UNSPACED}{{4}}|.{{1,12}}+[a-ik-pr-vy]*+))"
#: Lines are near-equal from this similarity on, in percent.
PERCENT = 80
#: A signature has so many bands of so many values.
BANDS, BAND_VALUES = 8, 3
#: Slots of a set's parities, 64 to a number; with few, lines just below the threshold can't be told from links.
SLOTS = 512


def shingles(line: str) -> Column:
    """The character shingles of a line, repeats included."""
    return F.regexp_extract_all(F.concat(F.lit(" "), F.col(line)), F.lit(SHINGLE), F.lit(1))


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, at, key, line`` of all lines that aren't blank; equal lines share their 128-bit ``key``.

    ``doc_id`` and ``text_hash`` name the row, for an id may stand for several texts.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")  # once per text, not once per use of a line
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode_outer(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "text_hash", "at", F.trim("line").alias("line")).where("line <> ''")
    return lines.select("doc_id", "text_hash", "at", F.unhex(F.md5("line")).alias("key"), "line")


def line_bands(lines: DataFrame) -> DataFrame:
    """``key, bands`` of each distinct line; similar lines are likely to have one of the numbers in common.

    Each shingle is hashed once.  The range of hashes is cut into bins, and the smallest hash in each bin
    is one value of the signature.  A band takes the values from its first bin on; where a short line
    leaves bins empty, the next ones stand in.
    """
    place = F.transform(shingles("line"), lambda s: (F.hash(s).cast("long") + (1 << 31)) * (BANDS * BAND_VALUES))
    hashed = lines.select("key", F.sort_array(place).alias("places"))
    least = F.filter("places", lambda x, i: (i == 0) | (F.shiftright(x, 32) != F.shiftright(F.get("places", i - 1), 32)))
    signed = hashed.select("key", least.alias("least"))

    def band(number: int) -> Column:
        following = F.filter("least", lambda x: x >= (number * BAND_VALUES) << 32)
        return F.xxhash64(F.slice(F.concat(following, "least"), 1, BAND_VALUES))

    bands = [f"band_{i}" for i in range(BANDS)]
    found = signed.select("key", *[band(i).alias(name) for i, name in enumerate(bands)]).distinct()
    return found.select("key", F.array_distinct(F.array(*bands)).alias("bands"))


def parities() -> Column:
    """A bit for each slot, set if an odd number of the set's shingles fall into it."""
    return F.array(*[F.expr(f"aggregate(filter(shingles, h -> (h & {SLOTS - 64}) = {first}), 0L, (bits, h) -> bits ^ shiftleft(1L, cast(h & 63 AS int)))")
                     for first in range(0, SLOTS, 64)])


def may_link() -> Column:
    """Whether two sets can be similar: each parity that differs stands for a shingle that only one of them has."""
    differ = reduce(add, [F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("other_parity", F.lit(i)))) for i in range(SLOTS // 64)])
    return F.greatest(differ, F.abs(F.col("n") - F.col("other_n"))) * (100 + PERCENT) <= (F.col("n") + F.col("other_n")) * (100 - PERCENT)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The links ``a, b`` among pairs of keys, by their lines' full sets."""
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return materialize(both.where(shared * (100 + PERCENT) >= PERCENT * (F.size("set_a") + F.size("set_b"))).select("a", "b"), "line-links")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between keys of different lines, enough to join all that share a band and are similar."""
    bands = materialize(line_bands(lines), "line-bands").select("key", F.explode("bands").alias("band"))
    draw = F.xxhash64("key", "band")  # each band draws its own two, so a line meets many others
    drawn = bands.groupBy("band").agg(F.min(draw).alias("low"), F.max(draw).alias("high")).where("low <> high")
    posts = materialize(bands.join(drawn, "band"), "shared-bands")
    texts = lines.select("key", "line").join(posts.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    sets = materialize(texts.select("key", F.array_distinct(F.transform(shingles("line"), lambda s: F.xxhash64(s))).alias("shingles")), "line-sets")
    hubs = posts.where((draw == F.col("low")) | (draw == F.col("high"))).select("band", F.col("key").alias("other"))
    links = verified(posts.join(hubs, "band").where("key <> other"), sets)

    groups = connected_components(links).withColumnRenamed("node", "key")
    grouped = posts.join(groups, "key", "left").select("band", "key", F.coalesce("component", "key").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("band")
    open_posts = materialize(grouped.join(mixed, "band", "left_semi"), "mixed-bands")
    open_sets = materialize(sets.join(open_posts.select("key").distinct(), "key", "left_semi"), "open-sets")
    discard(posts, sets)
    outlines = open_sets.select("key", F.size("shingles").alias("n"), parities().alias("parity"))
    outlined = materialize(open_posts.join(outlines, "key"), "open-bands")
    others = outlined.select("band", *[F.col(c).alias(f"other_{c}") for c in ("key", "group", "n", "parity")])
    near = outlined.join(others, "band").where("key < other_key AND group <> other_group").where(may_link())
    return links.union(verified(near.withColumnRenamed("other_key", "other"), open_sets))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and their number in ``lines_dropped``.

    Of each group of near-equal lines the first stays, by ``doc_id``, then by text and place.  Lines are
    compared without surrounding white space; blank ones always stay.  A null text stays null; a text
    may become empty.  Rows that share an id but not a text keep their own lines; rows that repeat both
    are one document and lose the same lines.  Rows without an id are never changed.  All other columns
    are kept (one named ``lines_dropped`` is replaced).
    """
    docs = docs.drop("lines_dropped")
    row = ["doc_id", "text_hash"]
    lines = text_lines(docs.where("doc_id IS NOT NULL").select("doc_id", "text"))
    groups = connected_components(similar_lines(lines)).withColumnRenamed("node", "key")
    places = lines.select(*row, "at", "key").join(groups, "key", "left").select(F.struct(*row, "at").alias("place"), F.coalesce("component", "key").alias("line_group"))
    places = materialize(places, "line-places")
    firsts = places.groupBy("line_group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    again = places.join(firsts, "line_group").where("place <> first").select("place.*")
    dropped = again.groupBy(*row).agg(F.collect_set("at").alias("dropped"))
    kept = F.filter(F.split("docs.text", "\n"), lambda line, at: ~F.array_contains("repeats.dropped", at))
    text = F.when(F.col("repeats.dropped").isNull(), F.col("docs.text")).otherwise(F.array_join(kept, "\n"))
    same_row = (F.col("docs.doc_id") == F.col("repeats.doc_id")) & (F.xxhash64("docs.text") == F.col("repeats.text_hash"))
    joined = docs.alias("docs").join(dropped.alias("repeats"), same_row, "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns],
                         F.when(F.col("repeats.dropped").isNull(), 0).otherwise(F.size("repeats.dropped")).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that other documents already hold, such as menus and notices."""
    return dedup_lines(read_table(spark, data_dir, "documents"))

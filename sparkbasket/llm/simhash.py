"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits, found through anchor points.

Of two fingerprints that differ in at most three bits, one 32-bit half differs in at most one.  The
anchors of a half are the words of a Hamming code (its last bit is a code of its own), so every half
lies within one bit of an anchor, its home.  A half one bit away lies within two bits of that anchor.
Each fingerprint therefore stays at its home and visits all anchors within two bits, at most 17, and
is compared with those at home there.  Equal fingerprints are folded into one first.  All joins are merge
joins, as their tables grow with the documents: none passes through the driver, as a broadcast would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkbasket.llm.components import connected_components
from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize

SEED = 42
#: Fingerprints link up to so many differing bits.
DISTANCE = 3
#: Shingles hashed at once, so a very long text needs no more memory.
BLOCK = 1 << 16
#: The Hamming code's length; the half's last bit is left to itself.
CODE_BITS = 31


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space, A-Z in lower case.  Repeated shingles count each time; a text
    with fewer words is one shingle; without words the fingerprint is 0.
    """
    found = text.lower().split()
    shingles = max(len(found) - words + 1, min(len(found), 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, BLOCK):
        part = found[at:at + BLOCK + words - 1]
        joined = b" ".join(part)
        ends = list(accumulate(len(w) + 1 for w in part))
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words - 1:] or ends[-1:])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), signed=True)


def document_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed number) of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py() or b"", words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.int64())], ["doc_id", "fingerprint"])

    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(work, schema)


def syndrome(half: Column) -> Column:
    """Which bit, counted from 1, leads to the half's home anchor; 0 if it is an anchor itself."""
    checks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(5)]
    return sum((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(checks)), F.lit(0))


def steps_to_anchors(error: int) -> list[int]:
    """The bits to flip for each anchor within two bits of a half with this syndrome, the home first."""
    home = 1 << (error - 1) if error else 0
    pairs = [(p, p ^ error) for p in range(1, CODE_BITS + 1) if p < p ^ error] if error else []
    return [home, home | 1 << CODE_BITS, *(1 << (p - 1) | 1 << (q - 1) for p, q in pairs)]


def anchor_posts(prints: DataFrame) -> DataFrame:
    """``anchor, fingerprint, at_home``: every fingerprint at the anchors of both its halves."""
    halves = F.array(*[F.struct(F.lit(i).alias("side"), F.shiftright("fingerprint", 32 * i).bitwiseAND(F.lit(0xFFFFFFFF)).alias("half")) for i in (0, 1)])
    steps = F.lit([steps_to_anchors(e) for e in range(CODE_BITS + 1)])
    half = prints.select("fingerprint", F.inline(halves)).withColumn("error", syndrome(F.col("half")).cast("int"))
    posts = half.select("fingerprint", "side", "half", F.posexplode(F.element_at(steps, F.col("error") + 1)).alias("place", "step"))
    anchor = F.col("half").bitwiseXOR(F.col("step")) + F.col("side") * F.lit(1 << 32)
    return posts.select(anchor.alias("anchor"), "fingerprint", (F.col("place") == 0).alias("at_home"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """All pairs ``low, high`` of the distinct ``fingerprint`` values that differ in at most ``DISTANCE`` bits."""
    posts = anchor_posts(prints)
    homes = posts.where("at_home").select("anchor", F.col("fingerprint").alias("low"))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= DISTANCE
    met = homes.join(posts.select("anchor", F.col("fingerprint").alias("high")).hint("merge"), "anchor").where((F.col("low") < F.col("high")) & near)
    return met.select("low", "high").distinct()


def simhash_groups(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: the smallest id that links reach from it.

    Documents link when their fingerprints differ in at most ``DISTANCE`` bits.  Null, empty and blank
    texts have fingerprint 0 and link like any other.  Rows that repeat an id are documents of their own;
    rows without an id come back in no component; an empty table gives no rows.  Other columns are not
    read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = materialize(document_fingerprints(docs, words), "fingerprints")
    prints = materialize(marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("keeper")), "distinct-fingerprints")
    links = materialize(fingerprint_links(prints), "fingerprint-links")
    groups = connected_components(links.toDF("a", "b")).withColumnRenamed("node", "fingerprint")
    members = prints.join(groups.hint("merge"), "fingerprint", "left").select("fingerprint", "keeper", F.coalesce("component", "fingerprint").alias("component"))
    members = materialize(members, "fingerprint-groups")
    smallest = members.groupBy("component").agg(F.min("keeper").alias("component_id"))
    found = members.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(found.hint("merge"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles nearly agree, to keep one of each."""
    found = simhash_groups(read_table(spark, data_dir, "documents"), words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

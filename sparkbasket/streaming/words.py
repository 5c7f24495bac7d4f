"""Structured Streaming jobs over line streams: reading lines, per-batch word counts, a per-batch
preview, and running word totals that survive a restart.

Every job writes through ``foreachBatch`` into a folder per micro-batch id, overwriting that folder
if the batch is replayed after a failure; together with the checkpoint (offsets and state) this
makes each batch's output exactly-once.  Readers combine the batch folders.

Per-batch counts use 4-second intervals of the arrival time (aligned to the epoch) as batches, so
the result does not depend on how the engine happens to cut micro-batches.  They need no state
across micro-batches: an interval split over two micro-batches simply has two partial counts that
the reader adds up.  Running totals keep one state row per word in the checkpoint's state store
(``spark.sql.streaming.stateStore.providerClass`` can select RocksDB for large vocabularies).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.tables import is_directory
from ..sources.workspace import fresh_folder
from .batches import SNAPSHOT_EVERY, BatchStore

BATCH_INTERVAL = "4 seconds"


def words(value: Column) -> Column:
    """The words of a line: split at each single blank (U+0020), empty pieces dropped; tabs,
    punctuation and case stay part of a word."""
    return F.filter(F.split(value, " ", -1), lambda w: w != F.lit(""))


def explode_words(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """One row per word occurrence: (key,) position (1-based among the line's words), word."""
    keys = [key] if key else []
    return df.select(*keys, F.posexplode(words(F.col(value))).alias("_pos", "word")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def stream_table(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` (optionally only those matching
    ``file_glob``); files added later are picked up by later micro-batches."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_lines(spark: SparkSession, folder: str | None = None, fmt: str = "text",
                 options: dict[str, str] | None = None) -> DataFrame:
    """A stream of text lines (``value``) from files arriving in ``folder``, split at ``\\n`` only;
    or, with ``fmt='socket'`` and ``host``/``port`` options (plus ``includeTimestamp`` for an
    arrival-time column), from a line socket."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
        return reader.load(folder)
    return reader.load()


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def batch_word_counts(lines: DataFrame, time_col: str = "received_at", interval: str = BATCH_INTERVAL) -> DataFrame:
    """Word counts per arrival interval of a (static) set of lines: batch_start, word, count."""
    return lines.select(F.window(time_col, interval).start.alias("batch_start"),
                        F.explode(words(F.col("value"))).alias("word")).groupBy("batch_start", "word").agg(
        F.count(F.lit(1)).alias("count"))


def start_word_counts(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                      time_col: str = "received_at", interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Start the per-batch word count: each micro-batch's counts per (arrival interval, word) are
    written to ``sink/batch_id=<id>``.  ``time_col`` is the arrival time (``timestamp`` for a
    socket stream read with ``includeTimestamp``); ``trigger`` defaults to processing everything
    available, e.g. ``{"processingTime": "4 seconds"}`` for a live stream."""
    return _run(stream, lambda df, bid: _write_batch(batch_word_counts(df, time_col, interval), sink, bid),
                checkpoint, trigger)


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final per-interval word counts from the batch folders."""
    return spark.read.parquet(sink).groupBy("batch_start", "word").agg(F.sum("count").cast("long").alias("count"))


def preview_rows(counts: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` word-count rows of each interval: the most frequent words, ties by word."""
    w = Window.partitionBy("batch_start").orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def start_preview(stream: DataFrame, sink: str, checkpoint: str, n: int = 10, trigger: dict | None = None,
                  time_col: str = "received_at", interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Start the preview: for each micro-batch, the top ``n`` word counts of each interval it
    touches, written to ``sink/batch_id=<id>`` (the text sink of a console, kept as a table)."""
    def handle(df: DataFrame, bid: int) -> None:
        """Write this micro-batch's preview rows."""
        counts = batch_word_counts(df, time_col, interval)
        _write_batch(preview_rows(counts, n).withColumn("batch_id", F.lit(bid).cast("long")), sink, bid)
    return _run(stream, handle, checkpoint, trigger)


TOTALS_SCHEMA = "word string, count long, batch_id long"


def latest_totals(totals: DataFrame) -> DataFrame:
    """Each word's count from the latest batch that changed it."""
    return totals.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id"))


def start_word_totals(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                      snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start running word totals: a stateful count per word.  Each micro-batch writes the words whose
    totals changed; a snapshot of all totals follows every ``snapshot_every`` batches."""
    store = BatchStore(stream.sparkSession, sink, last="totals")

    def write(changed: DataFrame, batch_id: int) -> None:
        """Write this micro-batch's changed totals."""
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{store.new_folder(batch_id)}/totals")
        store.condense(batch_id, TOTALS_SCHEMA, latest_totals, snapshot_every)

    totals = stream.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").count()
    return _run(totals, write, checkpoint, trigger, output_mode="update")


def read_word_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: ``word, count``."""
    return BatchStore(spark, sink, last="totals").read_running(TOTALS_SCHEMA, latest_totals).select("word", "count")


def start_line_copy(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy a line stream into a parquet table (the file sink commits each batch exactly once)."""
    writer = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# -- jobs over the chat table -----------------------------------------------------------------------

def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the parquet table ``{data_dir}/{name}.parquet``: a folder of part files is watched
    for new parts; a single file is picked out of its folder by name."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if is_directory(spark, path):
        return stream_table(spark, path, schema)
    return stream_table(spark, data_dir, schema, file_glob=f"{name}.parquet")


def _chat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "chat_lines")


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat lines and return the final per-4-second-batch word counts."""
    work = fresh_folder(spark, "word_counts")
    start_word_counts(_chat_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_word_counts(spark, f"{work}/out")


def stream_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Stream the chat lines and return the preview rows shown for each micro-batch."""
    work = fresh_folder(spark, "preview")
    start_preview(_chat_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint", n).awaitTermination()
    return spark.read.parquet(f"{work}/out").select("batch_id", "batch_start", "rank", "word", "count")


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat lines and return the running word totals after the whole stream."""
    work = fresh_folder(spark, "word_totals")
    start_word_totals(_chat_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_word_totals(spark, f"{work}/out")


def read_line_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Read text files arriving in ``folder`` as a line stream into a table and return it (one row
    per line, ``value`` exactly as written, without the terminator)."""
    work = work or fresh_folder(spark, "lines")
    start_line_copy(stream_lines(spark, folder), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def chat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat line's words with their 1-based position."""
    chat = spark.read.parquet(f"{data_dir.rstrip('/')}/chat_lines.parquet")
    return explode_words(chat, "value", key="line_id")


# Reference SQL (DuckDB) over chat_lines, used by the tests.
CHAT_WORDS_SQL = """
WITH w AS (SELECT line_id, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM chat_lines)
SELECT line_id, unnest(range(1, len(ws) + 1))::INTEGER AS position, unnest(ws) AS word FROM w
"""

WORD_COUNTS_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 4 SECOND, received_at) AS batch_start,
                  unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM chat_lines)
SELECT batch_start, word, count(*)::BIGINT AS count FROM w GROUP BY batch_start, word
"""

WORD_TOTALS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM chat_lines)
GROUP BY word
"""

import os
import time

import pytest
from pyspark.sql import functions as F

from sparkbasket.sources.workspace import fresh_folder
from sparkbasket.streaming import words as W
from conftest import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chat_words_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(W.chat_words(spark, data_dir), data_dir, W.CHAT_WORDS_SQL)


@pytest.mark.parametrize("job,sql", [(W.stream_word_counts, W.WORD_COUNTS_SQL), (W.stream_word_totals, W.WORD_TOTALS_SQL)])
def test_stream_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_word_splitting_odd_lines(spark):
    # made-up chat lines with double blanks, tabs and edge blanks
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "\tok, OK ok")], "line_id long, value string")
    rows = sorted(tuple(r) for r in W.explode_words(df, "value", "line_id").collect())
    assert rows == [(1, 1, "a"), (1, 2, "b"), (3, 1, "\tok,"), (3, 2, "OK"), (3, 3, "ok")]


def _write_chat_files(spark, chat, folder, parts):
    """Split chat lines into ``parts`` parquet files in received_at order, oldest first."""
    bounds = chat.select("line_id").orderBy("line_id").collect()
    ids = [r.line_id for r in bounds]
    step = len(ids) // parts + 1
    for i in range(parts):
        lo, hi = ids[i * step], ids[min(len(ids) - 1, (i + 1) * step - 1)]
        chat.where(F.col("line_id").between(lo, hi)).coalesce(1).write.parquet(f"{folder}/part{i}")
        # increasing modification times keep the arrival order
        for name in os.listdir(f"{folder}/part{i}"):
            os.utime(f"{folder}/part{i}/{name}", (1_000_000 + i, 1_000_000 + i))


def test_counts_and_totals_survive_restart(spark, sf001):
    chat = spark.read.parquet(f"{sf001}/chat_lines.parquet")
    src = fresh_folder(spark, "chat-src").replace("file:", "")
    _write_chat_files(spark, chat, src, 3)
    schema = chat.schema
    expected_counts = [tuple(r) for r in W.batch_word_counts(chat).collect()]
    expected_totals = [tuple(r) for r in chat.select(F.explode(W.words(F.col("value"))).alias("word"))
                       .groupBy("word").count().collect()]
    for start, read, expected in [(W.start_word_counts, W.read_word_counts, expected_counts),
                                  (W.start_word_totals, W.read_word_totals, expected_totals)]:
        work = fresh_folder(spark, "restart")
        stream = W.stream_table(spark, src + "/*", schema, max_files_per_trigger=1)
        q = start(stream, f"{work}/out", f"{work}/ck", trigger={"processingTime": "1 second"})
        # stop after the first micro-batch has been committed
        deadline = time.time() + 60
        while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 0):
            time.sleep(0.2)
        q.stop()
        # restart from the same checkpoint and finish the stream
        start(W.stream_table(spark, src + "/*", schema, max_files_per_trigger=1), f"{work}/out", f"{work}/ck").awaitTermination()
        assert_same_rows([tuple(r) for r in read(spark, f"{work}/out").collect()], expected)


def test_preview_has_at_most_ten_rows_per_batch(spark, sf001):
    out = W.stream_preview(spark, sf001)
    per = out.groupBy("batch_id", "batch_start").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert per and all(r.n <= 10 and r.m == r.n for r in per)


def test_line_stream_keeps_lines_exactly(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # made-up lines with a tab, trailing blanks and an empty line
    (folder / "a.txt").write_text("\tstarts with tab\nends with blank \n\nlast\n", encoding="utf-8")
    (folder / "b.txt").write_text("naïve café\n", encoding="utf-8")
    got = sorted(r.value for r in W.read_line_stream(spark, str(folder)).collect())
    assert got == sorted(["\tstarts with tab", "ends with blank ", "", "last", "naïve café"])


def test_line_stream_restart_reads_only_new_files(spark, tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    work = fresh_folder(spark, "lines-restart")
    (folder / "1.txt").write_text("one\ntwo\n", encoding="utf-8")
    first = sorted(r.value for r in W.read_line_stream(spark, str(folder), work).collect())
    assert first == ["one", "two"]
    (folder / "2.txt").write_text("three\n", encoding="utf-8")
    second = sorted(r.value for r in W.read_line_stream(spark, str(folder), work).collect())
    assert second == ["one", "three", "two"]


def test_table_stream_reads_a_folder_table(spark, sf0001):
    folder = fresh_folder(spark, "chat-folder")
    chat = spark.read.parquet(f"{sf0001}/chat_lines.parquet")
    chat.repartition(3).write.parquet(f"{folder}/chat_lines.parquet")
    counts = W.stream_word_counts(spark, folder)
    expected = [tuple(r) for r in W.batch_word_counts(chat).collect()]
    assert_same_rows([tuple(r) for r in counts.collect()], expected)

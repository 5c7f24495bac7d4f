"""Property tests: the distributed pieces against plain Python on generated inputs."""

import csv
import io

from hypothesis import given, settings, strategies as st, HealthCheck
from pyspark.sql import functions as F

from sparkbasket.functions.cells import split_quoted, unquote
from sparkbasket.operators.ranking import with_global_position, with_running_sums

plain_cell = st.text(alphabet="ab 1.-x", max_size=5)
quoted_cell = st.text(alphabet="ab ,1.", max_size=5).map(lambda t: f'"{t}"')
line = st.lists(st.one_of(plain_cell, quoted_cell), min_size=1, max_size=6).map(",".join)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(line, min_size=1, max_size=8))
def test_cell_split_matches_csv_module(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: r.cells for r in df.select("i", F.transform(split_quoted(F.col("line")), unquote).alias("cells")).collect()}
    for i, l in enumerate(lines):
        expected = next(csv.reader(io.StringIO(l))) if l else [""]
        assert got[i] == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=60), st.integers(1, 7))
def test_positions_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    out = with_global_position(df, [F.col("a").desc(), F.col("b")], num_partitions=parts).collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    by_position = [(-r.a, r.b) for r in sorted(out, key=lambda r: r.position)]
    assert by_position == sorted(by_position)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 9)), min_size=1, max_size=60, unique_by=lambda t: t[0]),
       st.integers(1, 5))
def test_running_sums_match_prefix_sums(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v int")
    out = {r.k: r.v_cum for r in with_running_sums(df, [F.col("k")], ["v"], num_partitions=parts).collect()}
    total = 0
    for k, v in sorted(rows):
        total += v
        assert out[k] == total

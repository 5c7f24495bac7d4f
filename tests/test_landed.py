import csv
import io
import math

import pytest

from sparkbasket.plans import landed as L
from conftest import assert_matches_sql

CASES = [
    (L.number_cells_parse, L.NUMBER_CELLS_SQL),
    (L.row_sums_stats, L.ROW_SUMS_SQL),
    (L.dirty_number_stats, L.DIRTY_STATS_SQL),
    (L.parse_failure_count, L.FAILURES_PER_FILE_SQL),
    (L.staff_state_filter, L.STAFF_WA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _brute_cells(line):
    return next(csv.reader(io.StringIO(line))) if line else [""]


def _brute_number(cell):
    t = cell.strip()
    import re
    if re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)", t):
        return float(t)
    return None


def test_number_parse_matches_python_csv_module(spark):
    # made-up lines covering quotes, blanks, junk and NaN
    lines = ['1,2,3', '4,x,y', '"1.5", 2 ,,NaN', '', '-1e2,+.5,"x,y"', 'Infinity,"-3"']
    df = spark.createDataFrame([(f"numbers/a.csv", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    out = {r.line_no: r for r in L.parse_number_cells(df.select(
        "file_name", "line_no", L.F.transform(L.split_quoted(L.F.col("line")), L.unquote).alias("cells"))).collect()}
    for i, line in enumerate(lines):
        cells = [_brute_number(c) for c in _brute_cells(line)]
        got = out[i]
        assert got.failures == sum(v is None for v in cells)
        expect = [0.0 if v is None else v for v in cells]
        assert len(got["values"]) == len(expect)
        for a, b in zip(got["values"], expect):
            assert (math.isnan(a) and math.isnan(b)) or a == b
    assert out[0]["values"] == [1.0, 2.0, 3.0] and out[1].failures == 2


def test_staff_quoted_title_keeps_state(spark):
    # made-up employee lines
    lines = ['1,Doe,Jo,"Vice President, Sales",1/2/60,3/4/90,Town,WA,12345,USA,',
             ' 2,Roe,Al,Clerk,1/2/60,3/4/90,City,wa,12345,USA,1',
             '3,Poe,Ed,Clerk,1/2/60,3/4/90,City,,12345,USA,1']
    df = spark.createDataFrame([(f"staff/a.csv", i, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    rows = L.parse_staff(df).collect()
    first = [r for r in rows if r.employee_id == 1][0]
    assert first.title == "Vice President, Sales" and first.state == "WA" and first.reports_to is None
    assert {r.employee_id for r in rows} == {1, 2, 3}
    assert [r for r in rows if r.employee_id == 3][0].state is None

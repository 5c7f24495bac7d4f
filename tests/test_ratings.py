import pytest
from pyspark.sql import functions as F


def test_approx_distinct_per_group_on_large_and_small_groups(spark):
    from sparkbasket.operators.aggregate import approx_distinct_per_group
    # made-up rows: group 1 has 3,000 distinct values, the others have few or none
    rows = [(1, u) for u in range(3000)] * 2 + [(g, u) for g in range(2, 40) for u in range(g)] + [(99, None)]
    df = spark.createDataFrame(rows, "g long, u long")
    out = {r.g: r.n for r in approx_distinct_per_group(df, "g", "u", "n").collect()}
    assert set(out) == {1, 99} | set(range(2, 40))
    assert abs(out[1] - 3000) <= 0.05 * 3000
    assert all(round(out[g]) == g for g in range(2, 40)) and out[99] == 0

from datetime import datetime

import pytest

from sparkbasket.plans import purchases as P
from conftest import assert_matches_sql, assert_same_rows

CASES = [
    (P.purchase_report, P.PURCHASE_REPORT_SQL, False),
    (P.purchase_count_total, P.PURCHASE_COUNT_SQL, False),
    (P.unique_buyers, P.UNIQUE_BUYERS_SQL, False),
    (P.total_revenue, P.TOTAL_REVENUE_SQL, False),
    (P.purchases_per_product, P.PURCHASES_PER_PRODUCT_SQL, False),
    (P.product_popularity_ranking, P.PRODUCT_RANKING_SQL, False),
    (P.most_popular_product, P.MOST_POPULAR_PRODUCT_SQL, False),
    (P.buyer_spend_ranking, P.BUYER_SPEND_SQL, False),
    (P.normalized_buyers, P.NORMALIZED_BUYERS_SQL, False),
    (P.duplicate_purchases, P.DUPLICATE_PURCHASES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_purchase_jobs_match_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def _purchases(spark, rows):
    return spark.createDataFrame(rows, P.PURCHASE_SCHEMA)


def test_report_small_golden(spark):
    # made-up purchases
    t = datetime(2020, 1, 1)
    df = _purchases(spark, [("a", "pen", 2.50, t), ("a", "ink", 1.25, t), ("b", "pen", 2.50, t),
                            ("c", "pad", 4.00, t)])
    assert_same_rows([tuple(r) for r in P.purchase_summary(df).collect()], [(4, 3, 10.25, "pen", 2)])


def test_report_odd_rows_and_doubling_law(spark):
    # made-up buyers spelled with different case and blanks, a null cost and a refund
    t = datetime(2020, 1, 1)
    rows = [("Ann", "pen", 0.10, t), ("ANN", "pen", None, t), (" Ann ", "ink", -0.20, t),
            ("Ann", "ink", 0.0, t), ("Bo", "zip", 0.30, t)]
    one = P.purchase_summary(_purchases(spark, rows)).collect()[0]
    two = P.purchase_summary(_purchases(spark, rows + rows)).collect()[0]
    assert (one.n_purchases, one.n_buyers, one.top_product, one.top_purchases) == (5, 4, "ink", 2)
    assert one.revenue == pytest.approx(0.20)
    assert two.n_purchases == 10 and two.n_buyers == 4 and two.top_product == "ink" and two.top_purchases == 4
    assert two.revenue == pytest.approx(0.40)


def test_report_empty_input(spark):
    row = P.purchase_summary(_purchases(spark, [])).collect()[0]
    assert (row.n_purchases, row.n_buyers, row.revenue, row.top_product) == (0, 0, 0.0, None)


def test_ranking_is_ordered_and_gapless(spark, sf001):
    rows = P.product_popularity_ranking(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n, r.product) for r in rows]
    assert keys == sorted(keys)


def test_approx_unique_buyers_within_bound(spark, sf001):
    exact = P.unique_buyers(spark, sf001).collect()[0][0]
    approx = P.approx_unique_buyers(spark, sf001).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_purchase_file_reader_sets_aside_bad_lines(spark, tmp_path):
    # made-up purchase lines, two of them malformed on purpose
    path = tmp_path / "p.csv"
    path.write_text(
        "a,pen,2.50,2020-01-01T00:00:00.000000Z\n"
        " b ,ink,,2020-01-02T00:00:00.123456Z\n"
        "c,pad\n"
        "d,pad,x1,2020-01-01T00:00:00.000000Z\n")
    good, bad = P.read_purchase_files(spark, str(path))
    got = sorted((r.buyer, r.product, r.cost) for r in good.collect())
    assert got == [(" b ", "ink", None), ("a", "pen", 2.5)]
    assert sorted(r.line for r in bad.collect()) == ["c,pad", "d,pad,x1,2020-01-01T00:00:00.000000Z"]

"""Also-bought products, column profiles, reporting lines, cross-validation and image purges against brute force."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from conftest import assert_matches_sql
from sparkbasket.plans import identity, landed, purchases
from sparkbasket.sources.tables import KeyedTable


@pytest.mark.parametrize("split_at", [1000, 7])
def test_shared_buyers_match_all_pairs(spark, split_at):
    rng = random.Random(1)
    bought = {(f"b{rng.randrange(40)}", f"p{rng.randrange(60)}") for _ in range(400)} | {("everything", f"p{i}") for i in range(58)}
    rows = [*bought, *list(bought)[:50], (None, "p1"), ("b1", None), ("once", "p0")]
    found = purchases.count_shared(spark.createDataFrame(rows, "buyer string, product string"), "buyer", "product", split_at)
    baskets = defaultdict(set)
    for buyer, product in bought:
        baskets[buyer].add(product)
    expected = Counter((a, b) for held in baskets.values() for a in held for b in held if a < b)
    assert {(r["low"], r["high"]): r["n"] for r in found.collect()} == expected


def test_also_bought_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(purchases.also_bought_products(spark, folder), folder, purchases.ALSO_BOUGHT_SQL)


def test_profile_of_wide_and_odd_lines(spark, tmp_path):
    wide = ",".join(['"a,b"'] * 10_000)
    lines = {"one": [wide, wide, "x"], "key=two b+c%": ["", " ,1e5, NaN ", '"say ""hi""",-.5', 'é,"open, to the end', "É,+3.,7,"]}
    for folder, content in lines.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.csv").write_text("\n".join(content) + "\n")
    found = {(r["folder"], r["position"]): tuple(r)[2:] for r in landed.profile_deliveries(spark, str(tmp_path)).collect()}
    assert len(found) == 10_004
    assert found["one", 1] == (3, 0, 0, 2, "a,b", "x") and found["one", 10_000] == (2, 0, 0, 1, "a,b", "a,b")
    two = "two b+c%"
    assert found[two, 1] == (5, 2, 0, 3, 'say "hi"', "é")
    assert found[two, 2] == (4, 0, 3, 4, '"open, to the end', "1e5")
    assert found[two, 3] == (2, 0, 2, 2, " NaN ", "7") and found[two, 4] == (1, 1, 0, 0, None, None)


def test_reports_through_chains_and_circles(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(1000)] + [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2000), (3000, 3000), (3001, None), (None, 5)]
    edges += [(4000 + rng.randrange(30), 4000 + rng.randrange(35)) for _ in range(45)]
    found = {r["employee_id"]: (r["direct_reports"], r["all_reports"]) for r in landed.count_reports(spark.createDataFrame(edges, "employee_id long, reports_to long")).collect()}
    staff = {a for a, _ in edges if a is not None}
    under = defaultdict(set)
    for a, b in edges:
        if None not in (a, b):
            under[b].add(a)

    def everyone(boss: int) -> set:
        seen, ahead = set(), [boss]
        while ahead:
            new = under[ahead.pop()] - seen
            seen |= new
            ahead += new
        return seen - {boss}

    assert found == {e: (len(under[e] - {e}), len(everyone(e))) for e in staff}
    assert found[999] == (1, 999) and found[2000] == (2, 3) and found[3000] == (0, 0)


def test_headcount_purge_and_terms_match_sql(spark, sf0001, odd):
    for job, sql in ((landed.staff_headcount, landed.STAFF_HEADCOUNT_SQL), (identity.purge_expired_images, identity.PURGE_SQL),
                     (identity.terms_acceptance_by_client, identity.TERMS_ACCEPTANCE_SQL)):
        for folder in (sf0001, odd):
            assert_matches_sql(job(spark, folder), folder, sql)


def test_purge_keeps_what_is_not_certainly_expired(spark, tmp_path):
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    values = {"old": "30", "edge": "30", "spaced": " 30 ", "signed": "+30", "none": None, "long": "9" * 25, "newer": "90"}
    configs = [(c, 2, {"pii_purge_days": v} if v else {"other": "1"}) for c, v in values.items()]
    configs += [("newer", 1, {"pii_purge_days": "1"}), configs[0], ("null", 1, None)]
    ages = {c: timedelta(days=30, microseconds=c != "edge") for c in [*values, "null", "unknown"]}
    transactions = spark.createDataFrame([(f"t-{c}", c, as_of - age) for c, age in ages.items()], "transaction_id string, client_id string, created_at timestamp")
    images = [(f"t-{c}", 1, None, bytearray(b"x")) for c in [*ages, "missing"]] * 2
    spark.createDataFrame(images, "transaction_id string, step_no int, image_type string, image binary").write.parquet(str(tmp_path / "base"))
    table = KeyedTable(spark, str(tmp_path / "table"), ["transaction_id", "step_no"], base=str(tmp_path / "base"))
    configs = spark.createDataFrame(configs, "client_id string, version int, config map<string,string>")
    _, removed = identity.purge_images(table, transactions, configs, as_of)
    assert {r[0] for r in removed.collect()} == {"t-old", "t-spaced"}
    kept = Counter(r["transaction_id"] for r in table.read().collect())
    assert kept == {f"t-{c}": 2 for c in [*ages, "missing"] if c not in ("old", "spaced")}
    version, removed = identity.purge_images(table, transactions, configs, as_of)
    assert removed.isEmpty() and table.read(version).count() == sum(kept.values())


def test_buyer_retention_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_matches_sql(purchases.buyer_retention(spark, folder), folder, purchases.BUYER_RETENTION_SQL)

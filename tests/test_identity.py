import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sparkbasket.functions.maps import map_to_json, put_map_entry
from sparkbasket.plans import identity as I
from sparkbasket.sources.tables import KeyedTable
from sparkbasket.sources.workspace import fresh_folder
from conftest import assert_matches_sql, assert_same_rows

CASES = [
    (I.orphan_sessions, I.ORPHAN_SESSIONS_SQL),
    (I.conflicting_images, I.CONFLICTING_IMAGES_SQL),
    (I.account_backfill, I.ACCOUNT_BACKFILL_SQL),
    (I.account_role_counts, I.ACCOUNT_ROLE_COUNTS_SQL),
    (I.project_transactions, I.PROJECT_TRANSACTIONS_SQL),
    (I.first_rows_by_key, I.FIRST_ROWS_SQL),
    (I.transaction_state_join, I.STATE_JOIN_SQL),
    (I.fsm_state_counts, I.FSM_STATE_COUNTS_SQL),
    (I.image_scan_by_step, I.IMAGE_SCAN_SQL),
    (I.image_type_summary, I.IMAGE_TYPE_SUMMARY_SQL),
    (I.client_config_json, I.CONFIG_JSON_SQL),
    (I.config_entry_put, I.CONFIG_PUT_SQL),
    (I.config_defaults, I.CONFIG_DEFAULTS_SQL),
    (I.upsert_client_configs, I.UPSERT_CONFIGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_image_copy_keeps_one_row_per_key_and_bytes(spark, sf001):
    out = I.transaction_image_copy(spark, sf001)
    src = I.read_table(spark, sf001, "transaction_images")
    assert out.count() == src.select("transaction_id", "step_no").distinct().count()
    single = src.groupBy("transaction_id", "step_no").count().where("count = 1").drop("count")
    expected = src.join(single, ["transaction_id", "step_no"]).select("transaction_id", "step_no", "image_type", "image")
    got = out.join(single, ["transaction_id", "step_no"]).select("transaction_id", "step_no", "image_type", "image")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_upsert_golden_and_repeatable(spark):
    root = fresh_folder(spark, "upsert-test")
    table = KeyedTable(spark, root, ["id"])
    table.publish(spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "id int, a string, b int"))
    changes = spark.createDataFrame([(2, None), (3, "z"), (None, "bad")], "id int, a string")
    _, rejected = table.upsert(changes, columns=["a"])
    assert [tuple(r) for r in rejected.collect()] == [(None, "bad")]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted([(1, "x", 10), (2, None, 20), (3, "z", None)], key=str)
    before = sorted(map(tuple, table.read().collect()), key=str)
    table.upsert(changes, columns=["a"])
    assert sorted(map(tuple, table.read().collect()), key=str) == before
    assert table.versions() == [1, 2, 3]


def test_failed_write_leaves_previous_version(spark):
    table = KeyedTable(spark, fresh_folder(spark, "fail-test"), ["id"])
    table.publish(spark.createDataFrame([(1, "x")], "id int, a string"))
    bad = spark.createDataFrame([(2, "0")], "id int, a string").select("id", F.col("a").cast("int").alias("b"))
    boom = bad.select("id", (F.lit(1) / F.col("b")).cast("string").alias("a")).where(F.assert_true(F.lit(False)).isNull())
    with pytest.raises(Exception):
        table.publish(boom)
    assert table.current_version() == 1 and table.read().count() == 1


def test_config_upsert_any_order(spark):
    rows = [("c1", 1, {"a": "1"}), ("c1", 3, None), ("c1", 2, {"a": "2"}), ("c2", 1, {})]
    changes = spark.createDataFrame(rows, "client_id string, version int, config map<string,string>")
    t1 = KeyedTable(spark, fresh_folder(spark, "cfg1"), ["client_id"])
    for v in (3, 1, 2):
        I.upsert_configs(changes.where(F.col("version") == v), t1)
    t2 = KeyedTable(spark, fresh_folder(spark, "cfg2"), ["client_id"])
    I.upsert_configs(changes, t2)
    I.upsert_configs(changes, t2)
    expect = sorted([("c1", 3, None), ("c2", 1, {})], key=str)
    assert sorted([tuple(r) for r in t1.read().collect()], key=str) == expect
    assert sorted([tuple(r) for r in t2.read().collect()], key=str) == expect


def test_map_json_round_trip_and_put(spark):
    # made-up configuration values with quotes, backslashes, control and accented characters
    m = {"b": 'x"y\\z', "a": "Ü/\n\t\x01", "c": ""}
    df = spark.createDataFrame([(m,), ({},), (None,)], "m map<string,string>")
    rows = df.select(map_to_json("m").alias("j"), map_to_json(put_map_entry(F.col("m"), "a", "true")).alias("p")).collect()
    assert json.loads(rows[0].j) == m and list(json.loads(rows[0].j)) == ["a", "b", "c"]
    assert rows[1].j == "{}" and rows[2].j is None
    assert json.loads(rows[0].p)["a"] == "true" and rows[2].p == '{"a":"true"}'


def test_backfill_twice_is_stable(spark, sf0001):
    table = KeyedTable(spark, fresh_folder(spark, "acct"), ["user_id"])
    table.publish(I.read_table(spark, sf0001, "accounts"))
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    _, n1 = I.backfill_accounts(table, as_of)
    first = sorted(map(tuple, table.read().collect()), key=str)
    _, n2 = I.backfill_accounts(table, as_of)
    assert n1 == n2 == len(first)
    assert sorted(map(tuple, table.read().collect()), key=str) == first


def test_limited_copy_takes_first_keys_in_order(spark):
    src = spark.createDataFrame([("t3", 1, "a", b"x"), ("t1", 2, None, None), ("t2", 1, "b", b"\x00\xff")],
                                "transaction_id string, step_no int, image_type string, image binary")
    target = KeyedTable(spark, fresh_folder(spark, "copy-limit"), ["transaction_id", "step_no"])
    out = I.copy_rows(src, target, ["image_type", "image"], limit=2)
    got = sorted((r.transaction_id, r.step_no, r.image_type, r.image) for r in out.collect())
    assert got == [("t1", 2, None, None), ("t2", 1, "b", bytearray(b"\x00\xff"))]


def test_base_table_is_read_not_copied(spark, sf0001):
    base = f"{sf0001}/accounts.parquet"
    table = KeyedTable(spark, fresh_folder(spark, "acct-base"), ["user_id"], base=base)
    assert table.versions() == [] and table.read().count() == spark.read.parquet(base).count()
    version, n = I.backfill_accounts(table, datetime(2026, 1, 1, tzinfo=timezone.utc))
    assert version == 1 and n == spark.read.parquet(base).count()
    assert table.read(0).where("is_pass_change_required").count() == spark.read.parquet(base).where(
        "is_pass_change_required").count()

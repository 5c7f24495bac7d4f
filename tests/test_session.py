"""Session settings: what the platform configured stays, checked in a process of its own."""

import os
import subprocess
import sys

SHOW = """
from sparkbasket.session import build_session
spark = build_session()
print("SETTINGS", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"),
      spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.session.timeZone"))
"""


def test_submitted_settings_win_but_for_the_time_zone():
    args = ("--master local[2] --conf spark.sql.shuffle.partitions=400 --conf spark.sql.adaptive.enabled=false "
            "--conf spark.sql.session.timeZone=Asia/Tokyo --conf spark.ui.enabled=false pyspark-shell")
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT"} | {"PYSPARK_SUBMIT_ARGS": args}
    run = subprocess.run([sys.executable, "-c", SHOW], env=env, capture_output=True, text=True, timeout=120)
    assert "SETTINGS local[2] 400 false UTC" in run.stdout, run.stderr[-2000:]


def test_configured_files_and_running_sessions_win(tmp_path):
    (tmp_path / "spark-defaults.conf").write_text("spark.master local[2]\nspark.sql.shuffle.partitions 400\nspark.ui.enabled false\n")
    env = {k: v for k, v in os.environ.items() if k not in ("PYSPARK_GATEWAY_PORT", "PYSPARK_SUBMIT_ARGS")}
    run = subprocess.run([sys.executable, "-c", SHOW], env=env | {"SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=120)
    assert "SETTINGS local[2] 400 true UTC" in run.stdout, run.stderr[-2000:]
    running = """
from pyspark.sql import SparkSession
SparkSession.builder.master("local[3]").config("spark.sql.shuffle.partitions", "300").config("spark.ui.enabled", "false").getOrCreate()
"""
    run = subprocess.run([sys.executable, "-c", running + SHOW], env=env, capture_output=True, text=True, timeout=120)
    assert "SETTINGS local[3] 300 true UTC" in run.stdout, run.stderr[-2000:]
    run = subprocess.run([sys.executable, "-c", SHOW], env=env, capture_output=True, text=True, timeout=120)
    assert "SETTINGS local[*] 8 true UTC" in run.stdout, run.stderr[-2000:]

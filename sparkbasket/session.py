"""Session construction for command-line use and tests.

On a cluster the platform configures the session; this helper only fills in what is unset, so the
platform's master, partition count and other settings win.  The one exception is the session time
zone: the jobs read and return times in UTC, so it is always set.
"""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Filled in where unset: adaptive execution (runtime re-planning, skew-join splitting, partition
# coalescing), Arrow transfer for the few pandas steps, and the RocksDB state store, which keeps
# streaming state (running word totals) off the JVM heap.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# For a session on this machine, where unset.  Without any master, Spark runs on all cores of this machine.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "sparkbasket",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session; arguments given here win, then the platform's settings, then the defaults above.

    The platform's settings are those of ``spark-submit`` and ``spark-defaults.conf``, or of a session that
    is already running.
    """
    SparkContext._ensure_initialized()  # starts Spark's launcher, which reads the configured settings
    known = dict(SparkConf().getAll())
    given = {}
    if SparkSession.getActiveSession() is None and (master or known.get("spark.master", "local")).startswith("local"):
        given = {key: value for key, value in {**LOCAL_SETTINGS, "spark.app.name": app_name}.items() if key not in known}
        given["spark.ui.showConsoleProgress"] = "false"  # the launcher turns it on by itself
    if master:
        given["spark.master"] = master
    if shuffle_partitions:
        given["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    given.update(extra or {})
    spark = SparkSession.builder.config(map=given).getOrCreate()
    configured = dict(spark.sparkContext.getConf().getAll())
    for key, value in DEFAULT_SETTINGS.items():
        if key not in configured:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.sparkContext.setLogLevel("ERROR")
    return spark

"""Purchase exports as they are delivered: lines checked and typed, the bad ones set aside with a reason,
and each day's sales kept up to date while exports keep arriving.

Lines read ``buyer,product,cost,bought_at``.  Checking is a projection, so a delivery of any size is
read once, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cells import split_quoted, unescape
from ..sources.tables import read_table
from ..sources.workspace import fresh_folder
from ..streaming.batches import SNAPSHOT_EVERY, BatchStore
from ..streaming.words import table_stream

FIELD_COUNT, UNPARSABLE = "field count", "unparsable value"
#: Digits with at most one point and an optional sign.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
#: A UTC time with microseconds.
UTC_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z$"
MONEY = "decimal(38,10)"


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, reason, buyer, product, cost, bought_at, day`` for every row of ``lines``.

    ``reason`` tells why a line can't be loaded and is null for good lines.  Buyer and product keep their
    blanks and case; an empty cost is null; ``day`` is the UTC date of the purchase.  Blanks around cost
    and time don't matter.  A cost of more than 28 digits before the point is no value either.
    """
    fields = F.transform(split_quoted(F.col("line")), unescape)
    read = lines.select("file_name", "line_no", "line", fields.alias("f"))
    cost, time = F.trim(F.get("f", F.lit(2))), F.trim(F.get("f", F.lit(3)))
    read = read.select("file_name", "line_no", "line", F.size("f").alias("n"), F.get("f", F.lit(0)).alias("buyer"), F.get("f", F.lit(1)).alias("product"),
                       cost.alias("cost_text"), F.when(cost.rlike(PLAIN_DECIMAL), cost.try_cast(MONEY)).alias("money"),
                       F.when(time.rlike(UTC_TIME), time.try_cast("timestamp")).alias("bought_at"), time.substr(1, 10).try_cast("date").alias("day"))
    bad_value = ((F.col("cost_text") != "") & F.col("money").isNull()) | F.col("bought_at").isNull()
    reason = F.when(F.col("n") != 4, FIELD_COUNT).when(bad_value, UNPARSABLE)
    good = reason.isNull()
    return read.select("file_name", "line_no", "line", reason.alias("reason"),
                       *[F.when(good, F.col(c)).alias(c) for c in ("buyer", "product")], F.when(good, F.col("money").cast("double")).alias("cost"),
                       *[F.when(good, F.col(c)).alias(c) for c in ("bought_at", "day")])


def purchase_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase lines that can't be loaded, with the reason, so that bad exports can be chased."""
    parsed = parse_purchase_lines(read_table(spark, data_dir, "purchase_lines"))
    return parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line")


# -- the running load ---------------------------------------------------------------------------

LINES_SCHEMA = ("file_name string, line_no long, line string, reason string, buyer string, product string, cost double, "
                "bought_at timestamp, day date")
DAYS_SCHEMA = f"day date, n_purchases long, revenue {MONEY}"


def sales_per_day(purchases: DataFrame) -> DataFrame:
    """Typed purchases as one row per day."""
    cost: Column = F.coalesce(F.col("cost").cast(MONEY), F.lit(0))
    return purchases.groupBy("day").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum(cost).cast(MONEY).alias("revenue"))


def merge_days(days: DataFrame) -> DataFrame:
    """Partial results of the same days added up."""
    return days.groupBy("day").agg(F.sum("n_purchases").alias("n_purchases"), F.sum("revenue").cast(MONEY).alias("revenue"))


class SalesFeed:
    """Purchases, lines set aside and daily sales of one stream of export lines, kept in step under ``root``.

    Every micro-batch writes its checked lines once, good and bad ones apart, and then their days; all
    three results show the batch from that moment on.  Late lines count on their own day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root, self.store = root.rstrip("/"), BatchStore(spark, f"{root.rstrip('/')}/batches", last="days")

    def start(self, lines: DataFrame, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
        """Load ``lines`` (a stream of ``file_name, line_no, line``) from where the last run stopped.

        ``trigger`` defaults to all that is available now, e.g. ``{"processingTime": "1 minute"}`` to go on.
        """
        def load(batch: DataFrame, batch_id: int) -> None:
            folder = self.store.new_folder(batch_id)
            parse_purchase_lines(batch).withColumn("kept", F.col("reason").isNull()).write.partitionBy("kept").parquet(f"{folder}/lines")
            written = self.store.spark.read.schema(f"{LINES_SCHEMA}, kept boolean").parquet(f"{folder}/lines")
            sales_per_day(written.where("kept")).write.parquet(f"{folder}/days")
            self.store.condense(batch_id, DAYS_SCHEMA, merge_days, snapshot_every)

        return lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{self.root}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()

    def purchases(self) -> DataFrame:
        """The purchases table: ``buyer, product, cost, bought_at``."""
        return self.store.read("lines/kept=true", LINES_SCHEMA).select("buyer", "product", "cost", "bought_at")

    def set_aside(self) -> DataFrame:
        """The lines that couldn't be loaded: ``file_name, line_no, reason, line``."""
        return self.store.read("lines/kept=false", LINES_SCHEMA).select("file_name", "line_no", "reason", "line")

    def daily_sales(self) -> DataFrame:
        """``day, n_purchases, revenue`` of all days so far, summed exactly."""
        return self.store.read_running(DAYS_SCHEMA, merge_days).select("day", "n_purchases", F.col("revenue").cast("double").alias("revenue"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase lines as a stream and return each day's sales."""
    feed = SalesFeed(spark, fresh_folder(spark, "sales-feed"))
    feed.start(table_stream(spark, data_dir, "purchase_lines")).awaitTermination()
    return feed.daily_sales()


# Reference SQL (DuckDB) over purchase_lines, used by the tests.
_PARSED = r"""
WITH fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
                           lambda c: CASE WHEN length(c) > 1 AND c[1] = '"' AND c[-1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS f
  FROM purchase_lines),
parsed AS (
  SELECT *, CASE WHEN len(f) <> 4 THEN 'field count'
                 WHEN NOT (trim(f[3]) = '' OR regexp_full_match(trim(f[3]), '[+-]?(\d+\.?\d*|\.\d+)'))
                      OR NOT regexp_full_match(trim(f[4]), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z')
                      OR try_cast(rtrim(trim(f[4]), 'Z') AS TIMESTAMP) IS NULL THEN 'unparsable value' END AS reason
  FROM fields)
"""

PURCHASE_REJECTS_SQL = _PARSED + "SELECT file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"

DAILY_SALES_SQL = _PARSED + """
SELECT trim(f[4])[1:10]::DATE AS day, count(*)::BIGINT AS n_purchases,
       coalesce(sum(nullif(trim(f[3]), '')::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM parsed WHERE reason IS NULL GROUP BY day
"""

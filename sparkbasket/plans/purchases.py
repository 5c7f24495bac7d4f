"""Purchase-history reports: counts, unique buyers, revenue, product popularity and buyer spend.

Buyer and product strings are compared exactly as stored ('Ann', 'ANN' and ' Ann ' are three
buyers).  Money is summed exactly, in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from ..operators.aggregate import approx_count_unique, cents, count_by_key, count_rows, count_unique, sum_column
from ..operators.ranking import rank_by_count, top_k, top_k_per_group, with_global_position
from ..sources.tables import read_table, store_load
from ..sources.text import ISO_MICROS_UTC, read_delimited
from ..sources.workspace import materialize

PURCHASE_SCHEMA = StructType([
    StructField("buyer", StringType()),
    StructField("product", StringType()),
    StructField("cost", DoubleType()),
    StructField("bought_at", TimestampType()),
])


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row: n_purchases, n_buyers, revenue, top_product, top_purchases.

    One scan feeds one aggregation over two grouping sets, (product) and (buyer): the product
    groups carry rows and cents per product, and the buyer groups are the distinct buyers.  A final
    one-row aggregate over those groups gives the totals and the most purchased product (most
    rows, ties to the smallest string).  Both grouping sets are aggregated map-side first, so a hot
    product or buyer costs one partial row per task.
    """
    groups = purchases.groupingSets([["product"], ["buyer"]], "product", "buyer").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("cost")).alias("c"), F.grouping_id().alias("_set"))
    is_product = F.col("_set") == 1
    is_buyer = (F.col("_set") == 2) & F.col("buyer").isNotNull()
    product_n = F.when(is_product, F.col("n"))
    return groups.agg(
        F.coalesce(F.sum(product_n), F.lit(0)).cast("long").alias("n_purchases"),
        F.count(F.when(is_buyer, F.lit(1))).alias("n_buyers"),
        (F.coalesce(F.sum(F.when(is_product, F.col("c"))), F.lit(0)).cast("double") / F.lit(100.0)).alias("revenue"),
        F.min_by(F.col("product"), F.when(is_product, F.struct((-F.col("n")).alias("neg_n"), F.col("product"))))
        .alias("top_product"),
        F.max(product_n).cast("long").alias("top_purchases"),
    )


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report over all purchase lines."""
    return purchase_summary(read_table(spark, data_dir, "purchases"))


def purchase_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchase lines, copies and null costs included."""
    return count_rows(read_table(spark, data_dir, "purchases"), "n")


def unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct buyer strings."""
    return count_unique(read_table(spark, data_dir, "purchases"), "buyer", "n_buyers")


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct buyers (fixed-size sketch per task)."""
    return approx_count_unique(read_table(spark, data_dir, "purchases"), "buyer", "n_buyers")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all non-null costs, refunds included, summed exactly in cents."""
    return sum_column(read_table(spark, data_dir, "purchases"), "cost", "revenue")


def purchases_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchase rows of each product."""
    return count_by_key(read_table(spark, data_dir, "purchases"), "product", "n")


def product_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products by number of purchases, most first, ties by product; rank is the position."""
    counts = count_by_key(read_table(spark, data_dir, "purchases"), "product", "n")
    return rank_by_count(counts, "n", "product").select("rank", "product", "n")


def most_popular_product(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` most purchased products (ties to the smaller product string)."""
    counts = count_by_key(read_table(spark, data_dir, "purchases"), "product", "n")
    return top_k(counts, [F.col("n").desc(), F.col("product").asc()], k)


def buyer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's purchases and exact spend, ranked by spend descending, then buyer."""
    per_buyer = read_table(spark, data_dir, "purchases").groupBy("buyer").agg(
        F.count(F.lit(1)).alias("n"),
        (F.coalesce(F.sum(cents("cost")), F.lit(0)).cast("double") / F.lit(100.0)).alias("spend"))
    ranked = with_global_position(per_buyer, [F.col("spend").desc(), F.col("buyer").asc()], name="rank")
    return ranked.select("rank", "buyer", "n", "spend")


def normalized_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer identities after trimming blanks and folding case, with how many stored spellings
    each has, its purchases and exact spend; shows where one person appears under several names."""
    p = read_table(spark, data_dir, "purchases").withColumn("buyer_key", F.lower(F.trim("buyer")))
    return p.groupBy("buyer_key").agg(
        F.count_distinct("buyer").alias("n_spellings"), F.count(F.lit(1)).alias("n"),
        (F.coalesce(F.sum(cents("cost")), F.lit(0)).cast("double") / F.lit(100.0)).alias("spend"))


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines submitted more than once (every column equal), with their number of copies;
    these inflate the purchase count and revenue of the report."""
    p = read_table(spark, data_dir, "purchases")
    return p.groupBy("buyer", "product", "cost", "bought_at").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)


def count_shared(baskets: DataFrame, owner: str, item: str, split_at: int = 1000) -> DataFrame:
    """``low, high, n``: for every two items, ``low`` before ``high``, the distinct owners that have both.

    This is the sparse matrix of owners and items times itself.  An owner with more than ``split_at``
    items is dealt to several parts by the first item of the pair, so that even one who has nearly
    everything is spread over tasks; pairs are counted within each task before they are shuffled.
    """
    held = baskets.where(F.col(owner).isNotNull() & F.col(item).isNotNull()).select(F.col(owner).alias("owner"), F.col(item).alias("item")).distinct()
    held = materialize(held, "baskets")
    parts = held.groupBy("owner").agg(F.count(F.lit(1)).alias("items")).where("items > 1").select("owner", F.ceil(F.col("items") / split_at).alias("parts"))
    held = held.join(parts, "owner")
    first = held.select("owner", F.pmod(F.xxhash64("item"), F.col("parts")).alias("part"), F.col("item").alias("low"))
    second = held.select("owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("item").alias("high"))
    return first.join(second, ["owner", "part"]).where("low < high").groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"))


def also_bought_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every product the ``k`` others that most of its buyers bought too, for suggestions in the shop."""
    shared = count_shared(read_table(spark, data_dir, "purchases"), "buyer", "product")
    sides = F.array(*[F.struct(F.col(a).alias("product"), F.col(b).alias("other_product"), F.col("n").alias("n_buyers")) for a, b in (("low", "high"), ("high", "low"))])
    best = top_k_per_group(shared.select(F.inline(sides)), ["product"], [F.desc("n_buyers"), F.asc("other_product")], k)
    return best.select("product", "rank", "other_product", "n_buyers")


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many bought in each month since, and for how much.

    Purchases are first summed per buyer and month, so even the busiest buyer has few rows to look through.
    """
    months = read_table(spark, data_dir, "purchases").groupBy("buyer", F.trunc("bought_at", "month").alias("month")).agg(F.sum(cents("cost")).alias("c"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("buyer")))
    after = F.months_between("month", "cohort").cast("int")
    kept = months.groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n_buyers"), F.coalesce(F.sum("c"), F.lit(0)).alias("c"))
    everyone = F.max("n_buyers").over(Window.partitionBy("cohort"))  # all of them bought in the first month
    return kept.select("cohort", "months_after", "n_buyers", (F.col("n_buyers") / everyone).alias("share"), (F.col("c").cast("double") / 100).alias("revenue"))


def read_purchase_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless ``buyer,product,cost,bought_at`` files to typed purchases, plus the lines set aside.

    ``bought_at`` is ISO-8601 text with microseconds and a zone offset; an empty cost is null;
    blanks around the buyer are kept.
    """
    return read_delimited(spark, path, PURCHASE_SCHEMA, sep=",", timestamp_format=ISO_MICROS_UTC)


def ingest_purchase_files(spark: SparkSession, path: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Load purchase files into the parquet purchases table at ``target``; returns (table, set aside)."""
    return store_load(*read_purchase_files(spark, path), target)


# Reference SQL (DuckDB) over the purchases table, used by the tests.
PURCHASE_REPORT_SQL = """
WITH per_product AS (SELECT product, count(*) AS n FROM purchases GROUP BY product),
top AS (SELECT product, n FROM per_product ORDER BY n DESC, product LIMIT 1)
SELECT (SELECT count(*) FROM purchases)::BIGINT AS n_purchases,
       (SELECT count(DISTINCT buyer) FROM purchases)::BIGINT AS n_buyers,
       (SELECT coalesce(sum(round(cost * 100)::BIGINT), 0) FROM purchases)::DOUBLE / 100 AS revenue,
       (SELECT product FROM top) AS top_product,
       (SELECT n FROM top)::BIGINT AS top_purchases
"""

PURCHASE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM purchases"

UNIQUE_BUYERS_SQL = "SELECT count(DISTINCT buyer)::BIGINT AS n_buyers FROM purchases"

TOTAL_REVENUE_SQL = """
SELECT coalesce(sum(round(cost * 100)::BIGINT), 0)::DOUBLE / 100 AS revenue FROM purchases
"""

PURCHASES_PER_PRODUCT_SQL = "SELECT product, count(*)::BIGINT AS n FROM purchases GROUP BY product"

PRODUCT_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product)::BIGINT AS rank, product, count(*)::BIGINT AS n
FROM purchases GROUP BY product
"""

MOST_POPULAR_PRODUCT_SQL = """
SELECT product, count(*)::BIGINT AS n FROM purchases GROUP BY product ORDER BY n DESC, product LIMIT 1
"""

BUYER_SPEND_SQL = """
WITH b AS (SELECT buyer, count(*)::BIGINT AS n,
                  coalesce(sum(round(cost * 100)::BIGINT), 0)::DOUBLE / 100 AS spend
           FROM purchases GROUP BY buyer)
SELECT row_number() OVER (ORDER BY spend DESC, buyer)::BIGINT AS rank, buyer, n, spend FROM b
"""

NORMALIZED_BUYERS_SQL = """
SELECT lower(trim(buyer)) AS buyer_key, count(DISTINCT buyer)::BIGINT AS n_spellings, count(*)::BIGINT AS n,
       coalesce(sum(round(cost * 100)::BIGINT), 0)::DOUBLE / 100 AS spend
FROM purchases GROUP BY lower(trim(buyer))
"""

DUPLICATE_PURCHASES_SQL = """
SELECT buyer, product, cost, bought_at, count(*)::BIGINT AS copies
FROM purchases GROUP BY buyer, product, cost, bought_at HAVING count(*) > 1
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT buyer, product FROM purchases),
pairs AS (SELECT a.product, o.product AS other_product, count(*)::BIGINT AS n_buyers
          FROM b a JOIN b o ON a.buyer = o.buyer AND a.product <> o.product GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY n_buyers DESC, other_product)::INTEGER AS rank FROM pairs)
SELECT product, rank, other_product, n_buyers FROM ranked WHERE rank <= 10
"""

BUYER_RETENTION_SQL = """
WITH p AS (SELECT buyer, date_trunc('month', bought_at)::DATE AS month, round(cost * 100)::BIGINT AS c FROM purchases),
first AS (SELECT buyer, min(month) AS cohort FROM p GROUP BY buyer),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_after, count(DISTINCT buyer)::BIGINT AS n_buyers,
       count(DISTINCT buyer) / any_value(n) AS share, coalesce(sum(c), 0)::DOUBLE / 100 AS revenue
FROM p JOIN first USING (buyer) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

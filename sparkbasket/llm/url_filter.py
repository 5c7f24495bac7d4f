"""URL filtering: host rules first, then a character language-model ratio for the rest.

Two variable-order Markov models of URL characters are trained, one on URLs that the rules accept and
one on URLs that they reject.  A character's probability backs off through ever shorter contexts; a
URL's score is the mean log-likelihood difference per character, and the threshold is calibrated on
ruled URLs that the models haven't seen.

A character and its longest context make a sequence.  Each distinct sequence is scored once, from
tables that hold one row per sequence; a URL then looks its own ones up.  Only built-in functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.sources.tables import read_table
from sparkbasket.sources.workspace import materialize

#: (rule, verdict): a host, then the start of the path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the URL's host or a parent domain and whose path starts the URL's path, or null."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    longest_first = sorted((r for r, _ in rules), key=len, reverse=True)
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


#: Marks before a URL's first and after its last character.
START, END = "\u0002", "\u0003"
#: Sequences that all URLs share are looked up in so many places, so that none draws all URLs to one task.
PLACES = 16
#: One ruled URL in so many isn't learnt from but used to calibrate.
HELD_OUT = 5


def url_sequences(urls: DataFrame, order: int) -> DataFrame:
    """``urls`` with a row per character, the end mark included: the character behind its ``order`` predecessors."""
    chars = F.concat(F.array_repeat(F.lit(START), order), F.filter(F.split("url", ""), lambda c: c != ""), F.array(F.lit(END)))
    urls = urls.withColumn("chars", chars)
    sequences = F.transform(F.sequence(F.lit(1), F.size("chars") - order), lambda at: F.concat(*[F.element_at("chars", at + i) for i in range(order + 1)]))
    return urls.withColumn("sequence", F.explode(sequences)).drop("chars", "url")


def score_sequences(counts: DataFrame, order: int, strength: float = 2.0, alphabet: int = 256) -> DataFrame:
    """``sequence, score``: how much likelier the accepted model finds the last character than the rejected one, as a logarithm.

    ``counts`` has each ``sequence`` with its occurrences in accepted and rejected URLs, ``good`` and ``bad``.
    Each context length mixes its own relative frequency with the next shorter one's probability, which
    weighs as ``strength`` observations; below length 0 all ``alphabet`` characters are equal.
    """
    sides = "good", "bad"
    totals = counts.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides]).first()
    for length in range(order + 1):
        known = counts.groupBy(F.col("sequence").substr(order + 1 - length, length + 1).alias("tail")).agg(*[F.sum(s).alias(s) for s in sides])
        if length:
            known = known.withColumns({"context": F.col("tail").substr(1, length), "shorter": F.col("tail").substr(2, length)})
            known = known.join(known.groupBy("context").agg(*[F.sum(s).alias(f"all_{s}") for s in sides]), "context").join(scores, "shorter")
        else:
            known = known.select("*", *[F.lit(totals[s]).alias(f"all_{s}") for s in sides], *[F.lit(1 / alphabet).alias(f"p_{s}") for s in sides])
        scores = known.select(F.col("tail").alias("shorter"), *[((F.col(s) + strength * F.col(f"p_{s}")) / (F.col(f"all_{s}") + strength)).alias(f"p_{s}") for s in sides])
    return scores.select(F.col("shorter").alias("sequence"), (F.log("p_good") - F.log("p_bad")).alias("score"))


def url_ratios(urls: DataFrame, order: int = 4) -> DataFrame:
    """``key, ratio``: the mean score of each URL's characters, above 0 where the accepted model fits better.

    ``urls`` has ``url, key``, the number of pages ``n``, and ``accepted``: true or false for the URLs to
    learn from, else null.
    """
    rows = url_sequences(urls, order)
    counts = rows.groupBy("sequence").agg(*[F.coalesce(F.sum(F.when(F.col("accepted") == wanted, F.col("n"))), F.lit(0)).alias(side)
                                            for side, wanted in (("good", True), ("bad", False))])
    scores = materialize(score_sequences(materialize(counts, "url-sequences"), order), "sequence-scores")
    scores = scores.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    rows = rows.select("key", "sequence", F.pmod(F.hash("key"), F.lit(PLACES)).alias("place"))
    return rows.join(scores, ["sequence", "place"]).groupBy("key").agg(F.avg("score").alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The ratio that lies as many standard deviations below the accepted URLs' mean as above the rejected ones'.

    ``scored`` has ``ratio`` and ``accepted``.  With either class missing it is 0, where both models
    are equally likely.
    """
    stats = {r["accepted"]: r for r in scored.groupBy("accepted").agg(F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("sd")).collect()}
    good, bad = stats.get(True), stats.get(False)
    if not good or not bad:
        return 0.0
    width = good["sd"] + bad["sd"]
    return (good["mean"] * bad["sd"] + bad["mean"] * good["sd"]) / width if width else (good["mean"] + bad["mean"]) / 2


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, order: int = 4, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio`` for every page.

    Pages that a rule fits get its verdict and train the models; the models judge the others.
    A null URL and one without ``://`` have an empty host and path, fit no rule, and are judged on
    the characters there are (none: ratio of the end mark alone).  Every row is judged by its own URL,
    whether its id is null, repeated or neither, and comes back once.  Only ids and URLs are read.
    """
    page = pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"))
    page = page.withColumn("key", F.struct(F.xxhash64("url").alias("a"), F.hash("url").alias("b")))  # 96 bits in place of long texts
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    page = page.select("*", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    accepted = F.when(F.col("rule").isNotNull(), F.col("rule").isin([r for r, verdict in rules if verdict == "allow"]))
    urls = page.groupBy("url", "key").agg(F.first(accepted).alias("ruled"), F.count(F.lit(1)).alias("n"))
    held_out = F.pmod("key.a", F.lit(HELD_OUT)) == 0
    urls = materialize(urls.withColumn("accepted", F.when(~held_out, F.col("ruled"))), "urls")
    ratios = materialize(url_ratios(urls, order), "url-ratios")
    unseen = urls.where(held_out & F.col("ruled").isNotNull()).select("key", F.col("ruled").alias("accepted"))
    threshold = calibrated_threshold(ratios.join(unseen, "key"))
    allowed = F.coalesce(accepted, F.col("ratio") >= threshold)
    return page.join(ratios, "key").select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "ratio")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URL alone."""
    return filter_urls(read_table(spark, data_dir, "pages"))

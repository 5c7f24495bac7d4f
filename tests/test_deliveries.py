"""Purchase exports: bad lines with their reasons, and daily sales that survive stops and shuffled arrival."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

from conftest import assert_matches_sql, assert_same_rows

from sparkbasket.plans import deliveries

TIME = "2021-03-04T05:06:07.000000Z"
# Export lines made up for the test, with what should become of each.
LINES = {
    f"Ann,Lamp,5.88,{TIME}": None,
    f'"Ann","Lamp, small","5.88","{TIME}"': None,
    f'Ann,"Lamp ""Lux""",  ,{TIME} ': None,
    f" Ann ,LAMP, -5. ,{TIME}": None,
    "": "field count",
    "buyer,product,cost,bought_at": "unparsable value",
    f"Ann;Lamp;5.88;{TIME}": "field count",
    f"Ann,Lamp,12,50,{TIME}": "field count",
    f'Ann,"Lamp,5.88,{TIME}': "field count",
    f'Ann,Lamp,"1,234.50",{TIME}': "unparsable value",
    f"Ann,Lamp,$5,{TIME}": "unparsable value",
    f"Ann,Lamp,NaN,{TIME}": "unparsable value",
    f"Ann,Lamp,.,{TIME}": "unparsable value",
    f"Ann,Lamp,{'9' * 40},{TIME}": "unparsable value",
    "Ann,Lamp,5,2021-02-30T05:06:07.000000Z": "unparsable value",
    "Ann,Lamp,5,2021-03-04 05:06:07": "unparsable value",
    "Ann,Lamp,5,": "unparsable value",
}


def fields(line: str) -> list[str]:
    """A plain scan, character by character."""
    found, inside = [""], False
    for char in line:
        inside ^= char == '"'
        if char == "," and not inside:
            found.append("")
        else:
            found[-1] += char
    return found


def lines_of(spark, lines):
    return spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


def test_reasons_and_values(spark):
    parsed = {r["line"]: r for r in deliveries.parse_purchase_lines(lines_of(spark, LINES)).collect()}
    assert {line: r["reason"] for line, r in parsed.items()} == LINES
    good = [tuple(r)[4:7] for line, r in parsed.items() if LINES[line] is None]
    assert good == [("Ann", "Lamp", 5.88), ("Ann", "Lamp, small", 5.88), ("Ann", 'Lamp "Lux"', None), (" Ann ", "LAMP", -5.0)]


def test_field_count_equals_a_plain_scan(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices(',,,"""ab ', k=rng.randint(0, 25))) for _ in range(2000)]
    found = deliveries.parse_purchase_lines(lines_of(spark, lines)).collect()
    assert all((r["reason"] == "field count") == (len(fields(r["line"])) != 4) for r in found)


def test_rejects_match_sql(spark, sf001):
    assert_matches_sql(deliveries.purchase_rejects_report(spark, sf001), sf001, deliveries.PURCHASE_REJECTS_SQL)


def test_daily_sales_match_sql(spark, sf001):
    assert_matches_sql(deliveries.stream_daily_sales(spark, sf001), sf001, deliveries.DAILY_SALES_SQL)


def test_stops_and_order_of_arrival_change_nothing(spark, tmp_path):
    rng = random.Random(3)
    lines = [f"b{i},p,{rng.randint(-500, 9999) / 100},2021-03-{rng.randint(1, 9):02}T00:00:00.000000Z" for i in range(300)] + [*LINES] * 3
    expected = defaultdict(lambda: [0, Decimal(0)])
    for line in lines:
        if LINES.get(line) is None:
            day = expected[date.fromisoformat(fields(line)[3].strip('" ')[:10])]
            day[0] += 1
            day[1] += Decimal(fields(line)[2].strip('" ') or 0)
    for order in range(2):
        rng.shuffle(lines)
        source, feed = tmp_path / f"in{order}", deliveries.SalesFeed(spark, str(tmp_path / f"feed{order}"))
        for part in range(5):  # a delivery, then a run that stops after it
            lines_of(spark, lines[part::5]).coalesce(1).write.mode("append").parquet(str(source))
            stream = spark.readStream.schema("file_name string, line_no long, line string").parquet(str(source))
            feed.start(stream, snapshot_every=2).awaitTermination()
        assert_same_rows([tuple(r) for r in feed.daily_sales().collect()], [(d, n, float(c)) for d, (n, c) in expected.items()])
        assert feed.purchases().count() + feed.set_aside().count() == len(lines)
        assert len(feed.store.complete("snapshot")) == 2


def test_a_batch_that_ran_twice_or_broke_off_counts_once(spark, tmp_path):
    feed = deliveries.SalesFeed(spark, str(tmp_path))
    assert feed.daily_sales().count() == feed.purchases().count() == feed.set_aside().count() == 0
    day = spark.createDataFrame([(date(2021, 3, 4), 2, Decimal(5))], deliveries.DAYS_SCHEMA)
    for _ in range(2):
        day.write.parquet(f"{feed.store.new_folder(0)}/days")
    day.write.parquet(f"{feed.store.new_folder(1)}/lines")  # stopped before its days were written
    assert [tuple(r) for r in feed.daily_sales().collect()] == [(date(2021, 3, 4), 2, 5.0)]

"""Jobs over raw landed CSV lines: lenient number parsing with failure counts and statistics, and
the employee records exposed as a SQL table.

Number lines are parsed with native expressions (a regular-expression split at commas outside
quotes, ``try_cast`` behind a number pattern), so parsing runs in generated code on the executors.
The failure count is an ordinary aggregate, which, unlike a side counter, is never counted twice
when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import array_sum, coerce_numbers, count_failures, lenient_number, split_quoted, unescape, unquote
from ..operators.reach import reachable
from ..operators.relational import query_view
from ..sources.tables import read_table
from ..sources.text import read_records

STAFF_COLUMNS = ["employee_id", "last_name", "first_name", "title", "birth_date", "hire_date", "city", "state",
                 "zip", "country", "reports_to"]


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-file lines with their unquoted cells."""
    landed = read_table(spark, data_dir, "landed_csv").where(F.col("file_name").startswith("numbers/"))
    return landed.select("file_name", "line_no", F.transform(split_quoted(F.col("line")), unquote).alias("cells"))


def parse_number_cells(lines: DataFrame) -> DataFrame:
    """Cells to ``values`` (a failed cell is 0.0, NaN kept) and ``failures`` per line."""
    return lines.select("file_name", "line_no", coerce_numbers(F.col("cells"), 0.0).alias("values"),
                        count_failures(F.col("cells")).cast("int").alias("failures"))


def number_cells_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number line as an array of doubles, unparsable cells as 0, with its failure count."""
    return parse_number_cells(number_lines(spark, data_dir))


def row_sums_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum of each number line (failures count 0; NaN propagates)."""
    parsed = parse_number_cells(number_lines(spark, data_dir))
    return parsed.select("file_name", "line_no", array_sum(F.col("values")).alias("row_sum"))


def dirty_number_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the line sums (population stdev) and the number of failed cells, in one pass."""
    parsed = parse_number_cells(number_lines(spark, data_dir)).select(
        array_sum(F.col("values")).alias("row_sum"), "failures")
    stats = parsed.agg(
        F.count(F.lit(1)).alias("n"), F.avg("row_sum").alias("mean"), F.stddev_pop("row_sum").alias("stdev"),
        F.max("row_sum").alias("max_sum"), F.min("row_sum").alias("min_sum"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failed_cells"))
    return stats


def parse_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number file: its lines and its failed cells."""
    parsed = parse_number_cells(number_lines(spark, data_dir))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("failures").cast("long").alias("failed_cells"))


def parse_staff(lines: DataFrame) -> DataFrame:
    """Headerless 11-field employee lines to typed records with the CSV parser: quoted fields keep
    their commas, quotes are removed, empty fields are null, the id is trimmed to an integer (null if it is none) and the
    other fields stay text as written."""
    schema = ", ".join(f"{c} string" for c in STAFF_COLUMNS)
    parsed = lines.select(F.from_csv("line", schema, {"quote": '"', "escape": '"',
                                                      "ignoreLeadingWhiteSpace": "false",
                                                      "ignoreTrailingWhiteSpace": "false"}).alias("r"))
    return parsed.select(F.trim("r.employee_id").try_cast("bigint").alias("employee_id"),
                         *[F.col(f"r.{c}").alias(c) for c in STAFF_COLUMNS[1:]])


def staff_state_filter(spark: SparkSession, data_dir: str, state: str = "WA") -> DataFrame:
    """Employees whose state is exactly ``state``, selected with SQL over a temporary view."""
    return query_view(staff_lines(spark, data_dir), "staff", "SELECT * FROM staff WHERE state = :state", {"state": state})


def staff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the employee files as typed records."""
    return parse_staff(read_table(spark, data_dir, "landed_csv").where(F.col("file_name").startswith("staff/")))


def count_reports(staff: DataFrame) -> DataFrame:
    """``employee_id, direct_reports, all_reports`` of everyone in ``staff`` (``employee_id, reports_to``).

    People may stand there several times, with several managers; chains may be circular.  Everyone counts
    once, and nobody counts towards their own numbers.
    """
    employees = staff.where("employee_id IS NOT NULL")
    chain = reachable(employees.select(F.col("employee_id").alias("a"), F.col("reports_to").alias("b")))
    counts = chain.groupBy(F.col("b").alias("employee_id")).agg(F.count_if(F.col("steps") == 1).alias("direct_reports"), F.count(F.lit(1)).alias("all_reports"))
    return employees.select("employee_id").distinct().join(counts, "employee_id", "left").fillna(0)


def staff_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people report to each employee, directly and through the whole chain of managers."""
    return count_reports(staff_lines(spark, data_dir).select("employee_id", F.trim("reports_to").try_cast("bigint").alias("reports_to")))


def profile_columns(cells: DataFrame, by: str) -> DataFrame:
    """What each column of delimited lines holds: a row per value of ``by`` and position.

    ``cells`` has the column ``by`` and ``cells``, an array of any length.  Equal cells are counted first,
    so distinct values are exact and no column, however long, is gathered in one task.
    """
    each = cells.select(by, F.posexplode("cells").alias("at", "cell"))
    value = F.when(F.trim("cell") != "", F.col("cell"))
    values = each.groupBy(by, "at", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return values.groupBy(by, (F.col("at") + 1).alias("position")).agg(
        F.sum("n").alias("n_cells"), F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(lenient_number(F.col("value")).isNotNull(), n)), F.lit(0)).alias("n_numbers"),
        F.count("value").alias("n_distinct"), F.min("value").alias("min_text"), F.max("value").alias("max_text"))


def profile_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Profile the comma-separated files in each folder directly under ``path`` (``name`` or ``key=name``), a folder per delivery."""
    lines = read_records(spark, f"{path.rstrip('/')}/*")
    folder = F.url_decode(F.replace(F.regexp_extract("file_name", "([^/=]*)/[^/]*$", 1), F.lit("+"), F.lit("%2B")))
    return profile_columns(lines.select(folder.alias("folder"), F.transform(split_quoted(F.col("value")), unescape).alias("cells")), "folder")


# Reference SQL (DuckDB) over landed_csv, used by the tests.  Cells are extracted as the quoted or
# unquoted runs that follow each comma of ',' || line.
_CELLS = r"""
WITH cells AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda c: regexp_replace(c, '^"(.*)"$', '\1')) AS cells
  FROM landed_csv WHERE starts_with(file_name, 'numbers/')),
vals AS (
  SELECT file_name, line_no,
         list_transform(cells, lambda c: CASE WHEN regexp_full_match(trim(c),
             '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') THEN trim(c)::DOUBLE END) AS parsed
  FROM cells)
"""

NUMBER_CELLS_SQL = _CELLS + """
SELECT file_name, line_no, list_transform(parsed, lambda v: coalesce(v, 0.0)) AS values,
       len(list_filter(parsed, lambda v: v IS NULL))::INTEGER AS failures
FROM vals
"""

ROW_SUMS_SQL = _CELLS + """
SELECT file_name, line_no, list_reduce(list_prepend(0.0, list_transform(parsed, lambda v: coalesce(v, 0.0))),
                                       lambda a, b: a + b) AS row_sum
FROM vals
"""

DIRTY_STATS_SQL = _CELLS + """,
sums AS (SELECT list_reduce(list_prepend(0.0, list_transform(parsed, lambda v: coalesce(v, 0.0))), lambda a, b: a + b) AS s,
                len(list_filter(parsed, lambda v: v IS NULL)) AS f FROM vals)
SELECT count(*)::BIGINT AS n, avg(s) AS mean, stddev_pop(s) AS stdev, max(s) AS max_sum, min(s) AS min_sum,
       coalesce(sum(f), 0)::BIGINT AS failed_cells FROM sums
"""

FAILURES_PER_FILE_SQL = _CELLS + """
SELECT file_name, count(*)::BIGINT AS lines, sum(len(list_filter(parsed, lambda v: v IS NULL)))::BIGINT AS failed_cells
FROM vals GROUP BY file_name
"""

STAFF_WA_SQL = r"""
WITH f AS (
  SELECT list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda c: nullif(regexp_replace(c, '^"(.*)"$', '\1'), '')) AS f
  FROM landed_csv WHERE starts_with(file_name, 'staff/'))
SELECT trim(f[1])::BIGINT AS employee_id, f[2] AS last_name, f[3] AS first_name, f[4] AS title,
       f[5] AS birth_date, f[6] AS hire_date, f[7] AS city, f[8] AS state, f[9] AS zip, f[10] AS country,
       f[11] AS reports_to
FROM f WHERE f[8] = 'WA'
"""

STAFF_HEADCOUNT_SQL = r"""
WITH RECURSIVE f AS (SELECT regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS f FROM landed_csv WHERE starts_with(file_name, 'staff/')),
staff AS (SELECT DISTINCT try_cast(trim(f[1]) AS BIGINT) AS id, try_cast(trim(f[11]) AS BIGINT) AS boss FROM f WHERE try_cast(trim(f[1]) AS BIGINT) IS NOT NULL),
chain AS (SELECT id, boss FROM staff WHERE boss IS NOT NULL UNION SELECT c.id, s.boss FROM chain c JOIN staff s ON c.boss = s.id WHERE s.boss IS NOT NULL)
SELECT id AS employee_id, (SELECT count(DISTINCT s.id) FROM staff s WHERE s.boss = e.id AND s.id <> e.id)::BIGINT AS direct_reports,
       (SELECT count(*) FROM chain c WHERE c.boss = e.id AND c.id <> e.id)::BIGINT AS all_reports
FROM (SELECT DISTINCT id FROM staff) e
"""

#: Over ``landed_csv`` with a folder per delivery, named by what stands before the first slash of the file name.
COLUMN_PROFILE_SQL = r"""
WITH cells AS (
  SELECT split_part(file_name, '/', 1) AS folder, generate_subscripts(f, 1) AS position, unnest(f) AS raw
  FROM (SELECT file_name, regexp_extract_all(',' || regexp_replace(line, '[\r\n]', ' ', 'g'), ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS f FROM landed_csv)),
read AS (SELECT folder, position, CASE WHEN length(raw) > 1 AND raw[1] = '"' AND raw[-1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell FROM cells),
kept AS (SELECT *, CASE WHEN trim(cell) <> '' THEN cell END AS value FROM read)
SELECT folder, position::INTEGER AS position, count(*)::BIGINT AS n_cells, count_if(value IS NULL)::BIGINT AS n_blank,
       count_if(regexp_full_match(trim(value), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)'))::BIGINT AS n_numbers,
       count(DISTINCT value)::BIGINT AS n_distinct, min(value) AS min_text, max(value) AS max_text
FROM kept GROUP BY ALL
"""

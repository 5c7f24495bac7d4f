"""Column expressions for cells of delimited text and for lenient or strict number parsing.

Everything here is a native Spark expression (regular expressions, ``transform``, ``try_cast``),
so parsing runs inside whole-stage code generation on the executors, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell and the comma before it: quoted sections, of which the last may stay open to the end of the
# line, and characters other than commas between them.  Every part is possessive, so matching goes
# forward only and takes no stack however long the line is.
COMMA_AND_CELL = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'

# A decimal number with optional sign, fraction and exponent, or NaN / Infinity (Java spelling).
NUMBER_PATTERN = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"


def split_quoted(line: Column) -> Column:
    """Split a comma-separated line into its cells at the commas outside double quotes.  A quote that
    is never closed runs to the end of the line; an empty line gives one empty cell and trailing empty
    cells are kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(COMMA_AND_CELL), F.lit(1))


def unquote(cell: Column) -> Column:
    """Remove one pair of double quotes wrapping the whole cell, if present."""
    return F.regexp_replace(cell, r'^"(.*)"$', "$1")


def unescape(cell: Column) -> Column:
    """``unquote``, and in a wrapped cell every doubled quote stands for one."""
    wrapped = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
    return F.when(wrapped, F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)


def strip_quotes(cell: Column) -> Column:
    """Remove every double quote from the cell."""
    return F.regexp_replace(cell, '"', "")


def lenient_number(cell: Column) -> Column:
    """The cell (already unquoted) as a double when, trimmed, it is a number; otherwise null."""
    trimmed = F.trim(cell)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def strict_number(cell: Column) -> Column:
    """The cell as a double; anything but a number fails the job."""
    return F.coalesce(lenient_number(cell), F.raise_error(F.concat(F.lit("not a number: "), cell)).cast("double"))


def coerce_numbers(cells: Column, default: float = 0.0) -> Column:
    """``array<string>`` of unquoted cells to ``array<double>``; a failed cell becomes ``default``."""
    return F.transform(cells, lambda c: F.coalesce(lenient_number(c), F.lit(default)))


def count_failures(cells: Column) -> Column:
    """Number of cells in an ``array<string>`` that are not numbers (NaN counts as a number)."""
    return F.size(F.filter(cells, lambda c: lenient_number(c).isNull()))


def array_sum(values: Column) -> Column:
    """Sum of an ``array<double>``; NaN propagates; 0.0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def fill_marker(cell: Column, marker: str = "?", value: float = 0.0) -> Column:
    """The cell as a double, with ``marker`` read as ``value``; null when the cell is not a number."""
    return F.when(cell == F.lit(marker), F.lit(value)).otherwise(decimal_number(cell))


def decimal_number(cell: Column) -> Column:
    """The cell as a double when it is exactly a decimal number (no blanks, no NaN words)."""
    return F.when(cell.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), cell.try_cast("double"))


def split_features_label(values: Column, start: int, stop: int | Column) -> tuple[Column, Column]:
    """Features as the 0-based fields ``start`` up to ``stop`` (exclusive) and the label as the
    last field of an array column."""
    return F.slice(values, start + 1, stop - start), F.element_at(values, -1)


def threshold_scores(score: Column, t: float = 0.5) -> Column:
    """1.0 when the score is strictly above ``t``, else 0.0."""
    return F.when(score > F.lit(t), F.lit(1.0)).otherwise(F.lit(0.0))

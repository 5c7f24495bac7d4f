"""Map expressions for configuration maps: key-sorted JSON text, entry puts and typed defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_map(m: Column) -> Column:
    """The same map with its entries in ascending key order (code-point order)."""
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def map_to_json(m: Column) -> Column:
    """JSON object text of a string map: keys ascending, values as JSON strings, no blanks;
    quote, backslash and control characters escaped, other characters as is.  ``{}`` for an
    empty map and null for a null map."""
    return F.to_json(sorted_map(m))


def put_map_entry(m: Column, key: str, value: str) -> Column:
    """The map with ``key`` set to ``value`` (replacing an old value); a null map becomes a map
    holding only the new entry.  ``map_concat`` rejects duplicate keys, so the old entry is removed
    first."""
    base = F.coalesce(m, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(base, lambda k, _: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), F.lit(value)))


def flag_with_default(value: Column, default: bool = True) -> Column:
    """A boolean setting: ``default`` when absent; true/false when the value, trimmed, spells
    'true'/'false' in any case; null for any other text."""
    word = F.lower(F.trim(value))
    return (F.when(value.isNull(), F.lit(default))
            .when(word == "true", F.lit(True))
            .when(word == "false", F.lit(False)))

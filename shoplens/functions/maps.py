"""Map expressions: lookups with a default, additive merges and entry lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(m: Column, key: Column, default) -> Column:
    """``m[key]``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def map_add(a: Column, b: Column) -> Column:
    """Merge two count maps, adding the counts of keys found in both."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def map_entries_sorted(m: Column) -> Column:
    """The map's (key, value) entries as an array sorted by key."""
    return F.array_sort(F.map_entries(m))

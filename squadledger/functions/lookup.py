"""Inline lookups that apply a small configured mapping as a column expression."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Map literals are embedded in the query plan and scanned linearly, so limit their size.
MAX_INLINE_ENTRIES = 1_000


def map_lookup(
    key: Column, mapping: Mapping[str, str | None], default: str = UNKNOWN
) -> Column:
    """Look up ``key``, using ``default`` for null or missing keys. Mapped nulls are preserved."""
    if len(mapping) > MAX_INLINE_ENTRIES:
        raise ValueError(
            f"use enrich for a mapping of over {MAX_INLINE_ENTRIES} entries"
        )
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit(list(mapping.values())).cast("array<string>")
    value = F.try_element_at(F.map_from_arrays(keys, values), key)
    return F.when(key.isin(list(mapping)), value).otherwise(default)

"""Change detection between an incoming batch and the stored rows.

Rows are compared by value, never by hash alone, since a hash collision would drop a row.
The shuffle key includes all compared columns, so it is evenly distributed even when partitions
are skewed, and stored duplicates are removed map-side before the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import (
    all_not_null,
    all_of,
    column,
    columns,
    columns_except,
)

# Fingerprints are eight bytes each, so this caps the broadcast at 16 MB.
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def unseen_rows(
    batch: DataFrame,
    existing: DataFrame,
    ignore: Iterable[str] = (),
    null_safe: bool = True,
    has_copies: bool = True,
) -> DataFrame:
    """Return the batch rows that match no existing row on the non-ignored columns.

    With ``null_safe=False`` nulls never match, so a row with a null in a compared column is
    always returned. Column order is preserved. ``has_copies=False`` saves a shuffle when the
    existing rows are already distinct; it never changes the result.
    """
    compare_cols = columns_except(batch, ignore)
    if not null_safe:
        existing = existing.filter(all_not_null(compare_cols))
    existing_values, join_condition = _distinct_values(
        existing, compare_cols, has_copies
    )
    return batch.join(existing_values, join_condition, "left_anti")


def flag_existing_rows(
    batch: DataFrame, existing: DataFrame, compare_cols: Sequence[str], into: str
) -> DataFrame:
    """Flag the batch rows that have a null-safe match in ``existing`` on ``compare_cols``."""
    existing_values, join_condition = _distinct_values(existing, compare_cols)
    joined = batch.join(
        existing_values.withColumn(into, F.lit(True)), join_condition, "left"
    )
    return joined.select(*columns(batch.columns), column(into).isNotNull().alias(into))


def find_candidate_matches(
    existing: DataFrame,
    batch: DataFrame,
    compare_cols: Sequence[str],
    batch_row_count: int,
) -> DataFrame:
    """Return the existing rows that may match a row in the batch.

    For a small batch this filters the scan by fingerprint, so a large store is read but not
    shuffled. Candidates must still be compared by value. For a large batch, all rows are returned.
    """
    if batch_row_count > MAX_BROADCAST_FINGERPRINTS:
        return existing
    fingerprint = F.xxhash64(*columns(compare_cols))
    batch_fingerprints = F.broadcast(batch.select(fingerprint.alias("_fingerprint")))
    return existing.join(
        batch_fingerprints, fingerprint == F.col("_fingerprint"), "left_semi"
    )


def _distinct_values(
    existing: DataFrame, compare_cols: Sequence[str], has_copies: bool = True
) -> tuple[DataFrame, Column]:
    """Return the distinct ``compare_cols`` values, aliased, and their null-safe join condition."""
    if not compare_cols:
        raise ValueError("no columns are left to compare")
    aliases = {name: f"_seen_{index}" for index, name in enumerate(compare_cols)}
    aliased = existing.select(
        *(column(name).alias(alias) for name, alias in aliases.items())
    )
    condition = all_of(
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return (aliased.distinct() if has_copies else aliased), condition

"""Listing, filtering and summarizing the partitions of a DataFrame."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from squadledger.functions.columns import column

# A partition is identified by its value as a string; None is the null partition.
Partition = str | None

# Spark's partition directory name for nulls and empty strings.
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Far more partitions than a dataset should have; exceeding this means a poor partition column.
MAX_PARTITIONS = 100_000


def partition_values(rows: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return rows.select(column(name)).distinct()


def in_partitions(rows: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Filter to rows whose column ``name`` is in ``values``; None matches nulls."""
    values = list(values)
    condition = column(name).isin([value for value in values if value is not None])
    return rows.filter(
        condition | column(name).isNull() if None in values else condition
    )


def normalize_partition_column(name: str) -> Column:
    """Return a partition column as read back from storage, where empty strings become null."""
    return F.when(
        ~column(name).cast("string").isin("", NULL_PARTITION_NAME), column(name)
    )


def collect_report(summary: DataFrame) -> list[Row]:
    """Collect a per-partition summary, raising if it exceeds ``MAX_PARTITIONS`` rows."""
    collected = summary.take(MAX_PARTITIONS + 1)
    if len(collected) > MAX_PARTITIONS:
        raise ValueError(
            f"over {MAX_PARTITIONS} partitions: choose a coarser partition column"
        )
    return collected


def collect_partition_totals(
    rows: DataFrame, name: str, **aggregates: Column
) -> dict[Partition, Row]:
    """Collect the ``row_count`` and the given aggregates for each partition in ``rows``."""
    totals = rows.groupBy(
        normalize_partition_column(name).cast("string").alias("partition")
    ).agg(
        F.count("*").alias("row_count"),
        *(expr.alias(alias) for alias, expr in aggregates.items()),
    )
    return {row.partition: row for row in collect_report(totals)}

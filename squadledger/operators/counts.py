"""Exact value counts for multiple columns, with task size independent of table size.

A plain aggregate holds every distinct value of a file split, and then a fixed share of all distinct
values. That suits low-cardinality columns. The others are counted in slices of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.runtime.sizes import estimate_total_bytes

SLICE_BYTES_SETTING = "spark.squadledger.countSliceBytes"

# The aggregation hash tables for a slice use several times its size in memory.
DEFAULT_SLICE_BYTES = 32 * 1024 * 1024


def count_column_values(
    df: DataFrame, group_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value in ``value_cols`` per group, including nulls.

    Returns ``group_col``, ``column_name``, the value as ``text``, and ``count``. An initial scan
    estimates sizes, which determine how the work is partitioned but never affect the counts.
    """
    slice_bytes = int(
        df.sparkSession.conf.get(SLICE_BYTES_SETTING, str(DEFAULT_SLICE_BYTES))
    )
    high_cardinality = _find_high_cardinality_columns(
        df, group_col, value_cols, slice_bytes // len(value_cols)
    )
    num_slices = 1 + sum(high_cardinality.values()) // slice_bytes
    if num_slices == 1:
        return _count_single_pass(df, group_col, list(value_cols))
    counts = _count_in_slices(df, group_col, list(high_cardinality), num_slices)
    if low_cardinality := [name for name in value_cols if name not in high_cardinality]:
        return counts.unionByName(_count_single_pass(df, group_col, low_cardinality))
    return counts


def _find_high_cardinality_columns(
    df: DataFrame, group_col: str, value_cols: Sequence[str], max_bytes: int
) -> dict[str, int]:
    """Return the total bytes of each column whose distinct values exceed about ``max_bytes``."""
    stat_exprs = (
        F.struct(
            F.approx_count_distinct(F.xxhash64(*pair)),
            estimate_total_bytes(df.select(*pair).schema),
        )
        for pair in (columns([group_col, name]) for name in value_cols)
    )
    row_count, *column_stats = df.agg(F.count("*"), *stat_exprs).first()
    return {
        name: byte_size
        for name, (distinct_count, byte_size) in zip(value_cols, column_stats)
        if distinct_count * byte_size > max_bytes * row_count
    }


def _count_single_pass(
    df: DataFrame, group_col: str, value_cols: list[str]
) -> DataFrame:
    string_df = df.select(
        column(group_col), *(column(name).cast("string") for name in value_cols)
    )
    unpivoted = string_df.unpivot(
        column(group_col), columns(value_cols), "column_name", "text"
    )
    return unpivoted.groupBy(column(group_col), "column_name", "text").count()


def _count_in_slices(
    df: DataFrame, group_col: str, value_cols: list[str], num_slices: int
) -> DataFrame:
    """Compute partial counts in one task per slice, then sum them by value in as many tasks.

    The slice ID also depends on the input partition, so duplicate rows are distributed too.
    """
    input_cols = columns([group_col, *value_cols])
    slice_id = F.pmod(F.hash(F.spark_partition_id(), *input_cols), F.lit(num_slices))
    sliced = df.select(*input_cols, slice_id.alias("_slice")).repartitionById(
        num_slices, "_slice"
    )
    # Unlike unpivot, explode lets Spark see that the data is still partitioned by slice.
    values = F.posexplode(
        F.array(*(column(name).cast("string") for name in value_cols))
    )
    exploded = sliced.select(
        "_slice", column(group_col), values.alias("_place", "text")
    )
    keys = columns([group_col, "_place", "text"])
    partial_counts = exploded.groupBy("_slice", *keys).count().drop("_slice")
    totals = (
        partial_counts.repartition(num_slices, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
    column_name = F.lit(value_cols)[F.col("_place")].alias("column_name")
    return totals.select(column(group_col), column_name, "text", "count")

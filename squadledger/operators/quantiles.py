"""Exact medians and quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the
caller first aggregates the values into a histogram, :func:`rank_histogram` adds cumulative
counts, and ordinary aggregates then select the quantiles::

    histogram = df.groupBy("club", "salary").agg(F.count("salary").alias("count"))
    ranked = rank_histogram(histogram, ["club"], "salary")
    ranked.groupBy("club").agg(interpolated_quantile("salary", 0.5))
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.functions.utc import floor_divide
from squadledger.runtime.scratch import materialize

SLICE_ROWS_SETTING = "spark.squadledger.rankSliceRows"
DEFAULT_SLICE_ROWS = 1_000_000
_MAX_SLICES = 10_000


def rank_histogram(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the per-group cumulative count by ascending value (``last_place``) and ``group_size``.

    ``histogram`` has one row per group and value, with the number of occurrences in ``count``
    (zero for a null value) and any other columns. A large histogram is split into value ranges of
    similar size, which are ranked separately and offset by the counts of the preceding ranges.
    """
    rows_per_slice = histogram.sparkSession.conf.get(
        SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)
    )
    table = materialize(histogram)
    num_slices = min(math.ceil(table.row_count / int(rows_per_slice)), _MAX_SLICES)
    group_window = Window.partitionBy(*columns(group_cols))
    if num_slices <= 1:
        return table.rows.withColumns(
            {
                "last_place": F.sum("count").over(
                    group_window.orderBy(column(value_col))
                ),
                "group_size": F.sum("count").over(group_window),
            }
        )
    sliced = _with_slice(table.rows, value_col, num_slices)
    slice_key = F.struct(*columns(group_cols), "_slice").alias("_cell")
    totals = sliced.groupBy(*columns(group_cols), "_slice").agg(
        F.sum("count").alias("count")
    )
    offsets = totals.select(
        slice_key,
        (F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")).alias(
            "_offset"
        ),
        F.sum("count").over(group_window).alias("group_size"),
    )
    local_rank = F.sum("count").over(
        Window.partitionBy("_cell").orderBy(column(value_col))
    )
    joined = sliced.select("*", slice_key).join(offsets, "_cell")
    return joined.select(
        *columns(histogram.columns),
        (F.col("_offset") + local_rank).alias("last_place"),
        "group_size",
    )


def nearest_rank(value_col: str, percent: int) -> Column:
    """Build an aggregate for the value at 1-based rank ceil(n * percent / 100) of n values."""
    return _value_at_rank(
        value_col, floor_divide(F.col("group_size") * percent + 99, 100)
    )


def interpolated_quantile(value_col: str, fraction: float) -> Column:
    """Build an aggregate that interpolates n values at 0-based position fraction * (n - 1)."""
    position = fraction * (F.col("group_size") - 1)
    lower = _value_at_rank(value_col, F.floor(position) + 1)
    upper = _value_at_rank(value_col, F.ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(F.when(F.col("last_place") >= rank, column(value_col)))


def _with_slice(df: DataFrame, value_col: str, num_slices: int) -> DataFrame:
    """Bucket values into ascending ranges. The splits affect only load balance, not results."""
    numeric_df = df.withColumn("_number", column(value_col).cast("double"))
    fractions = [i / num_slices for i in range(1, num_slices)]
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *numeric_df.approxQuantile("_number", fractions, 0.25 / num_slices),
    }
    bucketizer = Bucketizer(
        splits=sorted(splits), inputCol="_number", outputCol="_slice"
    )
    return bucketizer.setHandleInvalid("keep").transform(numeric_df).drop("_number")

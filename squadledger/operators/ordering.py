"""Lag and lead over time-ordered rows, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.functions.utc import day_of


def build_calendar(days: DataFrame) -> DataFrame:
    """Add a zero-based ``day_no`` and the ``previous`` and ``next`` rows as structs.

    ``days`` has one row per date, with the date in its first column. That is at most 366 rows
    per year regardless of data volume, so the result has a broadcast hint.
    """
    sorted_days = days.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("_days"))

    def with_neighbours(day: Column, index: Column) -> Column:
        return F.struct(
            *(day[name].alias(name) for name in days.columns),
            index.alias("day_no"),
            F.get("_days", index - 1).alias("previous"),
            F.get("_days", index + 1).alias("next"),
        )

    return F.broadcast(
        sorted_days.select(F.inline(F.transform("_days", with_neighbours)))
    )


def with_successor(df: DataFrame, time_col: str, key: str) -> DataFrame:
    """Return each row's ``time_col`` and unique ``key``, with the next row's in ``successor``.

    Rows are ordered by time, then key. Each day is sorted separately, and its last row is linked
    to the first row of the next non-empty day.
    """
    entry = F.struct(*columns([time_col, key]))
    dated = df.select(*columns([time_col, key]), day_of(column(time_col)).alias("_day"))
    first_per_day = build_calendar(
        dated.groupBy("_day").agg(F.min(entry).alias("first"))
    )
    next_in_day = F.lead(entry).over(
        Window.partitionBy("_day").orderBy(*columns([time_col, key]))
    )
    return dated.join(first_per_day, "_day").select(
        *columns([time_col, key]),
        F.coalesce(next_in_day, F.col("next.first")).alias("successor"),
    )

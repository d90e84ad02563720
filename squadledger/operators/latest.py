"""Selecting one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns, columns_except


def max_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by`` values, plus per-key aggregates.

    Ties go to the greatest row, comparing the other columns in order with nulls lowest. This uses
    an aggregate rather than a window, so each task shuffles at most one row per key and skewed
    keys are not a problem. It also works on streaming DataFrames.
    """
    sort_cols = [*order_by, *columns_except(rows, [*key, *order_by])]
    grouped = rows.groupBy(*columns(key))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if len(sort_cols) == 1:
        # A struct would force a sort aggregate, while a number or timestamp uses a hash aggregate.
        max_rows = grouped.agg(
            F.max(column(sort_cols[0])).alias(sort_cols[0]), *agg_exprs
        )
    else:
        max_struct = F.max(F.struct(*columns(sort_cols))).alias("_greatest")
        max_rows = grouped.agg(max_struct, *agg_exprs).select("*", "_greatest.*")
    return max_rows.select(*columns([*rows.columns, *aggregates]))

"""Approximate percentiles and frequent values of the feed, each in one pass with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column
from squadledger.operators.frequent import frequent_items
from squadledger.plans.prepare import clean
from squadledger.plans.spec import PLAYER_LOAD
from squadledger.players import MONEY_COLUMNS

_QUANTILE_ACCURACY = 1_000


def money_percentiles(
    feed: DataFrame, mapping: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of both money columns per snapshot and continent.

    Each estimate is an actual input value, with a rank error of at most 0.1% of the value count.
    """

    def summarise_column(name: str) -> Column:
        estimates = F.percentile_approx(
            name, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        )
        by_percent = F.map_from_arrays(F.lit(list(percentiles)), estimates)
        return F.struct(
            F.count(name).alias("value_count"), by_percent.alias("by_percent")
        )

    group_cols = ["snapshot_date", "continent"]
    return (
        clean(feed, mapping, PLAYER_LOAD)
        .filter(F.col("continent").isNotNull())
        .groupBy(*group_cols)
        .agg(*(summarise_column(name).alias(name) for name in MONEY_COLUMNS))
        .unpivot(group_cols, None, "column_name", "summary")
        .select("*", F.explode("summary.by_percent").alias("pct", "estimate"))
        .select(*group_cols, "column_name", "pct", "summary.value_count", "estimate")
    )


def frequent_values(
    df: DataFrame, column_names: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's frequent non-null values as strings.

    Every value with a relative frequency of at least ``support`` is included, and none with less
    than half of that.
    """
    # The frequency error is below a quarter of the support, so a three-quarters threshold is safe.
    threshold = 0.75 * support
    max_tracked = math.ceil(20 / support)
    # Request one more item than can reach the threshold, since the sketch also counts null.
    top_k = math.ceil(1 / threshold) + 1
    candidates = frequent_items(
        df, {name: column(name) for name in column_names}, top_k, max_tracked
    )
    string_items_type = "array<struct<item: string, estimated_rows: bigint>>"
    return (
        candidates.withColumns(
            {name: column(name).cast(string_items_type) for name in column_names}
        )
        .unpivot("_rows", None, "column_name", "candidates")
        .select("_rows", "column_name", F.inline("candidates"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("estimated_rows") >= threshold * F.col("_rows"))
        )
        .drop("_rows")
    )

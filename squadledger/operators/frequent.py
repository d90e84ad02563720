"""Approximate top-k column values, computed in one pass with fixed-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column

# Each task produces a sketch. They are merged in this many groups first, since a scan with a
# million tasks would otherwise send all of its sketches to a single reducer.
_MERGE_GROUPS = 512


def frequent_items(
    df: DataFrame, exprs: Mapping[str, Column], top_k: int, max_tracked: int
) -> DataFrame:
    """Return one row with the row count (``_rows``) and the top values of each named expression.

    Each is an array of up to ``top_k`` (``item``, ``count``) structs; null is an item too. The
    count error is below 3.5 / ``max_tracked`` of the row count. Empty input gives an empty result.
    """

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", exprs[name], F.lit(max_tracked)
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", column(name), F.lit(max_tracked)
        )
        return F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias(
            name
        )

    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(F.count("*").alias("_rows"), *map(build_sketch, exprs))
    global_group = sketches.groupBy(F.lit(True).alias("_all"))
    return global_group.agg(
        F.sum("_rows").alias("_rows"), *map(estimate_top_k, exprs)
    ).drop("_all")

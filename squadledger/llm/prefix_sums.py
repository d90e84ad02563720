"""Distributed prefix sums within groups of any size, in a deterministic pseudorandom order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.llm.documents import row_struct
from squadledger.runtime.scratch import materialize
from squadledger.runtime.session import get_shuffle_partitions

_RANGES_PER_TASK = 2


@dataclass(frozen=True)
class PrefixSums:
    """Rows bucketed into hash key ranges, with a ``total`` per ``group`` and ``range``.

    Hashes are uniform, so equal-width ranges are balanced without sampling. Each window partition
    of rows covers only one range of one group. Results do not depend on the number of ranges.
    """

    rows: DataFrame
    ranges: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, group: Column, key_hash: Column, amount: Column
    ) -> "PrefixSums":
        """Compute per-range totals. ``group`` must not be null; ``key_hash`` is a 64-bit hash."""
        keyed = df.select(
            row_struct(df).alias("row"),
            group.alias("group"),
            F.shiftrightunsigned(key_hash, 1).alias("key"),
            amount.cast("bigint").alias("amount"),
        )
        range_count = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        bucketed = keyed.withColumn(
            "range", F.shiftright(F.shiftright("key", 32) * range_count, 31)
        )
        totals = bucketed.groupBy("group", "range").agg(F.sum("amount").alias("total"))
        return cls(bucketed, materialize(totals).rows)

    def totals(self) -> DataFrame:
        """Return the ``total`` for each ``group``."""
        return self.ranges.groupBy("group").agg(F.sum("total").alias("total"))

    def running(self, enrich_ranges: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return each ``row`` with its ``amount`` and per-group exclusive prefix sum, ``before``.

        ``enrich_ranges`` receives the ranges, including ``range_start``, and adds columns to them.
        These are joined to the rows on both group and range, so no group becomes a hot key.
        """
        starts = self.ranges.withColumn(
            "range_start", _exclusive_prefix_sum("total", ["group"], ["range"])
        )
        offset_in_range = _exclusive_prefix_sum(
            "amount", ["group", "range"], ["key", "amount"]
        )
        return (
            self.rows.join(enrich_ranges(starts), ["group", "range"], "left")
            .withColumn("before", F.col("range_start") + offset_in_range)
            .drop("key", "range", "range_start", "total")
        )


def _exclusive_prefix_sum(
    value_column: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(value_column).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_column)

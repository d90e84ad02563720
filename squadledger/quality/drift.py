"""Drift detection between consecutive snapshots, to catch partial or rescaled deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.money import parse_money
from squadledger.operators.ordering import build_calendar
from squadledger.players import MONEY_COLUMNS

_CATEGORICAL_COLUMNS = ("age", "nationality", "score", "club")


def distribution_drift(feed: DataFrame) -> DataFrame:
    """Measure each column's distribution drift from the previous snapshot.

    ``drift`` is the total variation distance: the fraction of rows, from 0 to 1, that would have
    to change value to restore the old distribution. ``top_value`` is the value whose share changed
    most, by ``top_shift``. Null counts as a value, and money is bucketed by order of magnitude.
    """
    values = feed.select(
        "snapshot_date",
        *(F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS),
        *MONEY_COLUMNS,
    )
    group_keys = ["snapshot_date", "column_name", "value"]
    value_counts = (
        values.unpivot("snapshot_date", None, "column_name", "value")
        .groupBy(*group_keys)
        .count()
    )
    is_money = F.col("column_name").isin(*MONEY_COLUMNS)
    value = F.col("value")
    snapshot_counts = build_calendar(
        feed.groupBy("snapshot_date").agg(F.count("*").alias("row_count"))
    )
    # Emit each count twice: as the new count for its own snapshot and the old count for the next.
    count_structs = F.array(
        F.struct("snapshot_date", F.lit(0).alias("old"), F.col("count").alias("new")),
        F.struct(
            "next.snapshot_date", F.col("count").alias("old"), F.lit(0).alias("new")
        ),
    )
    paired_counts = (
        value_counts.withColumn(
            "value", F.when(is_money, _magnitude_bucket(value)).otherwise(value)
        )
        .join(snapshot_counts, "snapshot_date")
        .select("column_name", "value", F.inline(count_structs))
        .groupBy(*group_keys)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .join(snapshot_counts.filter(F.col("previous").isNotNull()), "snapshot_date")
        .withColumn("previous_rows", F.col("previous.row_count"))
    )
    shift = F.col("new") / F.col("row_count") - F.col("old") / F.col("previous_rows")
    largest_change = F.min(F.struct(-F.abs(shift), "value", shift.alias("shift")))
    return paired_counts.groupBy(
        "snapshot_date", "column_name", "previous_rows", "row_count"
    ).agg(
        (F.sum(F.abs(shift)) / 2).alias("drift"),
        largest_change.value.alias("top_value"),
        largest_change.shift.alias("top_shift"),
    )


def _magnitude_bucket(raw_amount: Column) -> Column:
    amount = parse_money(raw_amount)
    return (
        F.when(amount > 0, F.concat(F.lit("1e"), F.floor(F.log10(amount))))
        .when(amount <= 0, "not positive")
        .when(raw_amount.isNotNull(), "unreadable")
    )

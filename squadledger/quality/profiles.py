"""Per-snapshot data profiling: column statistics, money formats and delivery latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.csv_text import is_blank
from squadledger.functions.money import parse_money
from squadledger.functions.utc import (
    MICROS_PER_SECOND,
    floor_divide,
    micros_since_midnight,
)
from squadledger.operators.counts import count_column_values
from squadledger.operators.quantiles import nearest_rank, rank_histogram
from squadledger.players import LATE_AFTER_SECONDS, MONEY_COLUMNS, PLAYER_COLUMNS


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, max length and mode per snapshot and column."""
    text, count = F.col("text"), F.col("count")
    value_counts = count_column_values(feed, "snapshot_date", PLAYER_COLUMNS)
    return value_counts.groupBy("snapshot_date", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(text.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_blank(text), count).otherwise(0)).alias("blank_count"),
        F.count(text).alias("distinct_count"),
        F.max(F.length(text)).alias("max_length"),
        _most_frequent_text().alias("top_value"),
        F.max(F.when(text.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def audit_money(feed: DataFrame) -> DataFrame:
    """Summarize the formats in each snapshot's money columns, including unparseable values.

    Values are counted first, so parsing runs once per distinct string rather than once per row.
    """
    text, amount = F.col("text"), F.col("amount")
    money_form = (
        F.when(text.isNull(), "missing")
        .when(amount.isNull(), "unreadable")
        .when(text.endswith("M"), "millions")
        .when(text.endswith("K"), "thousands")
        .otherwise("plain")
    )
    value_counts = count_column_values(feed, "snapshot_date", MONEY_COLUMNS)
    parsed = value_counts.withColumn("amount", parse_money(text))
    return parsed.groupBy(
        "snapshot_date", "column_name", money_form.alias("money_form")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count(text).alias("spellings"),
        _most_frequent_text().alias("top_spelling"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )


def delivery_report(feed: DataFrame) -> DataFrame:
    """Report arrival delays and redeliveries per snapshot, to show when a load can safely run.

    A record is a distinct raw player row in a snapshot. Its delay is measured in whole seconds
    from the start of the snapshot date to its first arrival. Percentiles are exact.
    """
    delay_micros = micros_since_midnight(F.min("received_at"), F.col("snapshot_date"))
    records = feed.groupBy("snapshot_date", *PLAYER_COLUMNS).agg(
        floor_divide(delay_micros, MICROS_PER_SECOND).alias("delay"),
        F.count("*").alias("copies"),
        (F.min("received_at") < F.max("received_at")).alias("is_resent"),
    )
    histogram = records.groupBy("snapshot_date", "delay").agg(
        F.count("*").alias("count"),
        F.sum("copies").alias("copies"),
        F.count_if("is_resent").alias("resent"),
    )
    late_count = F.when(F.col("delay") > LATE_AFTER_SECONDS, F.col("count")).otherwise(
        0
    )
    ranked = rank_histogram(histogram, ["snapshot_date"], "delay")
    return ranked.groupBy("snapshot_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum("count").alias("record_count"),
        F.sum("resent").alias("resent_records"),
        F.sum(late_count).alias("late_records"),
        nearest_rank("delay", 50).alias("median_delay"),
        nearest_rank("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def _most_frequent_text() -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), "text")
    return F.min(F.when(F.col("text").isNotNull(), sort_key)).text

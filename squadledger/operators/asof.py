"""As-of (point-in-time) join that matches each row to the version valid at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import column, columns
from squadledger.functions.utc import day_of
from squadledger.operators.joins import broadcast_if_small
from squadledger.operators.ordering import with_successor
from squadledger.runtime.scratch import materialize


def join_as_of(
    df: DataFrame,
    time_col: str,
    versions_df: DataFrame,
    version_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Add the version with the latest ``valid_from_col`` at or before each row's ``time_col``.

    Ties resolve to the highest version, and rows that predate all versions get null. Validity
    intervals are exploded into daily buckets, which turns the range join into an equi-join that
    compares each row only with the versions for its day. ``df`` is never sorted by time.
    """
    valid_from = F.col("_since")
    valid_to = F.col("_until")
    intervals_df = with_successor(versions_df, valid_from_col, version_col).select(
        column(version_col),
        column(valid_from_col).alias("_since"),
        F.col("successor")[valid_from_col].alias("_until"),
    )
    days = F.explode(
        F.sequence(day_of(valid_from), day_of(F.coalesce(valid_to, valid_from)))
    )
    daily_versions = materialize(
        intervals_df.withColumn("_day", days), last=F.max(F.unix_date("_day"))
    )
    # The open-ended interval only has a bucket for its start day, so cap the join key at that day.
    last_day = F.date_from_unix_date(F.lit(daily_versions.measures["last"]).cast("int"))
    join_condition = (
        (F.least(day_of(column(time_col)), last_day) == F.col("_day"))
        & (valid_from <= column(time_col))
        & (valid_to.isNull() | (column(time_col) < valid_to))
    )
    joined_df = df.join(broadcast_if_small(daily_versions), join_condition, "left")
    return joined_df.select(*columns([*df.columns, version_col]))

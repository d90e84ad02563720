"""Batch cleaning: money parsing, audit timestamps and deduplication."""

from collections.abc import Iterable
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from squadledger.functions.columns import column, columns, columns_except
from squadledger.functions.money import (
    EUROS,
    MoneyFormat,
    parse_money,
    parse_money_strictly,
)
from squadledger.operators.latest import max_row_per_key

OnBadMoney = Literal["null", "raise"]
_MONEY_PARSERS = {"null": parse_money, "raise": parse_money_strictly}


def normalize_money(
    df: DataFrame,
    money_cols: Iterable[str],
    money_format: MoneyFormat = EUROS,
    on_error: OnBadMoney = "null",
) -> DataFrame:
    """Replace money columns with their amounts as doubles.

    An unparseable string becomes null, or fails the job with ``on_error="raise"``, regardless of
    the session's ANSI mode. Numeric columns are only cast to double.
    """
    if on_error not in _MONEY_PARSERS:
        raise ValueError(
            f"on_error must be one of {list(_MONEY_PARSERS)}, not {on_error!r}"
        )

    def parse_amount(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return column(name).cast("double")
        return _MONEY_PARSERS[on_error](column(name).cast("string"), money_format)

    return df.withColumns({name: parse_amount(name) for name in money_cols})


def as_utc(at: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return at.replace(tzinfo=UTC) if at.tzinfo is None else at.astimezone(UTC)


def stamp(
    df: DataFrame, col_name: str = "updated_at", at: datetime | Column | None = None
) -> DataFrame:
    """Add or replace the audit timestamp.

    ``at`` defaults to the time of this call, so every action on the result sees the same value.
    """
    timestamp = at if isinstance(at, Column) else F.lit(as_utc(at or datetime.now(UTC)))
    return df.withColumn(col_name, timestamp)


def deduplicate(
    df: DataFrame, ignore: Iterable[str] = (), count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``ignore``, treating nulls as equal.

    Keeps the row with the greatest ignored values, so reruns are deterministic. Ignored columns
    missing from ``df`` are skipped. ``count_as`` names a column for the number of occurrences.
    """
    compare_cols = columns_except(df, ignore)
    aggregates = {count_as: F.count("*")} if count_as else {}
    if compare_cols != df.columns:
        return max_row_per_key(df, compare_cols, **aggregates)
    if count_as:
        return df.groupBy(*columns(compare_cols)).agg(F.count("*").alias(count_as))
    return df.distinct()

"""Helpers for working with sets of columns whose names may come from CSV headers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating the name literally."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return column references, treating each name literally."""
    return [column(name) for name in names]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the DataFrame's column names in order, omitting those in ``excluded``."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels of true conditions in order, or return an empty string if none."""
    return F.concat_ws(
        separator, *(F.when(cond, label) for label, cond in conditions.items())
    )

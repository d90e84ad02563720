"""String comparison functions that operate on Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_TEXT_LENGTH = 100


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix, in code points."""
    matches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(matches, False), False).cast("int") - 1
    )
    return F.least(prefix_length, F.length(a))


def strip_affixes(text: Column, prefix_length: Column, suffix_length: Column) -> Column:
    """Remove the first ``prefix_length`` and last ``suffix_length`` code points from a string."""
    return F.substr(
        text, prefix_length + 1, F.length(text) - prefix_length - suffix_length
    )


def edit_distance(a: Column, b: Column, max_distance: int) -> Column:
    """Return the exact Levenshtein distance, or -1 if it exceeds ``max_distance``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so the common prefix and
    suffix are stripped from long strings first. This does not change the distance.
    """
    prefix_length = common_prefix_length(a, b)
    reversed_tails = (F.reverse(F.substr(text, prefix_length + 1)) for text in (a, b))
    suffix_length = common_prefix_length(*reversed_tails)
    stripped = (strip_affixes(text, prefix_length, suffix_length) for text in (a, b))
    return (
        F.when(a == b, 0)
        .when(F.length(a) <= _SHORT_TEXT_LENGTH, F.levenshtein(a, b, max_distance))
        .otherwise(F.levenshtein(*stripped, max_distance))
    )

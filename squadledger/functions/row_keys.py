"""Compact, collision-free row keys that reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from squadledger.functions.columns import column

_SEPARATOR, _ESCAPE, _NULL = "|", "~", "~0"


def compact_key(schema: StructType) -> list[Column]:
    """Return key expressions equivalent to grouping by every column in ``schema``.

    Spark pads every value to a multiple of eight bytes. To save space, common types are packed
    into one string using a reversible encoding, not a hash. Other columns are left unchanged.
    """
    encoded = {field.name: _to_lossless_string(field) for field in schema}
    packed_columns = [
        F.coalesce(expr, F.lit(_NULL)) for expr in encoded.values() if expr is not None
    ]
    passthrough_columns = [
        column(name) for name, expr in encoded.items() if expr is None
    ]
    return [F.concat_ws(_SEPARATOR, *packed_columns), *passthrough_columns]


def _to_lossless_string(field: StructField) -> Column | None:
    value = column(field.name)
    if field.dataType == StringType():
        for reserved_char in (_ESCAPE, _SEPARATOR):
            value = F.replace(
                value, F.lit(reserved_char), F.lit(_ESCAPE + reserved_char)
            )
        return value
    if isinstance(field.dataType, IntegralType):
        return value.cast("string")
    if isinstance(field.dataType, DoubleType):
        # Adding zero normalizes -0.0 to 0.0, so these equal values produce the same key.
        return (value + 0.0).cast("string")
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    return None

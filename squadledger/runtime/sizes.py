"""In-memory size estimates based on row values, since file sizes can be a poor proxy."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from squadledger.functions.columns import column

_BYTES_PER_FIELD = 16
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with ``byte_size``, an approximate upper bound on its size in memory."""

    rows: DataFrame
    byte_size: int


def measure(table: DataFrame | SizedTable) -> SizedTable:
    """Return the table with its estimated size. Runs a Spark job unless the size is known."""
    if isinstance(table, SizedTable):
        return table
    return SizedTable(table, table.agg(estimate_total_bytes(table.schema)).first()[0])


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression estimating the in-memory size of rows with this schema."""
    content_sizes = (
        F.zeroifnull(_content_bytes(column(field.name), field.dataType))
        for field in schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    return F.zeroifnull(
        F.sum(sum(content_sizes, F.lit(_BYTES_PER_FIELD * len(schema)).cast("bigint")))
    )


def _content_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, _VARIABLE_LENGTH_TYPES
    ):
        return F.array_size(value).cast("bigint") * _BYTES_PER_FIELD
    return F.octet_length(value.cast("string"))

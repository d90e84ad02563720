"""Pre-load validation of delivered CSV files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from squadledger.functions.columns import any_of
from squadledger.functions.csv_text import field_at, narrowest_type, place_of, read_as
from squadledger.players import CSV_FIELDS, CSV_HEADER, REQUIRED_CSV_NAMES
from squadledger.sources.csv_files import CsvFiles, missing_from_header
from squadledger.sources.store import overwrite


def check_files(
    delivery: CsvFiles,
    expected_columns: Sequence[str] = CSV_HEADER,
    required_columns: Sequence[str] = REQUIRED_CSV_NAMES,
) -> DataFrame:
    """Return each file's validation verdict, missing and extra columns, and data line count.

    Column order is ignored. A duplicate of an expected column counts as extra.
    """
    header = F.col("header")

    def is_extra(name: Column, index: Column) -> Column:
        return ~name.isin(list(expected_columns)) | (
            F.array_position(header, name) <= index
        )

    missing = missing_from_header(expected_columns)
    extra = F.filter(header, is_extra)
    verdict = (
        F.when(header.isNull(), "no_header")
        .when(F.size(missing_from_header(required_columns)) > 0, "missing_required")
        .when(F.size(missing) + F.size(extra) > 0, "schema_drift")
        .when(F.col("count").isNull(), "no_rows")
        .otherwise("ok")
    )
    line_counts = delivery.data_lines().groupBy("file").count()
    return delivery.files.join(line_counts, "file", "left").select(
        "file_id",
        verdict.alias("verdict"),
        F.concat_ws("|", missing).alias("missing_columns"),
        F.concat_ws("|", extra).alias("extra_columns"),
        F.zeroifnull("count").alias("data_lines"),
    )


def find_malformed_lines(
    delivery: CsvFiles, fields: Mapping[str, StructField] = CSV_FIELDS
) -> DataFrame:
    """Find lines a permissive read would pad, truncate or null out, with the first failed check.

    The delivery must have line numbers, as archived deliveries do.
    """
    integer_fields = {
        name: field
        for name, field in fields.items()
        if isinstance(field.dataType, IntegralType)
    }
    position_columns = {
        f"place_{i}": place_of(F.col("header"), name)
        for i, name in enumerate(integer_fields)
    }
    raw_values = [
        field_at(F.col("fields"), F.col(column)) for column in position_columns
    ]
    has_bad_integer = any_of(
        raw_value.isNotNull() & read_as(raw_value, field.dataType).isNull()
        for raw_value, field in zip(raw_values, integer_fields.values())
    )
    reason = (
        F.when(F.col("line_text") == F.col("header_text"), "repeated_header")
        .when(F.size("fields") < F.col("width"), "too_few_fields")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .when(has_bad_integer, "bad_integer")
    )
    # A plain filter would be pushed down below the split, re-splitting the line for every check.
    exploded_reason = F.explode(F.array_compact(F.array(reason)))
    lines = delivery.data_lines(width=F.size("header"), **position_columns)
    return lines.select(
        "file_id", "line_no", "line_text", exploded_reason.alias("reason")
    )


def quarantine_lines(delivery: CsvFiles, path: str) -> DataFrame:
    """Write a delivery's malformed lines to its quarantine table and return the written rows."""
    return overwrite(find_malformed_lines(delivery), path)


def infer_types(delivery: CsvFiles) -> DataFrame:
    """Return the name, non-empty value count and narrowest type of each column in each file.

    There is no sampling, so a single outlier widens the type. Repeated headers are skipped.
    """
    values = delivery.data_lines(header_copies=False).select(
        "file", F.posexplode("fields").alias("place", "text")
    )
    column_stats = (
        values.filter(F.col("text") != "")
        .groupBy("file", "place")
        .agg(
            F.count("*").alias("filled"),
            narrowest_type(F.col("text")).alias("inferred_type"),
        )
    )
    header_columns = delivery.files.select(
        "file", "file_id", F.posexplode("header").alias("place", "column_name")
    )
    return header_columns.join(column_stats, ["file", "place"], "left").select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.zeroifnull("filled").alias("filled"),
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
    )

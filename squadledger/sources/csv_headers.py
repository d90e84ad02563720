"""CSV header detection. A file's header is its first non-blank line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.csv_text import (
    is_blank,
    split_fields,
    without_byte_order_mark,
)
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import ScratchTable, materialize

# Matches an all-digit field, which is present in nearly every data line but rare in headers.
_NUMBER_FIELD = r"(?:^|,)[0-9]+(?:,|$)"


def find_headers(lines: DataFrame, position: Column) -> DataFrame:
    """Return the header text, fields and position for each ``file`` in the numbered lines."""
    numbered_lines = lines.select(
        "file", F.struct(position.alias("at"), "line_text").alias("line")
    )
    is_non_blank = ~is_blank(without_byte_order_mark(F.col("line.line_text")))
    first_lines = numbered_lines.groupBy("file").agg(
        F.min("line.at").alias("start"),
        F.min(F.when(is_non_blank, F.col("line"))).alias("first"),
    )
    text = F.col("first.line_text")
    is_file_start = F.col("first.at") == F.col("start")
    text = F.when(is_file_start, without_byte_order_mark(text)).otherwise(text)
    headers = first_lines.select(
        "file", F.col("first.at").alias("header_at"), text.alias("header_text")
    )
    return headers.withColumn("header", split_fields(F.col("header_text")))


def scan_headers(lines: DataFrame, file_listing: DataFrame) -> ScratchTable:
    """Return each listed ``file`` with its ``header_text`` and repeat count, ``header_copies``.

    ``lines`` must be an unshuffled text scan. One pass counts header-like lines by their text and
    all other lines as a single group, which needs no sort and minimal shuffling. Only files whose
    first non-blank line looks like data need a second pass.
    """
    lines = lines.withColumn("serial", F.monotonically_increasing_id())
    looks_like_header = ~F.col("line_text").rlike(_NUMBER_FIELD)
    headers = _aggregate_headers(lines, looks_like_header, file_listing)
    first_pass = materialize(headers, any_unknown=F.max("is_unknown"))
    if not first_pass.measures["any_unknown"]:
        return first_pass
    flagged_lines = join_many_to_one(lines, first_pass, ["file"])
    second_pass = _aggregate_headers(
        flagged_lines.filter("is_unknown"), F.lit(True), file_listing.limit(0)
    )
    all_headers = materialize(
        first_pass.rows.filter(~F.col("is_unknown")).union(second_pass)
    )
    first_pass.release()
    return all_headers


def _aggregate_headers(
    lines: DataFrame, is_candidate: Column, file_listing: DataFrame
) -> DataFrame:
    line_counts = (
        lines.filter(~is_blank(without_byte_order_mark(F.col("line_text"))))
        .groupBy(
            "file",
            "block_start",
            F.when(is_candidate, F.col("line_text")).alias("text"),
        )
        .agg(F.min("serial").alias("serial"), F.count("*").alias("lines"))
        .groupBy("file", "text")
        .agg(
            F.min(F.struct("block_start", "serial")).alias("at"),
            F.sum("lines").alias("lines"),
        )
    )
    first_line = F.min_by(F.struct("text", "lines"), "at")
    return (
        line_counts.unionByName(file_listing, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            first_line["text"].alias("header_text"),
            (first_line["lines"] - 1).alias("header_copies"),
            (first_line.isNotNull() & first_line["text"].isNull()).alias("is_unknown"),
        )
    )

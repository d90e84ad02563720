"""Archive CSV files as a table of numbered lines and restore them from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.functions.utc import floor_divide
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import materialize
from squadledger.sources.csv_files import with_file_path
from squadledger.sources.csv_headers import find_headers

LINES_PER_PART = 2_000_000


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows of ``file_id`` (the path), ``line_no`` and ``line_text``.

    Lines are numbered within each block and offset by the line counts of the preceding blocks,
    so a large file does not need to be sorted or moved to a single partition.
    """
    raw_lines = with_file_path(spark.read.text(path, recursiveFileLookup=True))
    lines = materialize(
        raw_lines.withColumn("serial", F.monotonically_increasing_id())
    ).rows
    blocks = lines.groupBy("file", "block_start").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("block_start"))
    offset = last_line_no - F.col("last_serial")
    offsets = blocks.select("file", "block_start", offset.alias("offset"))
    return join_many_to_one(lines, offsets, ["file", "block_start"]).select(
        F.col("file").alias("file_id"),
        (F.col("serial") + F.col("offset")).alias("line_no"),
        "line_text",
    )


def restore_files(
    archive: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived files back out as text, each under its own ``file_id=<id>`` directory.

    Large files are split into parts that each start with the header, so that no single task has
    to write the whole file.
    """
    lines = archive.withColumn("part", floor_divide(F.col("line_no"), lines_per_part))
    headers = find_headers(
        archive.withColumnRenamed("file_id", "file"), F.col("line_no")
    )
    parts = lines.select("file_id", "part").distinct()
    is_continuation = F.col("part") > floor_divide(F.col("header_at"), lines_per_part)
    repeated_headers = parts.join(
        headers, (F.col("file_id") == F.col("file")) & is_continuation
    ).select(
        "file_id",
        "part",
        F.col("header_at").alias("line_no"),
        F.col("header_text").alias("line_text"),
    )
    (
        lines.unionByName(repeated_headers)
        .repartition("part", "file_id")
        .sortWithinPartitions("part", "file_id", "line_no")
        .drop("line_no")
        .write.partitionBy("part", "file_id")
        .text(output_dir)
    )

"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes duplicates
adjacent within each range, and each text is compared in full with the previous one, so hash
collisions cannot cause false matches. The texts are shuffled once.

Each bound ends with the hash of an id, so a large duplicate group can be split across many ranges.
One text from each of those ranges is then compared again to merge the group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadledger.functions.columns import is_distinct_from
from squadledger.llm.documents import (
    WHITE_SPACE,
    select_with_text_hash,
    filter_kept_documents,
)
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import materialize
from squadledger.runtime.session import get_shuffle_partitions

# Each range bound takes about 80 bytes, so this caps their total size at about 10 MB.
_MAX_RANGES = 2**17
_SORT_PREFIX_BYTES = 24
_RANGES_PER_TASK = 3
_SAMPLES_PER_RANGE = 16


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes empty."""
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    return F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")


def find_exact_duplicates(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns one row per input row, with its id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``text_hash``.

    Texts of any length are duplicates if they are identical after :func:`normalize_whitespace`;
    null is treated as empty. Exactly one row per group is ``kept``, even if entire rows are
    duplicated: one with the smallest id, with nulls last. ``text_sha256`` is the hash of the
    normalised text. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_with_text_hash(documents_df, id_column, text_column)
    runs_df = materialize(
        _find_duplicate_runs(_with_sort_key(texts_df), _sample_range_bounds(texts_df))
    ).rows
    joined_df = join_many_to_one(
        runs_df, materialize(_merge_boundary_runs(runs_df)), ["range", "run"]
    )
    keep_id = F.coalesce("group_first", "run_first")
    return joined_df.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("opens_run") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    keep_flags_df = find_exact_duplicates(documents_df, id_column, text_column)
    return filter_kept_documents(documents_df, keep_flags_df, id_column, text_column)


def _with_sort_key(df: DataFrame) -> DataFrame:
    """Add a short ``sort_key``: a ``stem`` prefix shared by duplicates, salted with the id hash."""
    content = normalize_whitespace(F.col("text")).cast("binary")
    prefix = F.hex(F.substring("content", 1, _SORT_PREFIX_BYTES))
    return (
        df.select("id", "text_hash", content.alias("content"))
        .withColumn(
            "stem", F.concat_ws(" ", prefix, F.hex(F.xxhash64("content")), F.lit(""))
        )
        .withColumn("sort_key", F.concat("stem", F.hex(F.xxhash64("id"))))
    )


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Sample sort keys that partition the rows into ranges of roughly equal size."""
    range_count = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    sample_size = range_count * _SAMPLES_PER_RANGE
    sample_df = _with_sort_key(
        df.sample(sample_size / max(df.count(), sample_size), seed=0)
    )
    tile = F.ntile(range_count).over(Window.orderBy("sort_key"))
    tiles_df = sample_df.select("sort_key", tile.alias("tile")).filter(
        F.col("tile") > 1
    )
    return sorted(
        {key for _, key in tiles_df.groupBy("tile").agg(F.min("sort_key")).collect()}
    )


def _find_range_index(key: Column, bounds: Column, bound_count: int) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""

    def advance(acc: Column, step: Column) -> Column:
        can_advance = F.get(bounds, acc["passed"] + step - 1) <= acc["key"]
        return acc.withField(
            "passed", acc["passed"] + F.when(can_advance, step).otherwise(0)
        )

    steps = F.lit([2**power for power in range(bound_count.bit_length(), -1, -1)])
    initial_state = F.struct(key.alias("key"), F.lit(0).alias("passed"))
    return F.aggregate(steps, initial_state, advance)["passed"]


def _find_duplicate_runs(df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each range and find its runs of identical content.

    If a run may continue in another range, its first row keeps the content as ``border_content``.
    """
    bounds = F.split(F.lit(",".join(range_bounds)), ",")
    ranged_df = df.withColumn(
        "range", _find_range_index(F.col("sort_key"), bounds, len(range_bounds))
    )
    lower_bound, upper_bound = (
        F.get(bounds, F.col("range") + offset) for offset in (-1, 0)
    )
    at_boundary = lower_bound.startswith(F.col("stem")) | upper_bound.startswith(
        F.col("stem")
    )

    range_window = Window.partitionBy("range")
    content_window = range_window.orderBy(
        "content", F.col("id").asc_nulls_last(), "text_hash"
    )
    flagged_df = ranged_df.withColumns(
        {
            "opens_run": is_distinct_from(
                F.col("content"), F.lag("content").over(content_window)
            ),
            "place": F.row_number().over(content_window),
        }
    )
    hashed_df = flagged_df.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "border_content": F.when(
                F.col("opens_run") & at_boundary, F.col("content")
            ),
        }
    ).drop("content", "stem", "sort_key")
    run_id = F.max(F.when(F.col("opens_run"), F.col("place"))).over(
        range_window.orderBy("place")
    )
    run_window = Window.partitionBy("range", "run")
    return hashed_df.withColumn("run", run_id).withColumns(
        {
            "run_first": F.min("id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the full duplicate group's minimum id and size for each run at a range boundary."""
    return (
        runs_df.filter(F.col("border_content").isNotNull())
        .groupBy("border_content")
        .agg(
            F.min("run_first").alias("group_first"),
            F.sum("run_size").alias("group_size"),
            F.collect_list(F.struct("range", "run")).alias("runs"),
        )
        .select(F.inline("runs"), "group_first", "group_size")
    )

"""Lazy transformations for preparing a batch and previewing the changes a load would make."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import all_not_null, column, columns_except
from squadledger.functions.utc import start_of_day
from squadledger.operators.changes import flag_existing_rows, unseen_rows
from squadledger.operators.clean import deduplicate, normalize_money, stamp
from squadledger.operators.enrich import enrich
from squadledger.plans.spec import LoadSpec

# Stages that preserve every row, so their row counts equal the input row count.
ROW_PRESERVING_STAGES = ("read", "enriched", "stamped")


def clean(rows: DataFrame, lookup: DataFrame, spec: LoadSpec) -> DataFrame:
    """Enrich rows from the lookup table and parse the money columns. No rows are dropped."""
    enriched = enrich(
        rows, lookup, spec.lookup_on, spec.lookup_into, spec.lookup_default
    )
    return normalize_money(
        enriched, spec.money_columns, spec.money_format, spec.on_bad_money
    )


def prepare(
    rows: DataFrame, lookup: DataFrame, spec: LoadSpec, at: datetime | None = None
) -> DataFrame:
    """Clean, deduplicate and timestamp a batch. Money is parsed first, so 1M equals 1000K."""
    cleaned = clean(rows.drop(spec.stamp_column), lookup, spec)
    return stamp(deduplicate(cleaned, spec.ignore_in_duplicates), spec.stamp_column, at)


def stamp_by_snapshot(
    rows: DataFrame, spec: LoadSpec, snapshot_column: str
) -> DataFrame:
    """Replace the snapshot date with a load timestamp of 00:00:00 UTC on that date."""
    loaded_at = start_of_day(column(snapshot_column))
    return stamp(rows, spec.stamp_column, loaded_at).drop(snapshot_column)


def prepare_snapshots(
    rows: DataFrame,
    lookup: DataFrame,
    spec: LoadSpec,
    snapshot_column: str = "snapshot_date",
) -> DataFrame:
    """Prepare multiple snapshots at once, treating each as a separate batch loaded on its date."""
    timestamped = stamp_by_snapshot(clean(rows, lookup, spec), spec, snapshot_column)
    return deduplicate(timestamped, spec.ignore_in_duplicates)


def is_dropped(spec: LoadSpec) -> Column:
    """Return a predicate for rows that a load drops because their partition value is null."""
    return (
        F.lit(False)
        if spec.keep_null_partition
        else column(spec.partition_column).isNull()
    )


def is_matchable(batch: DataFrame, spec: LoadSpec) -> Column:
    """Return a predicate for rows that can match another row under the spec's null semantics.

    The partition column is exempt, because an empty value is read back from storage as null.
    """
    if spec.null_safe:
        return F.lit(True)
    return all_not_null(
        columns_except(batch, [*spec.not_compared, spec.partition_column])
    )


def new_rows(batch: DataFrame, existing: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the rows of a prepared batch that a load would append to ``existing``."""
    valid_rows = batch.filter(~is_dropped(spec))
    return unseen_rows(
        valid_rows, existing.filter(is_matchable(batch, spec)), spec.not_compared
    )


def preview_counts(
    rows: DataFrame, lookup: DataFrame, existing: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Compute the ``row_count`` per ``stage`` a load would report, in one pass without writing."""
    cleaned = clean(rows.drop(spec.stamp_column), lookup, spec)
    batch = flag_existing_rows(
        deduplicate(cleaned, spec.ignore_in_duplicates, count_as="_copies"),
        existing.filter(is_matchable(cleaned, spec)),
        columns_except(cleaned, spec.not_compared),
        into="_seen",
    )
    partition = F.coalesce(
        column(spec.partition_column).cast("string"), F.lit("")
    ).alias("partition")
    batch_counts = batch.groupBy(partition, is_dropped(spec).alias("dropped")).agg(
        F.sum("_copies").alias("read"),
        F.count("*").alias("deduplicated"),
        F.count_if(~F.col("_seen")).alias("changed"),
    )
    existing_counts = existing.groupBy(partition).agg(F.count("*").alias("existing"))

    def make_entry(stage: Column, count: Column) -> Column:
        return F.struct(stage.alias("stage"), count.alias("row_count"))

    stage_metrics = {
        **dict.fromkeys(ROW_PRESERVING_STAGES, "read"),
        "deduplicated": "deduplicated",
    }
    entries = [
        make_entry(F.lit(stage), F.col(metric))
        for stage, metric in stage_metrics.items()
    ]
    entries += [
        make_entry(
            F.concat(F.lit(f"{metric}:"), "partition"),
            F.when(~F.col("dropped"), F.col(metric)),
        )
        for metric in ("existing", "changed")
    ]
    stage_counts = batch_counts.join(existing_counts, "partition", "left").select(
        F.inline(F.array(*entries))
    )
    zero_counts = F.array(
        *(make_entry(F.lit(stage), F.lit(0)) for stage in stage_metrics)
    )
    return (
        stage_counts.filter(F.col("row_count") > 0)
        .union(rows.sparkSession.range(1).select(F.inline(zero_counts)))
        .groupBy("stage")
        .agg(F.sum("row_count").alias("row_count"))
    )

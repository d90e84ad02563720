"""SCD Type 2 player history table, updated incrementally from each new snapshot.

The table is partitioned by ``valid_to``. A snapshot can only close open versions, so an update
rewrites the open partition and adds one partition, regardless of the length of the history.
Returning players continue from their last version number. A small auxiliary departures table
stores that number, which avoids scanning closed versions.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from squadledger.functions.columns import is_distinct_from
from squadledger.history.timelines import build_version_history
from squadledger.history.versions import get_snapshot_rows
from squadledger.players import PARSED_PLAYER_SCHEMA, PLAYER_ATTRIBUTES
from squadledger.sources.run_log import run_name
from squadledger.sources.store import ParquetStore

HISTORY_SCHEMA = StructType(
    [
        *PARSED_PLAYER_SCHEMA,
        StructField("version_no", IntegerType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)
_DEPARTURES = StructType(
    [HISTORY_SCHEMA[name] for name in ("player_id", "version_no", "valid_to")]
)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the history table at ``root``."""
    return _open_history_table(spark, root).read(HISTORY_SCHEMA)


def rebuild_history(feed: DataFrame, root: str) -> None:
    """Rebuild the history table from all snapshots."""
    table = _open_history_table(feed.sparkSession, root)
    table.rebuild(build_version_history(feed))
    _get_or_create_departures_table(table)
    if latest_date := feed.agg(F.max("snapshot_date")).first()[0]:
        table.log.mark(f"snapshot-{latest_date}", "added")


def update_history(snapshot: DataFrame, root: str) -> None:
    """Apply one snapshot incrementally, producing the same table as a full rebuild.

    The latest snapshot can be reapplied, for example to include late-arriving rows. Changing an
    older snapshot requires a rebuild. After an interrupted update, the same snapshot must be
    retried before any other is accepted.
    """
    snapshot_date, max_date = snapshot.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    if snapshot_date != max_date:
        raise ValueError(
            f"one snapshot is needed, not those from {snapshot_date} to {max_date}"
        )
    if snapshot_date is None:
        return
    table = _open_history_table(snapshot.sparkSession, root)
    # Check the run log, since a snapshot with no changes cannot be detected from the table's rows.
    completed_runs = table.log.runs("added")
    run_prefix = f"snapshot-{snapshot_date}"
    if max(completed_runs, default="")[: len(run_prefix)] > run_prefix:
        raise ValueError(
            f"the history at {root} already reaches beyond {snapshot_date}"
        )
    last_started_run = max(table.log.runs("begun"), default=run_prefix)
    if last_started_run not in completed_runs and not last_started_run.startswith(
        run_prefix
    ):
        raise ValueError(
            f"{last_started_run} was stopped: add that snapshot to {root} again first"
        )
    table.finish_rewrites()
    departures = _get_or_create_departures_table(table)
    run_id = run_name(run_prefix, datetime.now(UTC))
    table.log.mark(run_id, "begun")
    open_versions = _revert_snapshot(
        table.read(HISTORY_SCHEMA, [None, snapshot_date]), snapshot_date
    )
    prior_departures = departures.read(_DEPARTURES).filter(
        F.col("valid_to") < snapshot_date
    )
    table.replace(
        _affected_versions(open_versions, prior_departures, snapshot, snapshot_date),
        [None, snapshot_date],
    )
    departures.replace(
        _find_departures(table.read(HISTORY_SCHEMA, [None, snapshot_date])),
        [snapshot_date],
    )
    table.log.mark(run_id, "added")


def _open_history_table(spark: SparkSession, root: str) -> ParquetStore:
    return ParquetStore(spark, root, "valid_to")


def _get_or_create_departures_table(table: ParquetStore) -> ParquetStore:
    """Return the departures table, deriving it from the full history if it is missing."""
    departures = ParquetStore(table.spark, f"{table.root}/_departures", "valid_to")
    if not departures.log.has("departures", "derived"):
        departures.rebuild(_find_departures(table.read(HISTORY_SCHEMA)))
        departures.log.mark("departures", "derived")
    return departures


def _find_departures(versions: DataFrame) -> DataFrame:
    """Return closed versions that are not immediately followed by another version."""
    next_start = F.lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("version_no")
    )
    flagged = versions.withColumn(
        "departs", is_distinct_from(F.col("valid_to"), next_start)
    )
    return flagged.filter("departs").select(*_DEPARTURES.names)


def _revert_snapshot(history: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the history with its latest snapshot, dated ``snapshot_date``, rolled back."""
    prior_versions = history.filter(F.col("valid_from") < snapshot_date)
    return prior_versions.withColumn(
        "valid_to", F.nullif(F.col("valid_to"), F.lit(snapshot_date))
    )


def _affected_versions(
    open_versions: DataFrame,
    prior_departures: DataFrame,
    snapshot: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Return the previously open versions, closed where needed, and the snapshot's new versions."""
    attributes = F.struct(*PLAYER_ATTRIBUTES)
    last_departures = prior_departures.groupBy("player_id").agg(
        F.max("version_no").alias("left_as")
    )
    incoming = get_snapshot_rows(snapshot).select("player_id", attributes.alias("new"))
    players = (
        open_versions.select(
            "player_id", "version_no", "valid_from", attributes.alias("old")
        )
        .join(incoming.join(last_departures, "player_id", "left"), "player_id", "full")
        .withColumn("last_no", F.coalesce("version_no", "left_as"))
    )

    def build_version(
        values: Column, version_no: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        fields = {
            "version_no": version_no,
            "valid_from": valid_from,
            "valid_to": valid_to,
        }
        return F.struct(
            values.alias("values"),
            *(value.alias(name) for name, value in fields.items()),
        )

    old = F.col("old")
    new = F.col("new")
    last_version_no = F.zeroifnull("last_no")
    has_changed = ~old.eqNullSafe(new)
    old_version = build_version(
        old, last_version_no, F.col("valid_from"), F.when(has_changed, snapshot_date)
    )
    new_version = build_version(
        F.when(has_changed, new),
        last_version_no + 1,
        F.lit(snapshot_date),
        F.lit(None).cast("date"),
    )
    return (
        players.select("player_id", F.inline(F.array(old_version, new_version)))
        .filter(F.col("values").isNotNull())
        .select("player_id", "values.*", "version_no", "valid_from", "valid_to")
    )

"""Incremental load: append the rows of a batch that are not yet in a partitioned store.

Regardless of the number of partitions, the batch is computed once, the affected partitions are
scanned once, and new rows are appended in a single write. Partition schemas and row counts come
from the store's ledger, unless something other than a load has modified the partitions.

Output files are prefixed with the run name, so a resumed load can distinguish its own partial
output from existing data and append only the rows that are still missing.
"""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import columns, columns_except
from squadledger.operators.changes import find_candidate_matches, unseen_rows
from squadledger.operators.clean import as_utc, deduplicate, stamp
from squadledger.operators.partitions import (
    Partition,
    normalize_partition_column,
    collect_partition_totals,
)
from squadledger.plans.prepare import (
    ROW_PRESERVING_STAGES,
    is_matchable,
    clean,
    is_dropped,
)
from squadledger.plans.spec import LoadSpec
from squadledger.runtime.caching import cached
from squadledger.runtime.scratch import released_afterwards
from squadledger.sources import ledger
from squadledger.sources.run_log import run_name, run_time
from squadledger.sources.store import ParquetStore, StoreMismatchError, Usage

logger = logging.getLogger(__name__)

_COPIES = "_copies"
_DROPPED = "_dropped"
_FILE = "_file"
_RERUN_PREFIX = "re"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. Appended rows are counted from its output files."""

    run: str
    rows_read: int
    rows_deduplicated: int
    rows_dropped: int
    existing: dict[Partition, int]
    appended: dict[Partition, int]
    appended_rows: DataFrame = field(repr=False, compare=False)

    @property
    def rows_appended(self) -> int:
        """The total number of appended rows across all partitions."""
        return sum(self.appended.values())

    def stage_counts(self) -> dict[str, int]:
        """Return row counts by stage, then ``existing:<partition>`` and ``changed:<partition>``."""
        return {
            **dict.fromkeys(ROW_PRESERVING_STAGES, self.rows_read),
            "deduplicated": self.rows_deduplicated,
            **{
                f"existing:{name or ''}": count for name, count in self.existing.items()
            },
            **{f"changed:{name or ''}": count for name, count in self.appended.items()},
        }


@dataclass(frozen=True)
class Batch:
    """Deduplicated rows that are ready to load, with the metrics collected during preparation."""

    rows: DataFrame
    spec: LoadSpec
    partitions: set[Partition]
    rows_read: int
    rows_deduplicated: int
    rows_dropped: int
    digest: str


@dataclass(frozen=True)
class PendingLoad:
    """A batch validated against the store's schema. Nothing is written until ``commit``."""

    store: ParquetStore
    batch: Batch
    spec: LoadSpec
    run: str

    def __post_init__(self) -> None:
        if not self.batch.partitions:
            return
        schema = self.batch.rows.schema
        allow_new_columns = self.spec.allow_new_columns
        usage = self.store.usage(self.batch.partitions)
        valid_entries = ledger.valid_entries(self.store, usage)
        for entry in valid_entries.values():
            self.store.check_types(set(entry.types), schema, allow_new_columns)
        if (
            untracked_partitions := usage.keys() - valid_entries.keys()
        ) or not valid_entries:
            self.store.check_accepts(schema, untracked_partitions, allow_new_columns)

    def commit(self) -> LoadReport:
        """Append the new rows and record the run, marking it as failed on error.

        A run that already succeeded appends nothing, even if its files were changed or deleted.
        """
        self.store.finish_rewrites()
        usage_before = self.store.usage(self.batch.partitions)
        if self.store.log.has(self.run, "succeeded"):
            return self._settle(usage_before, restarted=True)
        restarted = self.store.log.has(self.run, "started")
        with self.store.log.running(self.run) as summary:
            self.store.append(self._missing_rows(restarted), file_prefix=self.run)
            report = self._settle(usage_before, restarted)
            summary.update(report.stage_counts())
        logger.info("%s into %s: %s", self.run, self.store.root, summary)
        return report

    def _stored(self, partitions: set[Partition]) -> DataFrame:
        """Read the given partitions, flagging rows written by this run in the ``_own`` column."""
        rows = self.store.read(self.batch.rows.schema, partitions, file_name_as=_FILE)
        return rows.withColumn("_own", F.col(_FILE).startswith(f"{self.run}-")).drop(
            _FILE
        )

    def _missing_rows(self, restarted: bool) -> DataFrame:
        rows = self.batch.rows
        stored = self._stored(self.batch.partitions)
        candidates = find_candidate_matches(
            stored.filter(~F.col("_own") & is_matchable(rows, self.spec)),
            rows,
            columns_except(rows, self.spec.not_compared),
            self.batch.rows_deduplicated,
        )
        new_rows = unseen_rows(rows, candidates, self.spec.not_compared)
        if self.run.startswith(_RERUN_PREFIX):
            # Some rows of the rolled-back run may remain in files with a different prefix.
            return unseen_rows(new_rows, stored)
        # The batch is deduplicated, so its output files contain no duplicates either.
        return (
            unseen_rows(new_rows, stored.filter("_own"), has_copies=False)
            if restarted
            else new_rows
        )

    def _settle(
        self, usage_before: dict[Partition, Usage], restarted: bool
    ) -> LoadReport:
        """Count appended rows and existing rows not tracked by the ledger, then update it."""
        valid_entries = (
            {} if restarted else ledger.valid_entries(self.store, usage_before)
        )
        schema = self.batch.rows.schema
        run_counts = self.store.row_counts(
            schema, self.batch.partitions, file_prefix=self.run
        )
        untracked_counts = (
            self.store.row_counts(schema, usage_before.keys() - valid_entries.keys())
            - run_counts
        )
        existing = {
            name: entry.rows for name, entry in valid_entries.items() if entry.rows
        } | untracked_counts
        appended = {name: count for name, count in run_counts.items() if count}

        usage_after = self.store.usage(self.batch.partitions)
        if conflicts := {
            name
            for name in usage_after.keys() - appended
            if usage_after[name] != usage_before.get(name)
        }:
            raise StoreMismatchError(
                f"{conflicts} gained files that are not named after {self.run}: another job is "
                "writing, or the output committer ignores mapreduce.output.basename"
            )
        types = sorted(self.store.data_types(schema))
        # A partition with no rows from this batch may still lack the batch's new columns.
        to_record = appended if self.spec.allow_new_columns else usage_after
        row_counts = {
            name: existing.get(name, 0) + appended.get(name, 0) for name in to_record
        }
        entries = {
            name: ledger.LedgerEntry(usage_after[name], row_counts[name], types)
            for name in to_record
        }
        ledger.record(self.store, entries)
        return LoadReport(
            run=self.run,
            rows_read=self.batch.rows_read,
            rows_deduplicated=self.batch.rows_deduplicated,
            rows_dropped=self.batch.rows_dropped,
            existing=existing,
            appended=appended,
            appended_rows=self._stored(self.batch.partitions)
            .filter("_own")
            .drop("_own"),
        )


def load(
    rows: DataFrame | Batch,
    lookup: DataFrame | None,
    root: str,
    spec: LoadSpec,
    at: datetime | None = None,
) -> LoadReport:
    """Clean ``rows`` and append the new ones to the store at ``root`` with load timestamp ``at``.

    Loads are idempotent for a given batch and timestamp: a rerun resumes the load without adding
    duplicates, or reloads the batch after a rollback. ``at`` defaults to the current time, unless
    the last load of the same batch was interrupted, in which case that load is resumed.

    A :func:`prepared_batch` is already cleaned, so ``lookup`` must be ``None`` when passing one.
    """
    with released_afterwards(), begin_load(rows, lookup, root, spec, at) as pending:
        return pending.commit()


@contextmanager
def begin_load(
    rows: DataFrame | Batch,
    lookup: DataFrame | None,
    root: str,
    spec: LoadSpec,
    at: datetime | None = None,
) -> Iterator[PendingLoad]:
    """Run every :func:`load` step that can fail on bad input, leaving the commit to the caller."""
    if isinstance(rows, Batch):
        if lookup is not None or rows.spec != spec:
            raise ValueError(
                "a prepared batch keeps the lookup and spec that it was prepared with"
            )
        spark = rows.rows.sparkSession
        batch_context = nullcontext(rows)
    else:
        spark = rows.sparkSession
        batch_context = prepared_batch(rows, lookup, spec)
    store = ParquetStore(spark, root, spec.partition_column)
    with batch_context as batch:
        run_kind = f"load-{batch.digest}"
        if at is None:
            interrupted_run = store.log.stopped_run(f"*{run_kind}")
            at = run_time(interrupted_run) if interrupted_run else datetime.now(UTC)
        timestamped = replace(batch, rows=stamp(batch.rows, spec.stamp_column, at))
        yield PendingLoad(
            store,
            timestamped,
            spec,
            resolve_run_name(store, run_name(run_kind, as_utc(at))),
        )


def prepared_batch(
    rows: DataFrame, lookup: DataFrame, spec: LoadSpec
) -> AbstractContextManager[Batch]:
    """Read, clean and deduplicate ``rows`` once, for reuse by any loads within the context."""
    return open_batch(clean(rows.drop(spec.stamp_column), lookup, spec), spec)


@contextmanager
def open_batch(cleaned: DataFrame, spec: LoadSpec) -> Iterator[Batch]:
    """Deduplicate and count cleaned rows in one job, and cache them until the context exits."""
    partition_column = spec.partition_column
    normalized = cleaned.withColumns(
        {
            _DROPPED: is_dropped(spec),
            partition_column: normalize_partition_column(partition_column),
        }
    )
    with cached(
        deduplicate(normalized, spec.ignore_in_duplicates, count_as=_COPIES)
    ) as deduplicated:
        totals = collect_partition_totals(
            deduplicated,
            partition_column,
            copies=F.sum(_COPIES),
            dropped=F.count_if(_DROPPED),
            checksum=F.bit_xor(F.xxhash64(*columns(cleaned.columns))),
        )
        yield Batch(
            rows=deduplicated.filter(~F.col(_DROPPED)).drop(_DROPPED, _COPIES),
            spec=spec,
            partitions={
                name
                for name, total in totals.items()
                if total.row_count > total.dropped
            },
            rows_read=sum(total.copies for total in totals.values()),
            rows_deduplicated=sum(total.row_count for total in totals.values()),
            rows_dropped=sum(total.dropped for total in totals.values()),
            digest=f"{sum(total.checksum for total in totals.values()) % 2**64:016x}",
        )


def resolve_run_name(store: ParquetStore, run: str) -> str:
    """Return the run name to use, adding a rerun prefix if a rollback invalidated the run."""
    while store.log.has(run, "withdrawn"):
        run = _RERUN_PREFIX + run
    return run


def invalidate_loads(store: ParquetStore, load_date: date) -> None:
    """Mark successful loads as withdrawn if they may have written rows with this UTC load date."""
    loads = {
        run
        for run in store.log.runs("succeeded", "*load")
        if run_time(run).date() == load_date
    }
    for run in (loads | store.log.runs("succeeded", "*backfill")) - store.log.runs(
        "withdrawn"
    ):
        store.log.mark(run, "withdrawn")


def find_partial_loads(store: ParquetStore) -> list[str]:
    """Return the incomplete loads that left partial output in the store."""
    incomplete_runs = (
        run for run, outcome in store.log.outcomes().items() if outcome != "succeeded"
    )
    return [run for run in incomplete_runs if store.has_files_of(run)]

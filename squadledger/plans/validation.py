"""A validated load that quarantines invalid rows, with reasons, to prevent silent data loss."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.functions.columns import concat_matching_labels
from squadledger.functions.money import is_unparseable, repair_euros
from squadledger.operators.enrich import enrich
from squadledger.plans.load import LoadReport, begin_load, load
from squadledger.plans.spec import PLAYER_LOAD, LoadSpec
from squadledger.players import MONEY_COLUMNS, PLAYER_COLUMNS
from squadledger.runtime.scratch import materialize
from squadledger.sources.store import ParquetStore

logger = logging.getLogger(__name__)


class InvalidMoneyError(ValueError):
    """Raised when a strict load encounters an unparseable money value."""


@dataclass(frozen=True)
class ValidationReport:
    """The load report for valid rows, plus this run's rows read back from the quarantine table."""

    load: LoadReport
    quarantined: DataFrame
    rows_quarantined: int

    def counts(self) -> dict[str, int]:
        """Return the number of rows read, quarantined and appended."""
        return {
            "read": self.load.rows_read + self.rows_quarantined,
            "quarantined": self.rows_quarantined,
            "appended": self.load.rows_appended,
        }


def with_quarantine_reasons(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each row's failed checks, or an empty string if valid."""
    reasons = concat_matching_labels(
        {
            "bad_value": is_unparseable(F.col("market_value")),
            "bad_salary": is_unparseable(F.col("salary")),
            "null_continent": F.col("continent").isNull(),
        }
    )
    enriched = enrich(feed, mapping, "nationality", "continent")
    return enriched.select(*feed.columns, reasons.alias("reasons"))


def load_validated(
    feed: DataFrame,
    mapping: DataFrame,
    store_root: str,
    quarantine_root: str,
    load_time: datetime | None = None,
    strict: bool = False,
    spec: LoadSpec = PLAYER_LOAD,
) -> ValidationReport:
    """Load the valid feed rows and write the invalid ones to the quarantine table.

    The quarantine table is partitioned by run, so a restarted run overwrites only its own rows.
    With ``strict``, an unparseable money value fails the run before anything is written.
    """
    quarantine_store = ParquetStore(feed.sparkSession, quarantine_root, "run")
    checked_rows = with_quarantine_reasons(feed, mapping)
    invalid_rows = checked_rows.filter(F.col("reasons") != "")
    if strict and (
        sample_row := invalid_rows.filter(F.col("reasons").contains("bad_")).first()
    ):
        raise InvalidMoneyError(f"unreadable money, for instance in {sample_row}")
    valid_rows = checked_rows.filter(F.col("reasons") == "").select(*PLAYER_COLUMNS)
    with begin_load(valid_rows, mapping, store_root, spec, load_time) as pending_load:
        rows_to_quarantine = invalid_rows.withColumn("run", F.lit(pending_load.run))
        quarantine_store.overwrite_partitions(rows_to_quarantine)
        load_report = pending_load.commit()
    quarantined = quarantine_store.read(
        rows_to_quarantine.schema, [load_report.run]
    ).drop("run")
    report = ValidationReport(load_report, quarantined, quarantined.count())
    logger.info("%s: %s", load_report.run, report.counts())
    return report


def replay_quarantine(
    quarantined: DataFrame,
    mapping: DataFrame,
    store_root: str,
    load_time: datetime | None = None,
    spec: LoadSpec = PLAYER_LOAD,
) -> LoadReport:
    """Repair money values in quarantined rows and load those valid under the current mapping.

    The quarantine table is not modified. The load uses null-safe equality, so replaying the whole
    table after each mapping correction does not append duplicates.
    """
    repair_exprs = {
        name: F.coalesce(repair_euros(F.col(name)), name) for name in MONEY_COLUMNS
    }
    repaired = materialize(
        quarantined.select(*PLAYER_COLUMNS).withColumns(repair_exprs)
    )
    valid_rows = (
        with_quarantine_reasons(repaired.rows, mapping)
        .filter(F.col("reasons") == "")
        .drop("reasons")
    )
    report = load(
        valid_rows, mapping, store_root, replace(spec, null_safe=True), load_time
    )
    repaired.release()
    return report

"""Clean tabular snapshots and load them incrementally into partitioned Parquet with Spark."""

from squadledger.functions.lookup import map_lookup
from squadledger.functions.money import MoneyFormat, parse_money
from squadledger.operators.changes import unseen_rows
from squadledger.operators.clean import deduplicate, normalize_money, stamp
from squadledger.operators.enrich import enrich
from squadledger.operators.partitions import in_partitions, partition_values
from squadledger.plans.backfill import backfill
from squadledger.plans.load import LoadReport, load
from squadledger.plans.prepare import new_rows, prepare, preview_counts
from squadledger.plans.spec import (
    HEADER_NAMED_PLAYER_LOAD,
    PLAYER_LOAD,
    RERUNNABLE_PLAYER_LOAD,
    LoadSpec,
)
from squadledger.sources.store import ParquetStore, StoreMismatchError, overwrite

__all__ = [
    "HEADER_NAMED_PLAYER_LOAD",
    "PLAYER_LOAD",
    "RERUNNABLE_PLAYER_LOAD",
    "LoadReport",
    "LoadSpec",
    "MoneyFormat",
    "ParquetStore",
    "StoreMismatchError",
    "backfill",
    "deduplicate",
    "enrich",
    "in_partitions",
    "load",
    "map_lookup",
    "new_rows",
    "normalize_money",
    "overwrite",
    "parse_money",
    "partition_values",
    "prepare",
    "preview_counts",
    "stamp",
    "unseen_rows",
]

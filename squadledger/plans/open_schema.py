"""Load roster CSV files with schema evolution, handling schema drift between deliveries.

* Only the columns that the load depends on are required; other missing columns are null.
* A known alias is used when the corresponding standard column is missing.
* New columns are added to the store, with types inferred from all their values in the delivery.
  Existing rows read as null in these columns, and no file is rewritten.
* Existing columns keep their types. A value that cannot be cast becomes null, and its raw text is
  kept in the JSON column ``rescued``, so upstream format changes cause no data loss.
* Deduplication and change detection compare all columns with null-safe equality, so
  reloading a delivery appends nothing.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from squadledger.functions.columns import column
from squadledger.functions.csv_text import (
    field_at,
    narrowest_type,
    place_of,
    read_as,
    without_zero_fraction,
)
from squadledger.plans.csv_load import CsvLoadReport, report_refused, require_settings
from squadledger.plans.load import load
from squadledger.plans.spec import RERUNNABLE_PLAYER_LOAD, LoadSpec
from squadledger.players import (
    CSV_ALIASES,
    CSV_FIELDS,
    PLAYER_SCHEMA,
    REQUIRED_CSV_NAMES,
)
from squadledger.sources.csv_files import CsvFiles, missing_from_header
from squadledger.sources.lookups import read_mapping
from squadledger.sources.store import ParquetStore

logger = logging.getLogger(__name__)

OPEN_PLAYER_LOAD = replace(RERUNNABLE_PLAYER_LOAD, allow_new_columns=True)
RESCUED_COLUMN = "rescued"
MAX_COLUMNS = 1_000

_GENERATED_COLUMNS = (
    OPEN_PLAYER_LOAD.lookup_into,
    OPEN_PLAYER_LOAD.stamp_column,
    RESCUED_COLUMN,
)
_EXTRA_FIELDS_COLUMN = "_surplus"


@dataclass(frozen=True)
class OpenLoadReport(CsvLoadReport):
    """A CSV load report that includes the name and type of each added column."""

    added_columns: dict[str, str]


def load_open_csv(
    spark: SparkSession,
    source: str,
    mapping: str,
    target: str,
    at: datetime | None = None,
    spec: LoadSpec = OPEN_PLAYER_LOAD,
    aliases: Mapping[str, str] = CSV_ALIASES,
) -> OpenLoadReport:
    """Load the files at ``source`` with all their columns into the store at ``target``."""
    require_settings(source=source, mapping=mapping, target=target)
    continents = read_mapping(spark, mapping)
    has_required_columns = F.size(missing_from_header(REQUIRED_CSV_NAMES)) == 0
    csv_files = CsvFiles.at(spark, source).with_header(
        _resolve_aliases(F.col("header"), aliases)
    )

    store_schema = ParquetStore(spark, target, spec.partition_column).schema() or ()
    known_types = {field.name: field.dataType for field in PLAYER_SCHEMA}
    for field in store_schema:
        if field.name not in _GENERATED_COLUMNS:
            known_types.setdefault(field.name, field.dataType)
    raw_rows = _extract_fields(csv_files.only(has_required_columns), known_types)
    added_columns = _infer_types(
        raw_rows,
        [
            name
            for name in raw_rows.columns
            if name not in (*known_types, _EXTRA_FIELDS_COLUMN)
        ],
    )
    types = known_types | {
        name: DataType.fromDDL(ddl) for name, ddl in added_columns.items()
    }

    report = load(_cast_columns(raw_rows, types), continents, target, spec, at)
    logger.info("%s added the columns %s", report.run, added_columns)
    rejected_files = report_refused(
        csv_files.only(~has_required_columns), target, report.run
    )
    return OpenLoadReport(report, rejected_files, added_columns)


def normalize_column_names(header: Column) -> Column:
    """Map each header field to its column name in the store.

    Standard names map to the player columns. Others are converted to snake case, with a ``csv_``
    prefix if the name is reserved or empty, and a numeric suffix if it is a duplicate.
    """
    standard_names = F.create_map(
        *(
            F.lit(text)
            for name, field in CSV_FIELDS.items()
            for text in (name, field.name)
        )
    )

    def normalize_name(name: Column) -> Column:
        snake_case = F.btrim(
            F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_"), F.lit("_")
        )
        is_reserved = snake_case.isin("", *PLAYER_SCHEMA.names, *_GENERATED_COLUMNS)
        custom_name = F.when(
            is_reserved, F.concat(F.lit("csv_"), snake_case)
        ).otherwise(snake_case)
        return F.coalesce(F.try_element_at(standard_names, name), custom_name)

    names = F.transform(header, normalize_name)

    def add_duplicate_suffix(name: Column, index: Column) -> Column:
        occurrence = F.size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return F.when(occurrence > 1, F.concat_ws("__", name, occurrence)).otherwise(
            name
        )

    return F.transform(names, add_duplicate_suffix)


def _resolve_aliases(header: Column, aliases: Mapping[str, str]) -> Column:
    def resolve_alias(name: Column) -> Column:
        replacements = (
            F.when(
                (name == alias) & ~F.array_contains(header, standard_name),
                standard_name,
            )
            for alias, standard_name in aliases.items()
        )
        return F.coalesce(*replacements, name)

    return F.transform(header, resolve_alias)


def _extract_fields(csv_files: CsvFiles, known_columns: Iterable[str]) -> DataFrame:
    """Extract known and source columns as strings, plus any fields beyond the header's length."""
    renamed = csv_files.with_header(normalize_column_names(F.col("header")))
    source_columns = (
        renamed.files.select(F.explode("header")).distinct().take(MAX_COLUMNS + 1)
    )
    if len(source_columns) > MAX_COLUMNS:
        raise ValueError(
            f"over {MAX_COLUMNS} different columns: are these files without headers?"
        )
    names = list(
        dict.fromkeys([*known_columns, *sorted(name for (name,) in source_columns)])
    )
    positions = {
        f"place_{i}": place_of(F.col("header"), name) for i, name in enumerate(names)
    }
    lines = renamed.data_lines(header_copies=False, width=F.size("header"), **positions)
    extra_fields = F.array_join(
        F.slice("fields", F.col("width") + 1, F.size("fields")), ","
    )
    raw_values = (field_at(F.col("fields"), F.col(position)) for position in positions)
    return lines.select(*raw_values, F.nullif(extra_fields, F.lit(""))).toDF(
        *names, _EXTRA_FIELDS_COLUMN
    )


def _infer_types(raw_rows: DataFrame, names: list[str]) -> dict[str, str]:
    """Infer types, skipping all-null columns. Integers widen to bigint to allow for growth."""
    if not names:
        return {}
    type_exprs = (
        F.when(F.count(column(name)) > 0, narrowest_type(column(name)))
        for name in names
    )
    inferred_types = zip(names, raw_rows.agg(*type_exprs).first())
    return {
        name: "bigint" if ddl == "int" else ddl for name, ddl in inferred_types if ddl
    }


def _cast_columns(raw_rows: DataFrame, types: dict[str, DataType]) -> DataFrame:
    values = {
        name: _cast_leniently(column(name), data_type)
        for name, data_type in types.items()
    }
    failed_casts = [
        F.when(values[name].isNull(), column(name)).alias(name)
        for name, data_type in types.items()
        if data_type != StringType()
    ]
    rescued = F.to_json(
        F.struct(*failed_casts, _EXTRA_FIELDS_COLUMN), {"ignoreNullFields": "true"}
    )
    has_rescued_data = F.coalesce(
        *failed_casts, F.col(_EXTRA_FIELDS_COLUMN)
    ).isNotNull()
    return raw_rows.select(
        *(value.alias(name) for name, value in values.items()),
        F.when(has_rescued_data, rescued).alias(RESCUED_COLUMN),
    )


def _cast_leniently(raw_value: Column, data_type: DataType) -> Column:
    """Cast a string column, accepting spreadsheet-style integers such as ``27.0``."""
    if isinstance(data_type, IntegralType):
        raw_value = without_zero_fraction(raw_value)
    return read_as(raw_value, data_type)

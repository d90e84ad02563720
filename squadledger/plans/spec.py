"""Configuration for an incremental load."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from squadledger.functions.lookup import UNKNOWN
from squadledger.functions.money import EUROS, MoneyFormat
from squadledger.operators.clean import OnBadMoney
from squadledger.players import MONEY_COLUMNS


@dataclass(frozen=True, kw_only=True)
class LoadSpec:
    """Settings for cleaning a table's batches and detecting new rows.

    Attributes:
        lookup_on: The lookup key column.
        lookup_into: The output column for the lookup result.
        lookup_default: The default value for a null or unmatched key.
        partition_column: The column the store is partitioned by.
        money_columns: Columns of abbreviated amounts to parse as doubles.
        money_format: The format of those amounts.
        on_bad_money: Whether an unparseable amount becomes null or fails the load.
        stamp_column: The load timestamp column. Always excluded from comparisons.
        ignore_in_duplicates: Columns to ignore when deduplicating a batch.
        ignore_in_changes: Columns to ignore in change detection.
        null_safe: Whether to use null-safe equality when comparing with the store. If false, a
            row with a null in a compared column is appended again every time it is loaded.
        keep_null_partition: Whether rows with a null partition value are stored or dropped.
        allow_new_columns: Whether a batch may have columns that are not in the store's schema.
    """

    lookup_on: str
    lookup_into: str
    partition_column: str
    lookup_default: object = UNKNOWN
    money_columns: tuple[str, ...] = ()
    money_format: MoneyFormat = EUROS
    on_bad_money: OnBadMoney = "null"
    stamp_column: str = "updated_at"
    ignore_in_duplicates: tuple[str, ...] = ()
    ignore_in_changes: tuple[str, ...] = ()
    null_safe: bool = True
    keep_null_partition: bool = True
    allow_new_columns: bool = False

    def __post_init__(self) -> None:
        for setting in ("lookup_on", "lookup_into", "partition_column", "stamp_column"):
            if not getattr(self, setting):
                raise ValueError(f"the setting {setting} is missing")
        for setting in ("money_columns", "ignore_in_duplicates", "ignore_in_changes"):
            if isinstance(getattr(self, setting), str):
                raise ValueError(
                    f"the setting {setting} must be a list of column names"
                )
        if self.partition_column in (*self.not_compared, *self.ignore_in_duplicates):
            raise ValueError(
                f"the partition column {self.partition_column} cannot be ignored: "
                "a load compares rows only with their own partition"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build a spec from a JSON object keyed by attribute name.

        Specify ``money_format`` as ``{"symbols": ["$"], "scales": {"bn": 1000000000}}``.
        """
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if format_config := settings.get("money_format"):
            symbols = tuple(format_config["symbols"])
            scales = tuple(format_config["scales"].items())
            kwargs["money_format"] = MoneyFormat(symbols, scales)
        return cls(**kwargs)

    def rerunnable(self) -> Self:
        """Return an idempotent variant that compares null-safely and keeps the null partition."""
        return replace(self, null_safe=True, keep_null_partition=True)

    @property
    def computed_columns(self) -> tuple[str, ...]:
        """The columns derived by the load rather than copied from the source."""
        return (*self.money_columns, self.lookup_into, self.stamp_column)

    @property
    def not_compared(self) -> tuple[str, ...]:
        """The columns excluded when checking whether a row already exists in the store."""
        return (*self.ignore_in_changes, self.stamp_column)


# The roster load settings that existing stores were built with: comparisons are not null-safe,
# and players whose country maps to a null continent are dropped.
PLAYER_LOAD = LoadSpec(
    lookup_on="nationality",
    lookup_into="continent",
    partition_column="continent",
    money_columns=MONEY_COLUMNS,
    ignore_in_changes=("club",),
    null_safe=False,
    keep_null_partition=False,
)

RERUNNABLE_PLAYER_LOAD = PLAYER_LOAD.rerunnable()

# The roster load settings for stores that use the CSV header names as column names.
HEADER_NAMED_PLAYER_LOAD = replace(
    PLAYER_LOAD,
    lookup_on="Nationality",
    lookup_into="Continent",
    partition_column="Continent",
    money_columns=("Value", "Salary"),
    ignore_in_changes=("Club",),
)

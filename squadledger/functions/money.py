"""Parse and repair abbreviated money strings such as ``€12.5M`` and ``€40K``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MoneyFormat:
    """Money string format: the currency symbols to strip and the multiplier for each suffix."""

    symbols: tuple[str, ...] = ("€",)
    scales: tuple[tuple[str, int], ...] = (("M", 1_000_000), ("K", 1_000))


EUROS = MoneyFormat()

_THOUSANDS_COMMAS = r"^€?[1-9]\d{0,2}(?:,\d{3})++\z"

# (pattern, replacement) pairs for other unambiguous formatting errors: a euro sign mis-decoded as
# Windows-1252, whitespace or a euro sign after the suffix, and nonstandard suffixes.
_EURO_REPAIR_RULES = (
    ("â‚¬", "€"),
    (r"(?<=[KMkmB])[\s€]++\z", ""),
    (r"(?<=\d)k\z", "K"),
    (r"(?<=\d)m\z", "M"),
    (r"(?<=\d)B\z", "e9"),
)


def parse_money(text: Column, money_format: MoneyFormat = EUROS) -> Column:
    """Parse a money string as a double, returning null for null or unparseable input.

    Suffixes are case-sensitive and must end the string. The number is parsed before it is scaled,
    so ``€8.2M`` becomes 8199999.999999999. Existing stores contain these unrounded values, so
    rounding would cause change detection to flag unchanged rows.
    """
    suffix, multiplier = F.lit(""), F.lit(1.0)
    for scale_suffix, scale in reversed(money_format.scales):
        has_suffix = text.endswith(scale_suffix)
        suffix = F.when(has_suffix, scale_suffix).otherwise(suffix)
        multiplier = F.when(has_suffix, float(scale)).otherwise(multiplier)
    numeric_text = F.replace(text, suffix)
    for symbol in money_format.symbols:
        numeric_text = F.replace(numeric_text, F.lit(symbol))
    # Adding zero normalizes -0.0 to 0.0.
    return numeric_text.try_cast("double") * multiplier + 0.0


def is_unparseable(text: Column, money_format: MoneyFormat = EUROS) -> Column:
    """Return true where the string is non-null but cannot be parsed as an amount."""
    return text.isNotNull() & parse_money(text, money_format).isNull()


def parse_money_strictly(text: Column, money_format: MoneyFormat = EUROS) -> Column:
    """Parse like :func:`parse_money`, but fail the job on unparseable input."""
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable money: '"), text, F.lit("'"))
    )
    return F.coalesce(
        parse_money(text, money_format), F.when(text.isNotNull(), parse_error)
    )


def repair_euros(text: Column) -> Column:
    """Fix unambiguous formatting errors in euro amounts, leaving parseable strings unchanged.

    Return null for values that cannot be repaired, such as another currency, two suffixes or ``n/a``.
    """
    repaired = F.when(
        text.rlike(_THOUSANDS_COMMAS), F.replace(text, F.lit(","))
    ).otherwise(text)
    for pattern, replacement in _EURO_REPAIR_RULES:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return F.when(~is_unparseable(text), text).when(~is_unparseable(repaired), repaired)

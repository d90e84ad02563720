"""A size-aware set similarity join that finds sets with overlapping prefixes.

With elements sorted by ascending frequency, two similar sets share ``SUBSET_SIZE`` prefix elements.
Following Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical Guarantees", 2018),
*light* sets (short prefixes) are paired by enumerating their subsets of that size, and *heavy* sets
are paired with all others by scanning posting lists. The boundary minimises the estimated cost.

Each set has a ``label``, and sets with the same label are never paired. Within each posting list,
entries with the most common label are never joined to each other, so the cost of a large cluster
of near-duplicates that is already known to be connected is linear in its size.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadledger.operators.joins import join_many_to_many, join_many_to_one
from squadledger.runtime.scratch import materialize

SUBSET_SIZE = 2
SIGNATURE_WORDS = 4

# Storing and shuffling one subset costs about as much as scanning this many posting list entries.
_SUBSET_COST = 32
# A set's subsets are built as one array, so longer prefixes are always heavy.
_MAX_LIGHT_PREFIX_LENGTH = 256

# Bit flags for ``traits``. Two entries in a posting list are joined only if they share no flags.
_IN_MAJORITY, _LIGHT = 1, 2


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (denominator + numerator) >= total_size * numerator


def choose_prefix_boundary(histogram: Iterable[tuple[int, int, float]]) -> int:
    """Choose the maximum light prefix length from (prefix length, set count, scan cost) rows."""
    boundary, best_saving, saving = 0, 0.0, 0.0
    for length, set_count, scan_cost in sorted(histogram):
        saving += scan_cost - _SUBSET_COST * set_count * length * (length - 1) / 2
        if saving > best_saving:
            boundary, best_saving = length, saving
    return boundary


def candidate_pairs(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Return distinct candidate pairs ``a`` < ``b`` covering all similar sets with different labels.

    ``sets`` contains the reduced sets of a shingle index plus a ``label`` column. ``boundary``
    overrides the cost-based choice; it affects performance but not which similar pairs are found.
    """
    set_metadata = F.struct("set", "size", "unshared", "signature", "label").alias(
        "owner"
    )
    elements = F.inline(F.arrays_zip("prefix_keys", "prefix_reaches")).alias(
        "key", "reach"
    )
    postings = _filter_cross_label_entries(
        sets.select(set_metadata, elements), threshold
    )
    prefixes = materialize(
        postings.groupBy("owner")
        .agg(
            F.collect_list(F.struct("key", "reach", "traits")).alias("prefix"),
            F.sum(F.col("rivals").cast("double")).alias("scan_cost"),
        )
        .withColumn("length", F.size("prefix"))
        .filter(F.col("length") >= SUBSET_SIZE)
    ).rows
    if boundary is None:
        by_length = prefixes.filter(
            F.col("length") <= _MAX_LIGHT_PREFIX_LENGTH
        ).groupBy("length")
        boundary = choose_prefix_boundary(
            by_length.agg(F.count("*"), F.sum("scan_cost")).collect()
        )

    is_light = F.col("length") <= boundary
    entries = prefixes.select("owner", "length", F.inline("prefix")).select(
        "owner",
        "key",
        "reach",
        (F.col("traits") + F.when(is_light, _LIGHT).otherwise(0)).alias("traits"),
        F.lit(1).alias("elements"),
    )
    if boundary >= SUBSET_SIZE:
        subsets = prefixes.filter(is_light).select(
            "owner", F.inline(_prefix_subsets(F.col("prefix")))
        )
        subsets = _filter_cross_label_entries(
            materialize(subsets).rows, threshold
        ).drop("rivals")
        entries = entries.unionByName(
            subsets.withColumn("elements", F.lit(SUBSET_SIZE))
        )
    overlaps = (
        _self_join_entries(entries, threshold)
        .groupBy("a", "b")
        .agg(F.sum("elements").alias("n"))
    )
    return overlaps.filter(F.col("n") >= SUBSET_SIZE).select("a", "b")


def _can_be_smaller(threshold: Fraction) -> Column:
    """Check whether an entry's overlap bound (``reach``) lets it match a set at least as large."""
    return meets_jaccard_threshold(F.col("reach"), 2 * F.col("owner.size"), threshold)


def _filter_cross_label_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep entries that could match an entry with a different label.

    Adds ``traits`` (bit flags) and ``rivals`` (the number of potential matches).
    """
    smaller_size = F.when(_can_be_smaller(threshold), F.col("owner.size"))
    key_stats = (
        entries.groupBy("key", "owner.label")
        .agg(F.count("*").alias("n"), F.min(smaller_size).alias("smallest"))
        .groupBy("key")
        .agg(
            F.sum("n").alias("total"),
            F.max(F.struct("n", "label")).alias("majority"),
            F.min("smallest").alias("smallest"),
        )
        .filter((F.col("total") > F.col("majority.n")) & F.col("smallest").isNotNull())
    )
    joined = join_many_to_one(entries, materialize(key_stats), ["key"])
    can_match = meets_jaccard_threshold(
        F.col("reach"), F.col("owner.size") + F.col("smallest"), threshold
    )
    has_majority_label = F.col("owner.label") == F.col("majority.label")
    return joined.filter(can_match).select(
        *entries.columns,
        F.when(has_majority_label, _IN_MAJORITY).otherwise(0).alias("traits"),
        (
            F.col("total")
            - F.when(has_majority_label, F.col("majority.n")).otherwise(1)
        ).alias("rivals"),
    )


def _prefix_subsets(prefix: Column) -> Column:
    """Return the ``key`` and ``reach`` of every two-element subset of a prefix."""

    def build_subset(left: Column, right: Column) -> Column:
        key = F.xxhash64(
            F.least(left["key"], right["key"]), F.greatest(left["key"], right["key"])
        )
        return F.struct(
            key.alias("key"), F.least(left["reach"], right["reach"]).alias("reach")
        )

    def pair_with_preceding(element: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, index), lambda other: build_subset(element, other)
        )

    return F.flatten(F.transform(prefix, pair_with_preceding))


def _self_join_entries(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join entries by key and filter the pairs. Long posting lists are split across tasks."""
    all_flags = F.sequence(F.lit(0), F.lit(_IN_MAJORITY | _LIGHT))
    disjoint_flags = F.filter(
        all_flags, lambda flags: flags.bitwiseAND(F.col("traits")) == 0
    )
    smaller = entries.filter(_can_be_smaller(threshold)).select(
        "key",
        F.explode(disjoint_flags).alias("traits"),
        F.col("owner").alias("a"),
        "reach",
        "elements",
    )
    larger = entries.select(
        "key", "traits", F.col("owner").alias("b"), F.col("reach").alias("far")
    )
    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    # Each differing signature bit implies at least one token in the symmetric difference.
    min_difference = sum(
        (
            F.bit_count(a["signature"][word].bitwiseXOR(b["signature"][word]))
            for word in range(SIGNATURE_WORDS)
        ),
        a["unshared"] + b["unshared"],
    )
    max_overlap = F.least(
        "reach", "far", "a.size", F.shiftright(total_size - min_difference, 1)
    )
    return (
        join_many_to_many(smaller, larger, ["key", "traits"])
        .filter((a["set"] < b["set"]) & (a["label"] != b["label"]))
        .filter(meets_jaccard_threshold(max_overlap, total_size, threshold))
        .select(a["set"].alias("a"), b["set"].alias("b"), "elements")
    )

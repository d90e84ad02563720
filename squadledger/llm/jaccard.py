"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Documents with identical shingle sets form an equivalence class and enter the join once. An inverted
index reduces the sets (:mod:`shingle_index`), a size-aware join generates candidate pairs with no
false negatives (:mod:`overlap_join`), and candidates are verified by their exact overlap. Shingles
are compared by 64-bit hash, and sets by 64-bit hash and size.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadledger.llm.documents import select_with_text_hash, filter_kept_documents
from squadledger.llm.overlap_join import candidate_pairs, meets_jaccard_threshold
from squadledger.llm.shingle_index import ShingleIndex
from squadledger.operators.graph import connected_components
from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import ScratchTable, materialize, materialize_steps
from squadledger.runtime.sizes import SizedTable


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard self-join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a similarity of
    at least ``threshold``.

    The other settings only affect performance. ``boundary`` is the maximum prefix length of a light
    set, chosen by cost by default. A posting list with at least ``crowded_list`` sets is first
    compared against its most central set, and one with about ``hot_list`` sets is treated as a hot
    key and not collected in a single task. Each of the ``index_passes`` scans the texts and indexes
    a subset of the shingles, so more passes use less disk. Postings for more than ``fan_out``
    shards are routed through intermediate relays.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    boundary: int | None = None
    crowded_list: int = 16
    hot_list: int = 100_000
    index_passes: int = 2
    fan_out: int = 4_096

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and shingles need a word"
            )
        if self.index_passes < 1 or self.fan_out < 2:
            raise ValueError("the index needs at least one pass and a fan-out of two")

    @property
    def index(self) -> ShingleIndex:
        """The shingle index for these settings, with the threshold as an exact fraction."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return ShingleIndex(
            self.shingle_words,
            threshold,
            self.hot_list,
            self.index_passes,
            self.fan_out,
        )


@dataclass(frozen=True)
class JaccardLinks:
    """The full join result, without expanding identical shingle sets into document pairs.

    ``members`` has every row's id, ``n_shingles``, ``class_id`` (the smallest id with the same set)
    and ``n_links`` (the number of other rows linked to it). ``pairs`` has ``class_a`` <=
    ``class_b`` and their ``similarity`` for all linked classes.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's id, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.
    ``component_id`` is the smallest id in the component, and that document is marked ``kept``.
    Pairs already known to be connected are skipped, so a large group of near-duplicates takes
    linear time.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than
    the shingle size becomes one shingle; text that is null or has no words matches nothing.
    Duplicate rows are all returned with the same values, and null ids sort last. Other columns are
    not read, and empty input returns no rows.
    """
    rows = select_with_text_hash(documents, id_column, text_column)
    members = settings.index.members(rows)
    roots = materialize_steps(lambda: _component_roots(rows, members, settings))
    row_key = F.struct(F.col("id").isNull().alias("is_null"), "id", "text_hash")
    with_roots = join_many_to_one(members.rows, roots, ["set"]).withColumn(
        "root", F.coalesce("root", "set")
    )
    groups = with_roots.filter(F.col("size") > 0).groupBy("root")
    min_keys = groups.agg(
        F.min(row_key).alias("first"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    canonical_key = F.coalesce("first", row_key)
    return join_many_to_one(
        with_roots, materialize(min_keys.drop("n")), ["root"]
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == row_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, with all columns unchanged."""
    groups = near_duplicate_groups(documents, settings, id_column, text_column)
    return filter_kept_documents(documents, groups, id_column, text_column)


def find_jaccard_links(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardLinks:
    """Find all pairs of distinct shingle sets that meet the similarity threshold.

    Edge cases are handled as in :func:`near_duplicate_groups`. The number of links can grow
    quadratically with the size of a near-duplicate group.
    """
    rows = select_with_text_hash(documents, id_column, text_column)
    index = settings.index
    members = index.members(rows)

    def compute_links() -> DataFrame:
        sets = index.reduced_sets(rows, members)
        self_labelled = sets.rows.withColumn("label", F.col("set"))
        pairs = candidate_pairs(self_labelled, index.threshold, settings.boundary)
        return _verified(pairs, sets, index.threshold)

    by_set = members.rows.filter(F.col("size") > 0).groupBy("set")
    classes = materialize(
        by_set.agg(F.min("id").alias("class_id"), F.count("*").alias("n"))
    )
    links = _join_pair_fields(
        materialize_steps(compute_links).rows, classes, "class_id", "n"
    )
    link_counts = (
        classes.rows.select("set", "class_id", (F.col("n") - 1).alias("n"))
        .union(links.select("a", "of_a.class_id", "of_b.n"))
        .union(links.select("b", "of_b.class_id", "of_a.n"))
    )
    degrees = materialize(
        link_counts.groupBy("set", "class_id").agg(F.sum("n").alias("n_links"))
    )
    return JaccardLinks(
        members=join_many_to_one(members.rows, degrees, ["set"]).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        ),
        pairs=links.select(
            F.least("of_a.class_id", "of_b.class_id").alias("class_a"),
            F.greatest("of_a.class_id", "of_b.class_id").alias("class_b"),
            "similarity",
        ),
    )


def _component_roots(
    rows: DataFrame, members: ScratchTable, settings: JaccardSettings
) -> DataFrame:
    """Map each non-root ``set`` to its ``root``, the smallest set key in its component."""
    threshold = settings.index.threshold
    sets = settings.index.reduced_sets(rows, members)
    pivot_pairs = _pivot_pairs(sets.rows, settings.crowded_list)
    pivot_links = materialize(
        _verified(pivot_pairs, sets, threshold).select("a", "b").toDF("set", "pivot")
    )
    labelled = join_many_to_one(sets.rows, pivot_links, ["set"]).withColumn(
        "label", F.coalesce("pivot", "set")
    )
    links = _verified(
        candidate_pairs(labelled, threshold, settings.boundary), sets, threshold
    )
    return connected_components(pivot_links.rows.union(links.select("a", "b"))).toDF(
        "set", "root"
    )


def _pivot_pairs(sets: DataFrame, crowded_list: int) -> DataFrame:
    """Pair each set ``a`` with the most central set ``b`` across its posting lists.

    Only posting lists with at least ``crowded_list`` sets are considered.
    """
    pivot_rank = F.struct("centrality", "set").alias("pivot")
    postings = sets.select("set", pivot_rank, F.explode("prefix_keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.max("pivot").alias("pivot"), F.count("*").alias("n")
    )
    frequent_keys = materialize(key_stats.filter(F.col("n") >= crowded_list))
    candidates = join_many_to_one(
        postings.drop("pivot"), frequent_keys, ["key"]
    ).dropna(subset="n")
    pairs = candidates.groupBy(F.col("set").alias("a")).agg(
        F.max("pivot")["set"].alias("b")
    )
    return pairs.filter(F.col("a") != F.col("b"))


def _verified(pairs: DataFrame, sets: ScratchTable, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a``, ``b`` that meet the threshold, with their exact ``similarity``."""
    joined = _join_pair_fields(
        materialize(pairs).rows, sets, "size", "tokens", "weights"
    )
    map_a, map_b = (
        F.map_from_arrays(f"{side}.tokens", f"{side}.weights")
        for side in ("of_a", "of_b")
    )
    shared = F.map_zip_with(
        map_a, map_b, lambda _, x, y: F.least(F.zeroifnull(x), F.zeroifnull(y))
    )
    overlap = F.aggregate(
        F.map_values(shared), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    overlaps = joined.select(
        "a",
        "b",
        overlap.alias("overlap"),
        (F.col("of_a.size") + F.col("of_b.size")).alias("total"),
    )
    similarity = F.col("overlap") / (F.col("total") - F.col("overlap"))
    matches = overlaps.filter(
        meets_jaccard_threshold(F.col("overlap"), F.col("total"), threshold)
    )
    return matches.select("a", "b", similarity.alias("similarity"))


def _join_pair_fields(
    pairs: DataFrame, set_table: SizedTable, *fields: str
) -> DataFrame:
    """Add the fields of sets ``a`` and ``b`` as the structs ``of_a`` and ``of_b``."""
    joined = pairs
    for side in ("a", "b"):
        lookup = set_table.rows.select(
            F.col("set").alias(side), F.struct(*fields).alias(f"of_{side}")
        )
        joined = join_many_to_one(
            joined, SizedTable(lookup, set_table.byte_size), [side], pairs
        )
    return joined

"""Tests for lookup enrichment using joins and column expressions."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadledger.functions.lookup import MAX_INLINE_ENTRIES, map_lookup
from squadledger.operators.enrich import enrich
from squadledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_many_to_many,
    join_many_to_one,
)
from tests.helpers import (
    CONTINENTS,
    row_multiset,
    make_df,
    largest_task_share,
    mapping,
    get_physical_plan,
)

EXPECTED_CONTINENTS = CONTINENTS | dict.fromkeys(
    ["portugal", "Portugal ", "Co\N{COMBINING CIRCUMFLEX ACCENT}te d'Ivoire", "", None],
    "Unknown",
)


@pytest.fixture
def countries(spark):
    return make_df(
        spark, "`born.in` string", [(country,) for country in EXPECTED_CONTINENTS] * 2
    )


@pytest.mark.usefixtures("either_size")
def test_enrich_matches_keys_exactly_and_preserves_null_values(spark, countries):
    enriched_df = enrich(countries, mapping(spark), "born.in", "continent")
    assert row_multiset(enriched_df) == dict.fromkeys(EXPECTED_CONTINENTS.items(), 2)


@pytest.mark.parametrize("pairs", [CONTINENTS, {}, {"Atlantis": None}])
def test_map_lookup_matches_join_result(spark, countries, pairs):
    lookup_df = make_df(spark, "key string, value string", pairs.items())
    inline_df = countries.withColumn("continent", map_lookup(F.col("`born.in`"), pairs))
    assert row_multiset(inline_df) == row_multiset(
        enrich(countries, lookup_df, "born.in", "continent")
    )


def test_map_lookup_rejects_oversized_mapping(spark):
    with pytest.raises(ValueError, match="use enrich"):
        map_lookup(F.col("key"), {str(i): "x" for i in range(MAX_INLINE_ENTRIES + 1)})


def test_duplicate_lookup_rows_and_null_keys_do_not_fan_out(spark, countries):
    pairs = [("Portugal", "Europe"), ("Portugal", "Europe"), (None, "A"), (None, "B")]
    enriched_df = enrich(
        countries, make_df(spark, "k string, v string", pairs), "born.in", "continent"
    )
    assert row_multiset(enriched_df, "continent") == {
        "Europe": 2,
        "Unknown": 2 * len(EXPECTED_CONTINENTS) - 2,
    }


@pytest.mark.parametrize("other", ["Iberia", None])
def test_enrich_raises_on_conflicting_lookup_values(spark, countries, other):
    lookup_df = make_df(
        spark, "k string, v string", [("Portugal", "Europe"), ("Portugal", other)]
    )
    with pytest.raises(PySparkException, match="conflicting values for Portugal"):
        enrich(countries, lookup_df, "born.in", "continent").collect()


def test_enrich_replaces_existing_column_in_place(spark):
    df = make_df(spark, "continent string, country string", [("Old", "Portugal")])
    assert row_multiset(enrich(df, mapping(spark), "country", "continent")) == {
        ("Europe", "Portugal"): 1
    }


def test_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_join_plan(value: str) -> str:
        lookup_df = spark.range(2).withColumn("value", F.lit(value))
        return get_physical_plan(
            join_many_to_one(spark.range(5_000), lookup_df, ["id"])
        )

    assert "Broadcast" in get_join_plan("short")
    assert "Broadcast" not in get_join_plan("long" * 500)


@pytest.mark.usefixtures("as_if_large", "wide_shuffles")
@pytest.mark.parametrize("hot_key", [7, None])
def test_many_to_one_join_distributes_hot_key_across_tasks(spark, hot_key):
    key_col = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=16).select(key_col.alias("id"))
    lookup_df = spark.range(20_000).withColumn("double", F.col("id") * 2)
    joined_df = join_many_to_one(skewed_df, lookup_df, ["id"])
    keys = [hot_key if i % 3 == 0 else i for i in range(30_000)]
    value_by_key = {i: 2 * i for i in range(20_000)}
    assert row_multiset(joined_df) == Counter(
        (key, value_by_key.get(key)) for key in keys
    )
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.usefixtures("either_size")
def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(3_000).withColumn("key", F.greatest("id", F.lit(1_999)))
    joined_df = join_many_to_many(
        skewed_df.toDF("a", "key"), skewed_df.toDF("b", "key"), ["key"]
    )
    expected_sum = sum(range(2_000)) ** 2 + sum(i * i for i in range(2_000, 3_000))
    totals = joined_df.agg(F.count("*"), F.sum(F.col("a") * F.col("b"))).first()
    assert totals == (2_000**2 + 1_000, expected_sum)
    assert largest_task_share(joined_df.filter(F.col("a") == 0)) < 0.25


@pytest.mark.parametrize(
    ("key_type", "keys"), [("double", [1.7, 19.0]), ("string", ["01", "19"])]
)
def test_join_keys_of_different_types_match_only_when_equal(spark, key_type, keys):
    lookup_df = make_df(
        spark, f"key {key_type}, value string", [(key, "found") for key in keys]
    )
    enriched_df = enrich(
        make_df(spark, "no int", [(1,), (19,)]), lookup_df, "no", "value"
    )
    assert row_multiset(enriched_df) == {(1, "Unknown"): 1, (19, "found"): 1}

"""Verify that grouping by a compact key is equivalent to grouping by its source columns."""

from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from squadledger.functions.row_keys import compact_key
from tests.helpers import row_multiset, make_df

# Chosen to resemble the delimiters and markers used in the key encoding.
TEXTS = [
    None,
    "",
    " ",
    "|",
    "||",
    "~",
    "~~",
    "~|",
    "|~",
    "~0",
    "0",
    "a",
    "a|",
    "|a",
    "A",
    "é",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    8.2e6,
    8199999.999999999,
    5e-324,
]
# DST ends in Berlin, so the same local time occurs again an hour later.
DST_OVERLAP_TIMESTAMP = datetime(2024, 10, 27, 0, 30, tzinfo=UTC)
TIMESTAMPS = [
    None,
    DST_OVERLAP_TIMESTAMP,
    DST_OVERLAP_TIMESTAMP + timedelta(hours=1),
    DST_OVERLAP_TIMESTAMP + timedelta(microseconds=1),
]
VALUES_BY_TYPE = {
    "string": TEXTS,
    "double": AMOUNTS,
    "timestamp": TIMESTAMPS,
    "bigint": [None, 0, 1, 11, -1, 2**53, 2**53 + 1],
    "array<string>": [None, [], [None], ["null"], ["a", "b"], ["a, b"]],
}


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_compact_key_grouping_matches_column_grouping(spark, configure, kind):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    pairs = list(product(VALUES_BY_TYPE[kind], repeat=2)) * 2
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    df = make_df(spark, f"number int, `a.b` {kind}, c {kind}", rows)

    def collect_groups(*key_columns):
        members = F.sort_array(F.collect_list("number")).cast("string").alias("members")
        return row_multiset(df.groupBy(*key_columns).agg(members), "members")

    assert collect_groups(*compact_key(df.drop("number").schema)) == collect_groups(
        "`a.b`", "c"
    )

"""Source and storage schemas for the football roster."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PLAYER_SCHEMA = StructType(
    [
        StructField("player_id", LongType()),
        StructField("player_name", StringType()),
        StructField("age", IntegerType()),
        StructField("nationality", StringType()),
        StructField("score", IntegerType()),
        StructField("club", StringType()),
        StructField("market_value", StringType()),
        StructField("salary", StringType()),
    ]
)
PLAYER_COLUMNS = tuple(PLAYER_SCHEMA.names)
PLAYER_ATTRIBUTES = PLAYER_COLUMNS[1:]
MONEY_COLUMNS = ("market_value", "salary")

# The source CSV header name for each player column.
CSV_HEADER = (
    "ID",
    "Name",
    "Age",
    "Nationality",
    "Skill Score",
    "Club",
    "Value",
    "Salary",
)
CSV_FIELDS = dict(zip(CSV_HEADER, PLAYER_SCHEMA))
REQUIRED_CSV_NAMES = ("Nationality", "Value", "Salary")

# Aliases that sources use for standard columns. Only loads with an open schema accept them.
CSV_ALIASES = {"Wage": "Salary"}

FEED_SCHEMA = StructType(
    [
        *PLAYER_SCHEMA,
        StructField("snapshot_date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)

PARSED_PLAYER_SCHEMA = StructType(
    [
        StructField(field.name, DoubleType()) if field.name in MONEY_COLUMNS else field
        for field in PLAYER_SCHEMA
    ]
)

STORE_SCHEMA = StructType(
    [
        *PARSED_PLAYER_SCHEMA,
        StructField("continent", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

# A row is late when it arrives more than three days after the start of its snapshot date.
LATE_AFTER_SECONDS = 3 * 24 * 3600

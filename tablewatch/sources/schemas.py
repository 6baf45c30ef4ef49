"""Typed schemas of the tables the monitors own or read.

Counts are 64-bit: a daily count can pass 2^31 rows on a large table.
Stored timestamps carry no time zone, so they are ``timestamp_ntz``.
"""

from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("condition_column", T.StringType()),
        T.StructField("last_updated", T.DateType()),
    ]
)

COUNT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("condition_date", T.DateType()),
        T.StructField("month", T.StringType()),
    ]
)

RULE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("condition_ratio", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)

RULE_SET_SCHEMA = T.StructType(
    [
        T.StructField("qualified_name", T.StringType()),
        T.StructField("predicate", T.StringType()),
    ]
)

SALE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ACTIVITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("party_id", T.LongType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

MEMBER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("is_verified", T.BooleanType()),
        T.StructField("category", T.StringType()),
        T.StructField("updated_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
    ]
)

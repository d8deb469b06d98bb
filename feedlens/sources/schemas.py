"""Declared schemas of the two event logs and the experiment register.

User attributes are copied onto every log row as they were at the time of the
action; ``time`` is a UTC timestamp at one-second resolution.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("post_id", T.LongType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("time", T.TimestampType(), False),
        T.StructField("gender", T.IntegerType(), False),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("os", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("exp_group", T.IntegerType(), False),
    ]
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("receiver_id", T.LongType(), True),
        T.StructField("time", T.TimestampType(), False),
        T.StructField("gender", T.IntegerType(), False),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("os", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("exp_group", T.IntegerType(), False),
    ]
)

AB_TESTS = T.StructType(
    [
        T.StructField("test_id", T.LongType(), False),
        T.StructField("test_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("control_group", T.IntegerType(), False),
        T.StructField("target_group", T.IntegerType(), False),
        T.StructField("start_time", T.TimestampType(), False),
        T.StructField("end_time", T.TimestampType(), False),
        T.StructField("metric", T.StringType(), False),
    ]
)

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "ab_tests": AB_TESTS,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file sources read it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

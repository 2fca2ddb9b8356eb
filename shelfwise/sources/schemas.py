"""Declared schemas of the input tables.

Timestamps carry no time zone: they are local library time, so they are read as
``timestamp_ntz`` and never shifted by the session time zone.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AUTHORS = StructType(
    [
        StructField("author_id", LongType()),
        StructField("author_name", StringType()),
    ]
)

BOOKS = StructType(
    [
        StructField("book_id", LongType()),
        StructField("title", StringType()),
        StructField("author_id", LongType()),
        StructField("available", IntegerType()),
        StructField("published_year", IntegerType()),
    ]
)

MEMBERS = StructType(
    [
        StructField("member_id", LongType()),
        StructField("member_name", StringType()),
        StructField("email", StringType()),
        StructField("category", StringType()),
        StructField("joined_on", DateType()),
    ]
)

LOANS = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("member_id", LongType()),
        StructField("book_id", LongType()),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

LOAN_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("loan_id", LongType()),
        StructField("member_id", LongType()),
        StructField("book_id", LongType()),
        StructField("kind", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("recorded_at", TimestampNTZType()),
        StructField("branch", StringType()),
    ]
)

MEMBER_UPDATES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("member_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("member_name", StringType()),
        StructField("email", StringType()),
        StructField("category", StringType()),
    ]
)

SCHEMAS = {
    "authors": AUTHORS,
    "books": BOOKS,
    "members": MEMBERS,
    "loans": LOANS,
    "loan_events": LOAN_EVENTS,
    "member_updates": MEMBER_UPDATES,
}

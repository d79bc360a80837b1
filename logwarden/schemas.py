"""Declared schemas of the security log store.

Ids are 64-bit, times are UTC instants (``TimestampType``) and audit details stay
JSON text, parsed on demand.  Every reader and writer in the library casts to
these types so that tables written by different jobs line up column for column.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

AUTH_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("ip_address", T.StringType(), False),
        T.StructField("user_agent", T.StringType(), True),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("ip_address", T.StringType(), False),
        T.StructField("method", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("latency_ms", T.IntegerType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

AUDIT_LOG = T.StructType(
    [
        T.StructField("audit_id", T.LongType(), False),
        T.StructField("actor_id", T.LongType(), True),
        T.StructField("action", T.StringType(), False),
        T.StructField("target_type", T.StringType(), True),
        T.StructField("target_id", T.StringType(), True),
        T.StructField("details", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

LOGIN_REVIEWS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("confirmed", T.BooleanType(), True),
    ]
)

# The four tables of the store, in load order (the dimension first).
SECURITY_TABLES = {
    "users": USERS,
    "auth_events": AUTH_EVENTS,
    "api_requests": API_REQUESTS,
    "audit_log": AUDIT_LOG,
}

ALL_TABLES = {**SECURITY_TABLES, "transactions": TRANSACTIONS}

# The three append-only logs, with their id and time columns.
LOG_KEYS = {
    "auth_events": "event_id",
    "api_requests": "request_id",
    "audit_log": "audit_id",
}

ID_COLUMN = {
    "users": "user_id",
    "auth_events": "event_id",
    "api_requests": "request_id",
    "audit_log": "audit_id",
    "transactions": "transaction_id",
}

TIME_COLUMN = {
    "users": "created_at",
    "auth_events": "event_time",
    "api_requests": "event_time",
    "audit_log": "event_time",
    "transactions": "created_at",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(ALL_TABLES)}") from None


def columns(**types: str) -> T.StructType:
    """A schema of nullable columns, each with the name of a simple type (``long``, ``string``, ``timestamp``, ...)."""
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema

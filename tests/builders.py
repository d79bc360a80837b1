"""Small hand-built tables for unit tests, in the declared schemas.

Every id, address, agent and account here is made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

from logwarden import schemas

T0 = datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc)
AS_OF = T0 + timedelta(minutes=1)


def at(minutes: float = 0, **kw) -> datetime:
    return T0 + timedelta(minutes=minutes, **kw)


def _loose(schema):
    """The declared schema with every column nullable, so tests can plant NULLs."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def users(spark, rows):
    return spark.createDataFrame(rows, _loose(schemas.USERS))


def auth(spark, rows):
    """rows: (event_id, user_id, ip, agent, type, success, time)."""
    return spark.createDataFrame(rows, _loose(schemas.AUTH_EVENTS))


def api(spark, rows):
    """rows: (request_id, user_id, ip, method, path, status, latency, time)."""
    return spark.createDataFrame(rows, _loose(schemas.API_REQUESTS))


def audit(spark, rows):
    """rows: (audit_id, actor_id, action, target_type, target_id, details, time)."""
    return spark.createDataFrame(rows, _loose(schemas.AUDIT_LOG))


def transactions(spark, rows):
    return spark.createDataFrame(rows, _loose(schemas.TRANSACTIONS))


def failures(start_id, user, ip, n, minutes=0.0, success=False, kind="login"):
    return [(start_id + i, user, ip, "agent-a", kind, success, at(minutes)) for i in range(n)]


def requests(start_id, user, ip, n, path="/x", status=200, latency=100, minutes=0.0):
    return [(start_id + i, user, ip, "GET", path, status, latency, at(minutes)) for i in range(n)]

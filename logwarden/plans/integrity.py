"""Declared constraints of the store, checked in Spark.

The tables carry no enforced keys, so these checks are the enforcement: primary
keys, the unique email, not-null columns, references to ``users`` and JSON
validity of audit details.  Every check is an aggregation: keys are counted per
value (map-side combined, so a hot key costs one partial row per task), and
references are checked on distinct values before meeting ``users``.
"""

from __future__ import annotations

import os
import uuid

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.json_fields import integer_member, is_json_object, is_valid_json, number_member, parsed, string_member
from logwarden.schemas import ID_COLUMN
from logwarden.session import checkpoint_dir

# The declared constraints, as (table, constraint, column), in report order.
CONSTRAINTS: tuple[tuple[str, str, str], ...] = (
    ("users", "primary_key", "user_id"),
    ("users", "unique", "email"),
    ("users", "not_null", "email"),
    ("auth_events", "primary_key", "event_id"),
    ("auth_events", "not_null", "ip_address"),
    ("auth_events", "not_null", "event_type"),
    ("auth_events", "foreign_key", "user_id"),
    ("api_requests", "primary_key", "request_id"),
    ("api_requests", "not_null", "ip_address"),
    ("api_requests", "foreign_key", "user_id"),
    ("audit_log", "primary_key", "audit_id"),
    ("audit_log", "not_null", "action"),
    ("audit_log", "foreign_key", "actor_id"),
    ("audit_log", "json", "details"),
)

RESULT_COLUMNS = ("table", "constraint", "column", "violations")


def _labelled(count: DataFrame, table: str, constraint: str, column: str) -> DataFrame:
    return count.select(
        F.lit(table).alias("table"),
        F.lit(constraint).alias("constraint"),
        F.lit(column).alias("column"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def _duplicate_rows(df: DataFrame, column: str, null_counts: bool) -> DataFrame:
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    bad = (F.col("n") > 1) & F.col(column).isNotNull()
    if null_counts:
        bad = bad | F.col(column).isNull()
    return per_value.agg(F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("violations"))


def _orphan_rows(df: DataFrame, column: str, users: DataFrame) -> DataFrame:
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = users.select(F.col("user_id").alias(column)).where(F.col(column).isNotNull()).distinct()
    return per_value.join(known, column, "left_anti").agg(F.sum("n").alias("violations"))


def _row_checks(df: DataFrame, table: str) -> DataFrame:
    """One row holding every row-level check of ``table`` (NULLs and JSON), in one pass."""
    counts = []
    for tname, constraint, column in CONSTRAINTS:
        if tname != table:
            continue
        if constraint == "not_null":
            counts.append(F.count_if(F.col(column).isNull()).alias(f"not_null:{column}"))
        elif constraint == "json":
            counts.append(F.count_if(~is_valid_json(column)).alias(f"json:{column}"))
    return df.agg(*counts) if counts else None


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with the number of rows breaking it (zeros included).

    Row-level checks (not-null, JSON) of a table share one aggregation; key
    checks count per value; references are checked on distinct values.
    """
    users = tables["users"]
    row_checks = {t: _row_checks(tables[t], t) for t in ("users", "auth_events", "api_requests", "audit_log")}
    parts = []
    for table, constraint, column in CONSTRAINTS:
        df = tables[table]
        if constraint == "primary_key":
            count = _duplicate_rows(df, column, null_counts=True)
        elif constraint == "unique":
            count = _duplicate_rows(df, column, null_counts=False)
        elif constraint == "foreign_key":
            count = _orphan_rows(df, column, users)
        else:
            count = row_checks[table].select(F.col(f"`{constraint}:{column}`").alias("violations"))
        parts.append(_labelled(count, table, constraint, column))
    return reduce(DataFrame.unionByName, parts)


# As many values are sent to every task; more are joined by a shuffle.
BROADCAST_VALUES = 500_000


def _few(values: DataFrame) -> tuple[DataFrame, bool]:
    """``values``, computed once, and whether they are few enough to send to every task."""
    checkpoint_dir(values.sparkSession)
    values = values.checkpoint()
    return values, values.count() <= BROADCAST_VALUES


def _distinct_rows(df: DataFrame, key: str, shared: str) -> DataFrame:
    """The distinct rows of ``df``, with ``shared``: whether another of them has the same ``key``.

    Rows can only be equal, or share a key, where the key repeats. Keys are therefore counted
    first. Where few repeat, all other rows stay where they are; where many do, rows move once,
    to meet the repeated keys.
    """
    known = F.col(key).isNotNull()
    repeated, few = _few(df.where(known).groupBy(key).count().where("count > 1").select(key))
    if few:
        repeated = F.broadcast(repeated)
    keyed = df.where(known)
    close = keyed.join(repeated, key, "left_semi").select(*df.columns).unionByName(df.where(~known)).distinct()
    # Count per key with a map-side combined aggregate and join the
    # counts back; adaptive skew handling splits a hot key's rows.
    counts = close.where(known).groupBy(key).agg((F.count(F.lit(1)) > 1).alias(shared))
    close = close.join(counts, key, "left").select(*df.columns, F.coalesce(F.col(shared), F.lit(False)).alias(shared))
    alone = keyed.join(repeated, key, "left_anti")
    return alone.select(*df.columns, F.lit(False).alias(shared)).unionByName(close)


def _with_orphans(rows: DataFrame, df: DataFrame, column: str, users: DataFrame, flag: str) -> DataFrame:
    """``rows`` of the table ``df`` with ``flag``, true where ``column`` names no account."""
    accounts = users.select(F.col("user_id").alias(column)).where(F.col(column).isNotNull())
    orphans, few = _few(df.select(column).where(F.col(column).isNotNull()).distinct().join(accounts, column, "left_anti"))
    if few:
        return rows.join(F.broadcast(orphans.withColumn(flag, F.lit(True))), column, "left")
    # Rows without an account get keys of their own, which match nothing and spread over all tasks.
    alone = F.concat(F.lit("none:"), F.xxhash64(*df.columns).cast("string"))
    keyed = rows.withColumn("_ref", F.coalesce(F.col(column).cast("string"), alone))
    return keyed.join(orphans.select(F.col(column).cast("string").alias("_ref"), F.lit(True).alias(flag)), "_ref", "left").drop("_ref")


def _failed_checks(df: DataFrame, table: str, users: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with an array of failed (constraint, column) checks."""
    checks: list[Column] = []

    def check(constraint: str, column: str, failed: Column) -> None:
        checks.append(
            F.when(F.coalesce(failed, F.lit(False)), F.struct(F.lit(constraint).alias("reason"), F.lit(column).alias("column")))
        )

    out = _distinct_rows(df, ID_COLUMN[table], "_shared")
    for tname, constraint, column in CONSTRAINTS:
        if tname != table:
            continue
        if constraint == "primary_key":
            check(constraint, column, F.col(column).isNull() | F.col("_shared"))
        elif constraint == "unique":
            n = f"_n_{column}"
            counts = out.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(n))
            out = out.join(counts, column, "left")
            check(constraint, column, F.col(column).isNotNull() & (F.coalesce(F.col(n), F.lit(0)) > 1))
        elif constraint == "not_null":
            check(constraint, column, F.col(column).isNull())
        elif constraint == "foreign_key":
            flag = f"_orphan_{column}"
            out = _with_orphans(out, df, column, users, flag)
            check(constraint, column, F.col(flag))
        else:
            check(constraint, column, ~is_valid_json(column))
    failed = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return out.withColumn("_failed", failed)


def split_valid_rows(tables: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table: (valid rows, set-aside rows with a ``reasons`` array of (reason, column)).

    Exact repeated rows are kept once first; they are not violations.  Key
    sharing is then judged among the distinct rows.
    """
    users = tables["users"]
    out = {}
    for table in ("users", "auth_events", "api_requests", "audit_log"):
        df = tables[table]
        columns = df.columns
        checked = _failed_checks(df, table, users)
        valid = checked.where(F.size("_failed") == 0).select(*columns)
        rejected = checked.where(F.size("_failed") > 0).select(*columns, F.col("_failed").alias("reasons"))
        out[table] = (valid, rejected)
    return out


def quarantine_reasons(split: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per set-aside row and failed check: table, row_id, reason, column."""
    parts = []
    for table, (_, rejected) in split.items():
        parts.append(
            rejected.select(
                F.lit(table).alias("table"),
                F.col(ID_COLUMN[table]).cast("bigint").alias("row_id"),
                F.explode("reasons").alias("r"),
            ).select("table", "row_id", F.col("r.reason").alias("reason"), F.col("r.column").alias("column"))
        )
    return reduce(DataFrame.unionByName, parts)


def write_verdicts(spark, tables: Mapping[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Check each table once and write it once, to ``run_dir/<table>``, split by ``verdict``.

    Returns what was written: the distinct rows with ``reasons`` and the ``verdict``, valid or rejected.
    """
    users = tables["users"]
    written = {}
    for table in ("users", "auth_events", "api_requests", "audit_log"):
        df = tables[table]
        checked = _failed_checks(df, table, users)
        verdict = F.when(F.size("_failed") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
        judged = checked.select(*df.columns, F.col("_failed").alias("reasons"), verdict.alias("verdict"))
        path = os.path.join(run_dir, table)
        judged.write.mode("errorifexists").partitionBy("verdict").parquet(path)
        written[table] = spark.read.schema(judged.schema).parquet(path)
    return written


def quarantine(spark, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Store valid rows under ``out_dir/run=<id>/<table>/verdict=valid`` and
    set-aside rows, with their reasons, under ``.../verdict=rejected``.

    Each run writes a folder of its own, so a re-run never touches an earlier
    run's files.  Returns one row per set-aside row and failed check, read back
    from what was written.
    """
    written = write_verdicts(spark, tables, os.path.join(out_dir, f"run={uuid.uuid4().hex}"))
    return quarantine_reasons({table: (None, rows.where("verdict = 'rejected'").drop("verdict")) for table, rows in written.items()})


# Typed fields exposed from audit details, as (column, JSON type, Spark type).
DETAIL_FIELDS: tuple[tuple[str, str], ...] = (
    ("new_role", "string"),
    ("format", "string"),
    ("records", "integer"),
    ("currency", "string"),
    ("amount", "number"),
)

_EXTRACTORS: dict[str, Callable[[Column, str], Column]] = {
    "string": string_member,
    "integer": integer_member,
    "number": number_member,
}


def audit_details(audit: DataFrame, where: Column | None = None, fields: Sequence[tuple[str, str]] = DETAIL_FIELDS) -> DataFrame:
    """Audit rows whose details are a JSON object, with common members as typed columns.

    ``where`` filters on the extracted columns, for example
    ``F.col("new_role") == "ADMIN"``.  Rows with NULL, invalid or non-object
    details give no row.
    """
    v = parsed("details")
    with_doc = audit.select("audit_id", "action", v.alias("_doc")).where(is_json_object(F.col("_doc")))
    out = with_doc.select(
        "audit_id", "action", *[_EXTRACTORS[kind](F.col("_doc"), name).alias(name) for name, kind in fields]
    )
    return out.where(where) if where is not None else out


CONSTRAINT_VIOLATIONS_SQL = """
WITH known AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
SELECT 'users' AS "table", 'primary_key' AS "constraint", 'user_id' AS "column",
       (SELECT COUNT(*) FROM users u WHERE u.user_id IS NULL
          OR u.user_id IN (SELECT user_id FROM users GROUP BY user_id HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'users', 'unique', 'email',
       (SELECT COUNT(*) FROM users WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1))
UNION ALL SELECT 'users', 'not_null', 'email', (SELECT COUNT(*) FROM users WHERE email IS NULL)
UNION ALL SELECT 'auth_events', 'primary_key', 'event_id',
       (SELECT COUNT(*) FROM auth_events WHERE event_id IS NULL
          OR event_id IN (SELECT event_id FROM auth_events GROUP BY event_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'auth_events', 'not_null', 'ip_address', (SELECT COUNT(*) FROM auth_events WHERE ip_address IS NULL)
UNION ALL SELECT 'auth_events', 'not_null', 'event_type', (SELECT COUNT(*) FROM auth_events WHERE event_type IS NULL)
UNION ALL SELECT 'auth_events', 'foreign_key', 'user_id',
       (SELECT COUNT(*) FROM auth_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known))
UNION ALL SELECT 'api_requests', 'primary_key', 'request_id',
       (SELECT COUNT(*) FROM api_requests WHERE request_id IS NULL
          OR request_id IN (SELECT request_id FROM api_requests GROUP BY request_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'api_requests', 'not_null', 'ip_address', (SELECT COUNT(*) FROM api_requests WHERE ip_address IS NULL)
UNION ALL SELECT 'api_requests', 'foreign_key', 'user_id',
       (SELECT COUNT(*) FROM api_requests WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known))
UNION ALL SELECT 'audit_log', 'primary_key', 'audit_id',
       (SELECT COUNT(*) FROM audit_log WHERE audit_id IS NULL
          OR audit_id IN (SELECT audit_id FROM audit_log GROUP BY audit_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'audit_log', 'not_null', 'action', (SELECT COUNT(*) FROM audit_log WHERE action IS NULL)
UNION ALL SELECT 'audit_log', 'foreign_key', 'actor_id',
       (SELECT COUNT(*) FROM audit_log WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT user_id FROM known))
UNION ALL SELECT 'audit_log', 'json', 'details', (SELECT COUNT(*) FROM audit_log WHERE details IS NOT NULL AND NOT json_valid(details))
"""


# One row per set-aside row and failed check, after exact repeats are kept once.
QUARANTINE_REASONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
known AS (SELECT DISTINCT user_id FROM u WHERE user_id IS NOT NULL),
a AS (SELECT DISTINCT * FROM auth_events),
r AS (SELECT DISTINCT * FROM api_requests),
l AS (SELECT DISTINCT * FROM audit_log),
uk AS (SELECT *, COUNT(user_id) OVER (PARTITION BY user_id) AS n_id,
              COUNT(email) OVER (PARTITION BY email) AS n_email FROM u),
ak AS (SELECT *, COUNT(event_id) OVER (PARTITION BY event_id) AS n_id FROM a),
rk AS (SELECT *, COUNT(request_id) OVER (PARTITION BY request_id) AS n_id FROM r),
lk AS (SELECT *, COUNT(audit_id) OVER (PARTITION BY audit_id) AS n_id FROM l)
SELECT 'users' AS "table", user_id AS row_id, 'primary_key' AS reason, 'user_id' AS "column" FROM uk WHERE user_id IS NULL OR n_id > 1
UNION ALL SELECT 'users', user_id, 'unique', 'email' FROM uk WHERE email IS NOT NULL AND n_email > 1
UNION ALL SELECT 'users', user_id, 'not_null', 'email' FROM uk WHERE email IS NULL
UNION ALL SELECT 'auth_events', event_id, 'primary_key', 'event_id' FROM ak WHERE event_id IS NULL OR n_id > 1
UNION ALL SELECT 'auth_events', event_id, 'not_null', 'ip_address' FROM ak WHERE ip_address IS NULL
UNION ALL SELECT 'auth_events', event_id, 'not_null', 'event_type' FROM ak WHERE event_type IS NULL
UNION ALL SELECT 'auth_events', event_id, 'foreign_key', 'user_id' FROM ak WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)
UNION ALL SELECT 'api_requests', request_id, 'primary_key', 'request_id' FROM rk WHERE request_id IS NULL OR n_id > 1
UNION ALL SELECT 'api_requests', request_id, 'not_null', 'ip_address' FROM rk WHERE ip_address IS NULL
UNION ALL SELECT 'api_requests', request_id, 'foreign_key', 'user_id' FROM rk WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)
UNION ALL SELECT 'audit_log', audit_id, 'primary_key', 'audit_id' FROM lk WHERE audit_id IS NULL OR n_id > 1
UNION ALL SELECT 'audit_log', audit_id, 'not_null', 'action' FROM lk WHERE action IS NULL
UNION ALL SELECT 'audit_log', audit_id, 'foreign_key', 'actor_id' FROM lk WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT user_id FROM known)
UNION ALL SELECT 'audit_log', audit_id, 'json', 'details' FROM lk WHERE details IS NOT NULL AND NOT json_valid(details)
"""

# Per table: rows a clean-only load writes (all or nothing) and its violations.
LOAD_OUTCOME_SQL = (
    """
WITH v AS (SELECT "table", SUM(violations) AS violations FROM ("""
    + CONSTRAINT_VIOLATIONS_SQL
    + """) GROUP BY 1),
n AS (
  SELECT 'users' AS "table", COUNT(*) AS c FROM users
  UNION ALL SELECT 'auth_events', COUNT(*) FROM auth_events
  UNION ALL SELECT 'api_requests', COUNT(*) FROM api_requests
  UNION ALL SELECT 'audit_log', COUNT(*) FROM audit_log
)
SELECT v."table", CASE WHEN (SELECT SUM(violations) FROM v) = 0 THEN n.c ELSE 0 END::BIGINT AS written,
       v.violations::BIGINT AS violations
FROM v JOIN n USING ("table")
"""
)

"""Audit trail: privileged and critical actions, bursts, coverage and gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import CRITICAL_ACTIONS, PRIVILEGED_ACTIONS
from logwarden.functions.timeutil import in_window, to_instant
from logwarden.operators.gaps import sequence_gaps
from logwarden.operators.joins import anti_join_reduced, pool_by_email
from logwarden.plans.takeover import new_login_ip_pairs

AUDIT_COLUMNS = ("audit_id", "actor_id", "action", "target_type", "target_id", "details", "event_time")


def privileged_actions(
    audit: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
    actions: Sequence[str] = PRIVILEGED_ACTIONS,
) -> DataFrame:
    """Whole audit rows of the listed actions (exact text) in the window."""
    rows = in_window(audit.where(F.col("action").isin(*actions)), to_instant(as_of), lookback)
    return rows.select(*AUDIT_COLUMNS)


def critical_actions(
    audit: DataFrame,
    users: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
    actions: Sequence[str] = CRITICAL_ACTIONS,
) -> DataFrame:
    """Listed actions in the window, with the acting account's email as ``actor``."""
    rows = in_window(audit.where(F.col("action").isin(*actions)), to_instant(as_of), lookback)
    accounts = users.select(F.col("user_id").alias("actor_id"), F.col("email").alias("actor"))
    return (
        rows.join(accounts, "actor_id")
        .select("actor", "action", "target_type", "target_id", "details", "event_time")
    )


def audit_bursts(
    audit: DataFrame,
    users: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(minutes=15),
    min_actions: int = 10,
) -> DataFrame:
    """Known accounts, by email, recording many audit rows of any action in the window."""
    per_actor = (
        in_window(audit, to_instant(as_of), lookback)
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    return (
        pool_by_email(
            per_actor,
            users,
            [F.sum("n").alias("actions_15m"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")],
            user_col="actor_id",
            email_alias="actor",
        )
        .where(F.col("actions_15m") >= min_actions)
    )


def _creation_records(audit: DataFrame, target_type: str, action: str) -> DataFrame:
    return audit.where((F.col("target_type") == target_type) & (F.col("action") == action)).select(
        F.col("target_id").alias("record_key")
    )


def _keyed_records(records: DataFrame, id_col: str) -> DataFrame:
    # The audit trail names a record by its id written as plain decimal text.
    return records.withColumn("record_key", F.col(id_col).cast("string"))


def unaudited_transactions(
    transactions: DataFrame,
    audit: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
    target_type: str = "transaction",
    action: str = "transaction_created",
    id_col: str = "transaction_id",
    time_col: str = "created_at",
) -> DataFrame:
    """Recent business records with no creation record in the audit log at any time."""
    recent = in_window(transactions, to_instant(as_of), lookback, time_col).select(id_col).distinct()
    missing = anti_join_reduced(
        _keyed_records(recent, id_col), _creation_records(audit, target_type, action), ["record_key"]
    )
    return missing.select(id_col)


def audit_coverage_daily(
    transactions: DataFrame,
    audit: DataFrame,
    *,
    target_type: str = "transaction",
    action: str = "transaction_created",
    id_col: str = "transaction_id",
    time_col: str = "created_at",
) -> DataFrame:
    """Per creation day, how many records lack a creation record in the audit log."""
    records = _keyed_records(transactions.where(F.col(time_col).isNotNull()), id_col)
    covered = (
        _creation_records(audit, target_type, action)
        .where(F.col("record_key").isNotNull())
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    flagged = records.join(covered, "record_key", "left").withColumn(
        "unaudited", F.col("covered").isNull().cast("bigint")
    )
    return (
        flagged.groupBy(F.to_date(time_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("unaudited").alias("unaudited"))
        .withColumn("unaudited_share", F.col("unaudited") / F.col("records"))
    )


def audit_id_gaps(audit: DataFrame, *, id_col: str = "audit_id") -> DataFrame:
    """Inclusive ranges of audit sequence numbers missing between present ones."""
    return sequence_gaps(audit, id_col)


def critical_actions_after_new_ip(
    audit: DataFrame,
    auth: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
    actions: Sequence[str] = CRITICAL_ACTIONS,
) -> DataFrame:
    """Critical audit actions in the window by accounts that also logged in from a new address."""
    as_of = to_instant(as_of)
    new_ips = (
        new_login_ip_pairs(auth, as_of=as_of, lookback=lookback)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("actor_id"))
        .agg(F.count(F.lit(1)).alias("new_ips"))
    )
    rows = in_window(audit.where(F.col("action").isin(*actions)), as_of, lookback)
    return (
        rows.join(new_ips, "actor_id")
        .select("audit_id", "actor_id", "action", "event_time", "new_ips")
    )


PRIVILEGED_ACTIONS_SQL = """
SELECT audit_id, actor_id, action, target_type, target_id, details, event_time FROM audit_log
WHERE action IN ('role_change', 'permission_granted', 'admin_enabled', 'user_deleted', 'export_data')
  AND event_time >= {cutoff}
"""

UNAUDITED_TRANSACTIONS_SQL = """
SELECT transaction_id FROM transactions WHERE created_at >= {cutoff}
EXCEPT
SELECT TRY_CAST(target_id AS BIGINT) FROM audit_log
WHERE action = 'transaction_created' AND target_type = 'transaction'
  AND target_id = CAST(TRY_CAST(target_id AS BIGINT) AS VARCHAR)
"""

AUDIT_COVERAGE_DAILY_SQL = """
WITH flagged AS (
  SELECT CAST(t.created_at AS DATE) AS day,
         NOT EXISTS (SELECT 1 FROM audit_log a WHERE a.target_type = 'transaction'
                     AND a.action = 'transaction_created' AND a.target_id = CAST(t.transaction_id AS VARCHAR)) AS unaudited
  FROM transactions t WHERE t.created_at IS NOT NULL
)
SELECT day, COUNT(*) AS records, SUM(CASE WHEN unaudited THEN 1 ELSE 0 END)::BIGINT AS unaudited,
       SUM(CASE WHEN unaudited THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS unaudited_share
FROM flagged GROUP BY day
"""

AUDIT_ID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT audit_id FROM audit_log WHERE audit_id IS NOT NULL),
nxt AS (SELECT audit_id, LEAD(audit_id) OVER (ORDER BY audit_id) AS next_id FROM ids)
SELECT audit_id + 1 AS gap_start, next_id - 1 AS gap_end FROM nxt
WHERE next_id IS NOT NULL AND next_id <> audit_id + 1
"""

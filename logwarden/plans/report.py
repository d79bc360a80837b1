"""One ranked report of every threshold detector's findings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.plans.packs import ANOMALY_PACK, CHECK_PACK

# The detectors in the report, each with the count that tells how grave a finding is.
SEVERITY = {
    "brute_force_logins": "failed_attempts",
    "credential_stuffing": "targeted_users",
    "failed_logins_by_ip": "failed_logins",
    "failed_logins_by_user": "failed_logins",
    "password_spraying": "distinct_users",
    "multi_ip_logins": "distinct_ips",
    "ip_churn": "distinct_ips",
    "sensitive_endpoint_access": "hits",
    "request_floods": "requests",
    "request_rate_by_ip": "requests_5m",
    "request_rate_by_user": "requests_5m",
    "denials_by_ip": "auth_errors",
    "server_errors_by_endpoint": "errors_5xx",
    "audit_bursts": "actions_15m",
}

SUBJECT = {"user_id": "bigint", "email": "string", "ip_address": "string", "path": "string"}


def alert_report(tables: Mapping[str, DataFrame], *, as_of: datetime, overrides: Mapping[str, dict] | None = None) -> DataFrame:
    """Findings of all threshold detectors, with each one's ``position`` among its detector's.

    ``overrides`` maps a detector to the windows and thresholds that differ from its defaults.
    The gravest finding has position 1 and equal ones share theirs. Logs that carry
    ``event_date`` are read only for the days that the windows touch.
    """
    overrides = overrides or {}
    detectors = {**CHECK_PACK, **ANOMALY_PACK}
    parts = []
    for name, severity in SEVERITY.items():
        found = detectors[name](tables, as_of, dict(overrides.get(name, {}))).withColumnRenamed("actor", "email")
        subject = [(F.col(c) if c in found.columns else F.lit(None)).cast(kind).alias(c) for c, kind in SUBJECT.items()]
        parts.append(found.select(F.lit(name).alias("detector"), *subject, F.col(severity).cast("bigint").alias("severity")))
    findings = reduce(DataFrame.unionByName, parts)
    # Ranks come from one row per severity, so no task sorts all findings of a detector.
    graver = Window.partitionBy("detector").orderBy(F.desc("severity")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = findings.groupBy("detector", "severity").agg(F.count(F.lit(1)).alias("findings")).select(
        "detector", "severity", (F.coalesce(F.sum("findings").over(graver), F.lit(0)) + 1).alias("position")
    )
    return findings.join(ranks, ["detector", "severity"]).select("detector", *SUBJECT, "severity", "position")


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` to a new folder, each detector's worst findings first, and read it back."""
    report.orderBy("detector", "position").write.parquet(path)
    return report.sparkSession.read.parquet(path)

"""Triage: one row per address or account flagged by any detector.

The detectors run at one evaluation instant; their outputs are reduced to
(key, detector) pairs, unioned, and grouped per key.  A key can be named by at
most a handful of detectors, so the per-key name list is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.plans import api_abuse, credential, takeover

# Address-level detectors summarised per address.
IP_DETECTORS = (
    "brute_force_logins",
    "credential_stuffing",
    "failed_logins_by_ip",
    "password_spraying",
    "request_floods",
    "request_rate_by_ip",
    "denials_by_ip",
)

# Account-level detectors summarised per account.
USER_DETECTORS = (
    "brute_force_logins",
    "multi_ip_logins",
    "new_user_agents",
    "sensitive_endpoint_access",
    "inactive_user_activity",
)


def _flags(results: Mapping[str, DataFrame], key: str) -> DataFrame:
    parts = [
        df.select(F.col(key), F.lit(name).alias("detector")).where(F.col(key).isNotNull())
        for name, df in results.items()
    ]
    flags = reduce(DataFrame.unionByName, parts)
    return flags.groupBy(key).agg(F.array_sort(F.collect_set("detector")).alias("detectors")).withColumn(
        "detector_count", F.size("detectors").cast("int")
    )


def ip_threat_summary(
    auth: DataFrame,
    api: DataFrame,
    *,
    as_of: datetime,
    overrides: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Addresses flagged by any address-level detector, naming those detectors."""
    o = dict(overrides or {})
    results = {
        "brute_force_logins": credential.brute_force_logins(auth, as_of=as_of, **o.get("brute_force_logins", {})),
        "credential_stuffing": credential.credential_stuffing(auth, as_of=as_of, **o.get("credential_stuffing", {})),
        "failed_logins_by_ip": credential.failed_logins_by_ip(auth, as_of=as_of, **o.get("failed_logins_by_ip", {})),
        "password_spraying": credential.password_spraying(auth, as_of=as_of, **o.get("password_spraying", {})),
        "request_floods": api_abuse.request_floods(api, as_of=as_of, **o.get("request_floods", {})),
        "request_rate_by_ip": api_abuse.request_rate_by_ip(api, as_of=as_of, **o.get("request_rate_by_ip", {})),
        "denials_by_ip": api_abuse.denials_by_ip(api, as_of=as_of, **o.get("denials_by_ip", {})),
    }
    return _flags(results, "ip_address")


def user_risk_summary(
    auth: DataFrame,
    api: DataFrame,
    users: DataFrame,
    *,
    as_of: datetime,
    overrides: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Accounts flagged by any account-level detector, with their email when known."""
    o = dict(overrides or {})
    results = {
        "brute_force_logins": credential.brute_force_logins(auth, as_of=as_of, **o.get("brute_force_logins", {})),
        "multi_ip_logins": takeover.multi_ip_logins(auth, as_of=as_of, **o.get("multi_ip_logins", {})),
        "new_user_agents": takeover.new_user_agents(auth, as_of=as_of, **o.get("new_user_agents", {})),
        "sensitive_endpoint_access": api_abuse.sensitive_endpoint_access(
            api, as_of=as_of, **o.get("sensitive_endpoint_access", {})
        ),
        "inactive_user_activity": takeover.inactive_user_activity(
            api, users, as_of=as_of, **o.get("inactive_user_activity", {})
        ),
    }
    flagged = _flags(results, "user_id")
    return flagged.join(users.select("user_id", "email"), "user_id", "left").select(
        "user_id", "email", "detectors", "detector_count"
    )


def _union_sql(statements: Mapping[str, str], key: str) -> str:
    parts = [f"SELECT {key}, '{name}' AS detector FROM ({sql}) WHERE {key} IS NOT NULL" for name, sql in statements.items()]
    return "\nUNION ALL\n".join(parts)


def ip_threat_summary_sql(statements: Mapping[str, str]) -> str:
    """Reference statement over the address-level detectors' own statements."""
    return f"""
SELECT ip_address, list_sort(list(DISTINCT detector)) AS detectors, COUNT(DISTINCT detector)::INT AS detector_count
FROM ({_union_sql(statements, 'ip_address')}) GROUP BY ip_address
"""

"""Per-account behaviour learned from history: usual login hours and accounts
linked through shared login addresses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_successful_login
from logwarden.functions.timeutil import between, cutoff, in_window, to_instant
from logwarden.operators.graph import connected_components


def login_hour_outliers(
    auth: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
    history: timedelta = timedelta(days=30),
    min_history: int = 20,
    max_share: float = 0.02,
) -> DataFrame:
    """Recent successful logins at UTC hours an account rarely used in its history."""
    as_of = to_instant(as_of)
    edge = cutoff(as_of, lookback)
    ok = auth.where(is_successful_login() & F.col("user_id").isNotNull())
    past = between(ok, edge - history, edge).withColumn("hour", F.hour("event_time"))
    per_hour = past.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("hour_logins"))
    totals = past.groupBy("user_id").agg(F.count(F.lit(1)).alias("logins")).where(F.col("logins") >= min_history)
    recent = in_window(ok, as_of, lookback).select("event_id", "user_id", "event_time").withColumn(
        "hour", F.hour("event_time")
    )
    scored = (
        recent.join(totals, "user_id")
        .join(per_hour, ["user_id", "hour"], "left")
        .withColumn("hour_share", F.coalesce(F.col("hour_logins"), F.lit(0)) / F.col("logins"))
    )
    return scored.where(F.col("hour_share") < max_share).select(
        "event_id", "user_id", "event_time", F.col("hour").cast("int"), "hour_share"
    )


def linked_accounts_by_ip(auth: DataFrame, *, max_users: int = 50) -> DataFrame:
    """Clusters of accounts linked through shared successful-login addresses.

    Addresses used by more than ``max_users`` accounts (gateways) link nothing.
    One row per account in a cluster of two or more.
    """
    pairs = (
        auth.where(is_successful_login() & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
        .select("user_id", "ip_address")
        .distinct()
    )
    fan = pairs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("accounts"))
    linking = fan.where((F.col("accounts") >= 2) & (F.col("accounts") <= max_users)).select("ip_address")
    edges = pairs.join(linking, "ip_address")
    components = connected_components(edges, "user_id", "ip_address")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes.where(F.col("cluster_size") >= 2), "component")
        .select("user_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


LOGIN_HOUR_OUTLIERS_SQL = """
WITH ok AS (
  SELECT * FROM auth_events WHERE event_type = 'login' AND success = true AND user_id IS NOT NULL
), past AS (
  SELECT user_id, hour(event_time) AS hour FROM ok WHERE event_time >= {history_cutoff} AND event_time < {cutoff}
), totals AS (
  SELECT user_id, COUNT(*) AS logins FROM past GROUP BY user_id HAVING COUNT(*) >= {min_history}
), per_hour AS (
  SELECT user_id, hour, COUNT(*) AS hour_logins FROM past GROUP BY user_id, hour
)
SELECT r.event_id, r.user_id, r.event_time, CAST(hour(r.event_time) AS INT) AS hour,
       COALESCE(p.hour_logins, 0)::DOUBLE / t.logins AS hour_share
FROM ok r JOIN totals t ON t.user_id = r.user_id
LEFT JOIN per_hour p ON p.user_id = r.user_id AND p.hour = hour(r.event_time)
WHERE r.event_time >= {cutoff} AND COALESCE(p.hour_logins, 0)::DOUBLE / t.logins < {max_share}
"""

LINKED_ACCOUNTS_BY_IP_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT user_id, ip_address FROM auth_events
  WHERE event_type = 'login' AND success = true AND user_id IS NOT NULL AND ip_address IS NOT NULL
), linking AS (
  SELECT ip_address FROM pairs GROUP BY ip_address HAVING COUNT(*) BETWEEN 2 AND {max_users}
), edges AS (
  SELECT DISTINCT a.user_id AS u, b.user_id AS v
  FROM pairs a JOIN pairs b ON a.ip_address = b.ip_address JOIN linking l ON l.ip_address = a.ip_address
), reach(u, v) AS (
  SELECT u, v FROM edges
  UNION
  SELECT r.u, e.v FROM reach r JOIN edges e ON e.u = r.v
), comp AS (
  SELECT u AS user_id, MIN(v) AS cluster_id FROM reach GROUP BY u
)
SELECT user_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
QUALIFY cluster_size >= 2
"""

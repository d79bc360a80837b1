"""Dashboards and threshold tuning: daily counts, per-window histograms and
daily top talkers, over all history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import (
    PRIVILEGED_ACTIONS,
    count_where,
    is_denied,
    is_failed_login,
    is_login,
    is_server_error,
    is_successful_login,
)
from logwarden.operators.ranking import top_k_per_group

METRIC_COLUMNS = (
    "logins",
    "failed_logins",
    "successful_logins",
    "login_users",
    "requests",
    "denied_requests",
    "server_errors",
    "request_ips",
    "audit_actions",
    "privileged_actions",
)


def _day(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_time").isNotNull()).withColumn("day", F.to_date("event_time"))


def daily_security_metrics(auth: DataFrame, api: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per UTC day holding any log row: login, request and audit counts.

    Each log is reduced to one row per day on its own; the three small daily
    tables are then joined, so no event row is shuffled more than once.
    """
    logins = _day(auth).groupBy("day").agg(
        count_where(is_login()).alias("logins"),
        count_where(is_failed_login()).alias("failed_logins"),
        count_where(is_successful_login()).alias("successful_logins"),
        F.count_distinct(F.when(is_login(), F.col("user_id"))).alias("login_users"),
    )
    requests = _day(api).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(is_denied()).alias("denied_requests"),
        count_where(is_server_error()).alias("server_errors"),
        F.count_distinct("ip_address").alias("request_ips"),
    )
    actions = _day(audit).groupBy("day").agg(
        F.count(F.lit(1)).alias("audit_actions"),
        count_where(F.col("action").isin(*PRIVILEGED_ACTIONS)).alias("privileged_actions"),
    )
    joined = logins.join(requests, "day", "full").join(actions, "day", "full")
    return joined.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in METRIC_COLUMNS])


def _bucket(width: timedelta):
    micros = int(width.total_seconds() * 1_000_000)
    return F.floor(F.unix_micros("event_time") / F.lit(micros))


def group_size_histogram(events: DataFrame, keys, width: timedelta, size_col: str) -> DataFrame:
    """How many (keys, time bucket) groups hold exactly n rows, for each n.

    Buckets are ``width`` wide and aligned to the hour; NULL keys are values.
    """
    sizes = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(*keys, _bucket(width).alias("bucket"))
        .agg(F.count(F.lit(1)).alias(size_col))
    )
    return sizes.groupBy(size_col).agg(F.count(F.lit(1)).alias("groups"))


def login_failure_histogram(auth: DataFrame, width: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Distribution of failed-login counts per account, address and window."""
    return group_size_histogram(auth.where(is_failed_login()), ["user_id", "ip_address"], width, "failures")


def request_rate_histogram(api: DataFrame, width: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Distribution of request counts per address and window."""
    return group_size_histogram(api, ["ip_address"], width, "requests")


def daily_top_talkers(api: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses sending the most requests on each UTC day; ties by address."""
    per_ip = (
        _day(api)
        .where(F.col("ip_address").isNotNull())
        .groupBy("day", "ip_address")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k_per_group(per_ip, ["day"], [F.desc("requests"), F.asc("ip_address")], k)
    return ranked.select("day", "ip_address", "requests", F.col("rank").cast("int"))


DAILY_SECURITY_METRICS_SQL = """
WITH a AS (
  SELECT CAST(event_time AS DATE) AS day,
         COUNT(*) FILTER (WHERE event_type = 'login') AS logins,
         COUNT(*) FILTER (WHERE event_type = 'login' AND success = false) AS failed_logins,
         COUNT(*) FILTER (WHERE event_type = 'login' AND success = true) AS successful_logins,
         COUNT(DISTINCT CASE WHEN event_type = 'login' THEN user_id END) AS login_users
  FROM auth_events WHERE event_time IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS requests,
         COUNT(*) FILTER (WHERE status_code IN (401, 403)) AS denied_requests,
         COUNT(*) FILTER (WHERE status_code >= 500) AS server_errors,
         COUNT(DISTINCT ip_address) AS request_ips
  FROM api_requests WHERE event_time IS NOT NULL GROUP BY 1
), l AS (
  SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS audit_actions,
         COUNT(*) FILTER (WHERE action IN ('role_change', 'permission_granted', 'admin_enabled', 'user_deleted', 'export_data')) AS privileged_actions
  FROM audit_log WHERE event_time IS NOT NULL GROUP BY 1
), d AS (SELECT day FROM a UNION SELECT day FROM r UNION SELECT day FROM l)
SELECT d.day,
  COALESCE(a.logins, 0) AS logins, COALESCE(a.failed_logins, 0) AS failed_logins,
  COALESCE(a.successful_logins, 0) AS successful_logins, COALESCE(a.login_users, 0) AS login_users,
  COALESCE(r.requests, 0) AS requests, COALESCE(r.denied_requests, 0) AS denied_requests,
  COALESCE(r.server_errors, 0) AS server_errors, COALESCE(r.request_ips, 0) AS request_ips,
  COALESCE(l.audit_actions, 0) AS audit_actions, COALESCE(l.privileged_actions, 0) AS privileged_actions
FROM d LEFT JOIN a USING (day) LEFT JOIN r USING (day) LEFT JOIN l USING (day)
"""

LOGIN_FAILURE_HISTOGRAM_SQL = """
WITH g AS (
  SELECT COUNT(*) AS failures FROM auth_events
  WHERE event_type = 'login' AND success = false AND event_time IS NOT NULL
  GROUP BY user_id, ip_address, time_bucket(INTERVAL 15 MINUTE, event_time)
)
SELECT failures, COUNT(*) AS groups FROM g GROUP BY failures
"""

REQUEST_RATE_HISTOGRAM_SQL = """
WITH g AS (
  SELECT COUNT(*) AS requests FROM api_requests WHERE event_time IS NOT NULL
  GROUP BY ip_address, time_bucket(INTERVAL 5 MINUTE, event_time)
)
SELECT requests, COUNT(*) AS groups FROM g GROUP BY requests
"""

DAILY_TOP_TALKERS_SQL = """
WITH c AS (
  SELECT CAST(event_time AS DATE) AS day, ip_address, COUNT(*) AS requests FROM api_requests
  WHERE event_time IS NOT NULL AND ip_address IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip_address ASC) AS INT) AS rank FROM c
)
SELECT day, ip_address, requests, rank FROM r WHERE rank <= {k}
"""

"""What an intruder did after taking over an account."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.json_fields import integer_member, parsed
from logwarden.functions.predicates import CRITICAL_ACTIONS, SENSITIVE_PATH_PATTERNS, is_denied, matches_any
from logwarden.functions.timeutil import in_window, to_instant
from logwarden.plans.takeover import takeover_after_guessing


def takeover_impact(
    auth: DataFrame,
    api: DataFrame,
    audit: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
    follow: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Requests and critical actions within ``follow`` after each login that ended a password guess.

    Requests count if they come from the same account and address, audit records if the account
    made them. Repeated rows count once, and overlapping takeovers each count in full. Logins and
    activity meet per account and time slot of length ``follow``, so a busy account is
    spread over its slots.
    """
    as_of = to_instant(as_of)
    taken = takeover_after_guessing(auth, as_of=as_of, lookback=lookback).drop("failures_before")
    requests = in_window(api, as_of, lookback).select(
        "user_id",
        F.col("ip_address").alias("_ip"),
        "event_time",
        F.col("request_id").alias("_id"),
        F.lit(True).alias("_request"),
        F.coalesce(is_denied(), F.lit(False)).alias("_denied"),
        matches_any(F.col("path"), SENSITIVE_PATH_PATTERNS).alias("_sensitive"),
        F.lit(0).cast("bigint").alias("_records"),
    ).where(F.col("_ip").isNotNull())
    exported = F.when(F.col("action") == "export_data", integer_member(parsed("details"), "records"))
    actions = in_window(audit, as_of, lookback).where(F.col("action").isin(*CRITICAL_ACTIONS)).select(
        F.col("actor_id").alias("user_id"),
        F.lit(None).cast("string").alias("_ip"),
        "event_time",
        F.col("audit_id").alias("_id"),
        F.lit(False).alias("_request"),
        F.lit(False).alias("_denied"),
        F.lit(False).alias("_sensitive"),
        F.coalesce(exported, F.lit(0)).alias("_records"),
    )

    def slot(time):
        return F.floor(F.unix_seconds(time) / max(1, int(follow.total_seconds())))

    end = F.col("login_time") + F.lit(follow)
    logins = taken.withColumn("_slot", F.explode(F.sequence(slot(F.col("login_time")), slot(end))))
    near = requests.unionByName(actions).withColumn("_slot", slot(F.col("event_time"))).join(logins, ["user_id", "_slot"])
    followed = near.where(
        (F.col("_ip").isNull() | (F.col("_ip") == F.col("ip_address"))) & F.col("event_time").between(F.col("login_time"), end)
    )
    totals = followed.select("event_id", *requests.columns[2:]).distinct().groupBy("event_id").agg(
        F.count_if("_request").alias("requests"),
        F.count_if("_denied").alias("denied_requests"),
        F.count_if("_sensitive").alias("sensitive_requests"),
        F.count_if(~F.col("_request")).alias("critical_actions"),
        F.sum("_records").alias("exported_records"),
        F.max("event_time").alias("last_activity"),
    )
    counts = [c for c in totals.columns if c not in ("event_id", "last_activity")]
    return taken.join(totals, "event_id", "left").select(
        *taken.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "last_activity"
    )

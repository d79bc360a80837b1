"""Daily findings of both packs over a date range, in one pass per detector.

Replaying a pack once per day rescans the logs once per day.  Here every row is
instead assigned to the days whose evaluation window holds it: a day ``d`` is
evaluated at the following midnight ``as_of(d)``, rows after that are hidden,
and a window of length ``L`` holds times in ``[as_of(d) - L, as_of(d)]``, so a row
belongs to at most ``L / 1 day + 1`` days.  Each detector then becomes one
aggregation grouped by day as well as by its own keys.  Detectors over all
history become per-day running totals:

* first-seen keys are new on day ``d`` exactly when their first use falls in the
  window of ``d`` (keys with a NULL part are new whenever used);
* the slowest-requests list holds ``min(limit, qualifying rows visible by d)``;
* records are unaudited on ``d`` when no creation record is visible by ``d``;
* audit gaps on ``d`` are the runs of consecutive visible ids minus one.

Parameters are the detectors' own defaults unless overridden.
"""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.outliers import above_sigma, exact
from logwarden.functions.predicates import (
    CRITICAL_ACTIONS,
    PRIVILEGED_ACTIONS,
    is_denied,
    is_failed_login,
    is_login,
    is_server_error,
    is_successful_login,
    matches_any,
)
from logwarden.plans import api_abuse, audit, credential, packs, takeover

Tables = Mapping[str, DataFrame]


def _defaults(fn) -> dict:
    return {
        k: p.default
        for k, p in inspect.signature(fn).parameters.items()
        if p.kind == inspect.Parameter.KEYWORD_ONLY and p.default is not inspect.Parameter.empty
    }


def _params(name: str, fn, overrides: Mapping[str, dict] | None) -> dict:
    return {**_defaults(fn), **dict((overrides or {}).get(name, {}))}


def _first_day_seen(t: Column) -> Column:
    """The first day whose evaluation instant (the next midnight) is at or after ``t``."""
    midnight = F.when(F.date_trunc("day", t) == t, F.to_date(t)).otherwise(F.date_add(F.to_date(t), 1))
    return F.date_sub(midnight, 1)


def window_days(t: Column, lookback: timedelta, first: date, last: date) -> Column:
    """Array of the days in ``[first, last]`` whose window holds time ``t`` (NULL when none)."""
    seconds = int(lookback.total_seconds())
    lo = F.greatest(_first_day_seen(t), F.lit(first))
    hi = F.least(F.date_sub(F.to_date(t + F.expr(f"INTERVAL {seconds} SECONDS")), 1), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi))


def in_days(df: DataFrame, lookback: timedelta, first: date, last: date, time_col: str = "event_time") -> DataFrame:
    """``df`` with one copy of each row per day whose window holds it, as column ``day``."""
    return df.where(F.col(time_col).isNotNull()).withColumn(
        "day", F.explode(window_days(F.col(time_col), lookback, first, last))
    )


def _groups(df: DataFrame, keys, having: Column | None, *aggs: Column) -> DataFrame:
    grouped = df.groupBy("day", *keys).agg(F.count(F.lit(1)).alias("n"), *aggs)
    if having is not None:
        grouped = grouped.where(having)
    return grouped.groupBy("day").agg(F.count(F.lit(1)).alias("findings"))


def _rows(df: DataFrame) -> DataFrame:
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("findings"))


def _emails(users: DataFrame, key: str = "user_id") -> DataFrame:
    return users.select(F.col("user_id").alias(key), "email")


def _pooled(per_user: DataFrame, users: DataFrame, key: str, having: Column, *aggs: Column) -> DataFrame:
    joined = per_user.join(_emails(users, key), key)
    grouped = joined.groupBy("day", "email").agg(*aggs).where(having)
    return grouped.groupBy("day").agg(F.count(F.lit(1)).alias("findings"))


def _new_pairs(events: DataFrame, keys, lookback: timedelta, first: date, last: date) -> DataFrame:
    """(day, keys) for keys first used in the day's window; NULL-part keys whenever used."""
    timed = events.where(F.col("event_time").isNotNull())
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    firsts = timed.where(~has_null).groupBy(*keys).agg(F.min("event_time").alias("event_time"))
    fresh = in_days(firsts, lookback, first, last).select("day", *keys)
    nulls = in_days(timed.where(has_null), lookback, first, last).select("day", *keys).distinct()
    return fresh.unionByName(nulls)


def _visible_from(t: Column, first: date) -> Column:
    """First day of the range on which a row with time ``t`` is visible (NULL time: always)."""
    return F.coalesce(F.greatest(_first_day_seen(t), F.lit(first)), F.lit(first))


def _running(per_day: DataFrame, days: DataFrame, value: str) -> DataFrame:
    """Cumulative sum of ``value`` over the day table (one row per day; tiny)."""
    filled = days.join(per_day, "day", "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    return filled.withColumn(value, F.sum(value).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))


def daily_counts(
    tables: Tables, first: date, last: date, overrides: Mapping[str, dict] | None = None
) -> dict[str, DataFrame]:
    """``{detector: DataFrame(day, findings)}`` for all 27 detectors (days without findings absent)."""
    spark = next(iter(tables.values())).sparkSession
    auth, api, log, users = tables["auth_events"], tables["api_requests"], tables["audit_log"], tables["users"]
    days = spark.createDataFrame(
        [(first + timedelta(days=i),) for i in range((last - first).days + 1)], "day date"
    )
    out: dict[str, DataFrame] = {}

    p = _params("brute_force_logins", credential.brute_force_logins, overrides)
    out["brute_force_logins"] = _groups(
        in_days(auth.where(is_failed_login()), p["lookback"], first, last), ["user_id", "ip_address"], F.col("n") >= p["min_failures"]
    )
    p = _params("credential_stuffing", credential.credential_stuffing, overrides)
    out["credential_stuffing"] = _groups(
        in_days(auth.where(is_login()), p["lookback"], first, last),
        ["ip_address"],
        F.col("u") >= p["min_users"],
        F.count_distinct("user_id").alias("u"),
    )
    p = _params("multi_ip_logins", takeover.multi_ip_logins, overrides)
    out["multi_ip_logins"] = _groups(
        in_days(auth.where(is_successful_login()), p["lookback"], first, last),
        ["user_id"],
        F.col("u") >= p["min_ips"],
        F.count_distinct("ip_address").alias("u"),
    )
    p = _params("new_user_agents", takeover.new_user_agents, overrides)
    ok = auth.where(is_successful_login())
    out["new_user_agents"] = _rows(_new_pairs(ok.select("user_id", "user_agent", "event_time"), ["user_id", "user_agent"], p["lookback"], first, last))
    p = _params("sensitive_endpoint_access", api_abuse.sensitive_endpoint_access, overrides)
    out["sensitive_endpoint_access"] = _groups(
        in_days(api.where(matches_any(F.col("path"), p["patterns"])), p["lookback"], first, last),
        ["user_id", "ip_address", "path"],
        None,
    )
    p = _params("hourly_denials", api_abuse.hourly_denials, overrides)
    out["hourly_denials"] = _groups(
        in_days(api, p["lookback"], first, last).withColumn("hour", F.date_trunc("hour", "event_time")), ["hour"], None
    )
    p = _params("request_floods", api_abuse.request_floods, overrides)
    out["request_floods"] = _groups(in_days(api, p["lookback"], first, last), ["ip_address"], F.col("n") >= p["min_requests"])
    p = _params("slow_requests", api_abuse.slow_requests, overrides)
    slow = api.where(F.col("latency_ms") >= p["min_latency_ms"]).select(_visible_from(F.col("event_time"), first).alias("day"))
    slow = slow.where(F.col("day") <= F.lit(last)).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    out["slow_requests"] = _running(slow, days, "n").select("day", F.least(F.col("n"), F.lit(p["limit"])).alias("findings"))
    p = _params("privileged_actions", audit.privileged_actions, overrides)
    out["privileged_actions"] = _rows(in_days(log.where(F.col("action").isin(*p["actions"])), p["lookback"], first, last))
    if tables.get("transactions") is not None:
        p = _params("unaudited_transactions", audit.unaudited_transactions, overrides)
        tx = in_days(tables["transactions"], p["lookback"], first, last, "created_at").select(
            "day", F.col("transaction_id").cast("string").alias("record_key")
        ).distinct()
        created = (
            log.where((F.col("target_type") == p["target_type"]) & (F.col("action") == p["action"]))
            .groupBy(F.col("target_id").alias("record_key"))
            .agg(F.min(_visible_from(F.col("event_time"), first)).alias("audited_from"))
        )
        missing = tx.join(created, "record_key", "left").where(
            F.col("audited_from").isNull() | (F.col("audited_from") > F.col("day"))
        )
        out["unaudited_transactions"] = _rows(missing)
    p = _params("inactive_user_activity", takeover.inactive_user_activity, overrides)
    inactive = users.where(F.col("status").isNotNull() & (F.col("status") != F.lit(p["active_status"]))).select("user_id")
    out["inactive_user_activity"] = _rows(in_days(api, p["lookback"], first, last).join(inactive, "user_id"))
    out["audit_id_gaps"] = _gap_counts(log, days, first, last)

    p = _params("failed_logins_by_ip", credential.failed_logins_by_ip, overrides)
    out["failed_logins_by_ip"] = _groups(
        in_days(auth.where(is_failed_login()), p["lookback"], first, last), ["ip_address"], F.col("n") >= p["min_failures"]
    )
    p = _params("failed_logins_by_user", credential.failed_logins_by_user, overrides)
    per_user = in_days(auth.where(is_failed_login()), p["lookback"], first, last).groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    out["failed_logins_by_user"] = _pooled(per_user, users, "user_id", F.col("n") >= p["min_failures"], F.sum("n").alias("n"))
    p = _params("password_spraying", credential.password_spraying, overrides)
    out["password_spraying"] = _groups(
        in_days(auth.where(is_failed_login()), p["lookback"], first, last),
        ["ip_address"],
        (F.col("n") >= p["min_failures"]) & (F.col("u") >= p["min_users"]),
        F.count_distinct("user_id").alias("u"),
    )
    p = _params("ip_churn", takeover.ip_churn, overrides)
    pairs = in_days(ok, p["lookback"], first, last).select("day", "user_id", "ip_address").distinct()
    out["ip_churn"] = _pooled(pairs, users, "user_id", F.col("u") >= p["min_ips"], F.count_distinct("ip_address").alias("u"))
    p = _params("new_login_ips", takeover.new_login_ips, overrides)
    new_ips = _new_pairs(ok.select("user_id", "ip_address", "event_time"), ["user_id", "ip_address"], p["lookback"], first, last)
    out["new_login_ips"] = _rows(new_ips.join(_emails(users), "user_id"))
    p = _params("request_rate_by_ip", api_abuse.request_rate_by_ip, overrides)
    out["request_rate_by_ip"] = _groups(in_days(api, p["lookback"], first, last), ["ip_address"], F.col("n") >= p["min_requests"])
    p = _params("request_rate_by_user", api_abuse.request_rate_by_user, overrides)
    per_user = in_days(api, p["lookback"], first, last).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    out["request_rate_by_user"] = _pooled(per_user, users, "user_id", F.col("n") >= p["min_requests"], F.sum("n").alias("n"))
    p = _params("hot_endpoints", api_abuse.hot_endpoints, overrides)
    paths = _groups(in_days(api, p["lookback"], first, last), ["path"], None)
    out["hot_endpoints"] = paths.select("day", F.least(F.col("findings"), F.lit(p["limit"])).alias("findings"))
    p = _params("denials_by_ip", api_abuse.denials_by_ip, overrides)
    out["denials_by_ip"] = _groups(in_days(api.where(is_denied()), p["lookback"], first, last), ["ip_address"], F.col("n") >= p["min_errors"])
    p = _params("server_errors_by_endpoint", api_abuse.server_errors_by_endpoint, overrides)
    out["server_errors_by_endpoint"] = _groups(
        in_days(api.where(is_server_error()), p["lookback"], first, last), ["path"], F.col("n") >= p["min_errors"]
    )
    p = _params("latency_outliers", api_abuse.latency_outliers, overrides)
    timed = api.where(F.col("latency_ms").isNotNull())
    stats = (
        in_days(timed.where(F.col("path").isNotNull()), p["baseline"], first, last)
        .groupBy("day", "path")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(exact("latency_ms")).alias("s"),
            F.sum(exact("latency_ms") * exact("latency_ms")).alias("q"),
        )
    )
    judged = in_days(timed, p["lookback"], first, last).select("day", "path", "latency_ms").join(stats, ["day", "path"])
    out["latency_outliers"] = _rows(
        judged.where(above_sigma(F.col("latency_ms"), F.col("n"), F.col("s"), F.col("q"), p["sigmas"]))
    )
    p = _params("critical_actions", audit.critical_actions, overrides)
    out["critical_actions"] = _rows(
        in_days(log.where(F.col("action").isin(*p["actions"])), p["lookback"], first, last).join(_emails(users, "actor_id"), "actor_id")
    )
    p = _params("audit_bursts", audit.audit_bursts, overrides)
    per_actor = in_days(log, p["lookback"], first, last).groupBy("day", "actor_id").agg(F.count(F.lit(1)).alias("n"))
    out["audit_bursts"] = _pooled(per_actor, users, "actor_id", F.col("n") >= p["min_actions"], F.sum("n").alias("n"))
    p = _params("logins_with_denials", takeover.logins_with_denials, overrides)
    denied = (
        in_days(api.where(is_denied()), p["lookback"], first, last)
        .groupBy("day", "user_id", "ip_address")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= p["min_errors"])
    )
    logins = in_days(ok, p["lookback"], first, last).select("day", "user_id", "ip_address")
    out["logins_with_denials"] = _rows(logins.join(denied, ["day", "user_id", "ip_address"]).join(_emails(users), "user_id"))
    p = _params("new_endpoints", takeover.new_endpoints, overrides)
    new_paths = _new_pairs(api.select("user_id", "path", "event_time"), ["user_id", "path"], p["lookback"], first, last)
    out["new_endpoints"] = _rows(new_paths.join(_emails(users), "user_id"))
    return out


def _gap_counts(log: DataFrame, days: DataFrame, first: date, last: date) -> DataFrame:
    """Gaps per day: runs of consecutive ids visible by that day, minus one."""
    ids = (
        log.where(F.col("audit_id").isNotNull())
        .groupBy(F.col("audit_id").alias("id"))
        .agg(F.min(_visible_from(F.col("event_time"), first)).alias("seen"))
    )
    before = ids.select((F.col("id") + 1).alias("id"), F.col("seen").alias("seen_before"))
    linked = ids.join(before, "id", "left").withColumn(
        "both", F.when(F.col("seen_before").isNotNull(), F.greatest("seen", "seen_before"))
    )
    present = linked.where(F.col("seen") <= F.lit(last)).groupBy(F.col("seen").alias("day")).agg(F.count(F.lit(1)).alias("ids"))
    adjacent = (
        linked.where(F.col("both").isNotNull() & (F.col("both") <= F.lit(last)))
        .groupBy(F.col("both").alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    totals = _running(present, days, "ids").join(_running(adjacent, days, "pairs"), "day")
    return totals.select("day", F.greatest(F.col("ids") - F.col("pairs") - 1, F.lit(0)).alias("findings"))


def backfill_counts(
    tables: Tables, first: date, last: date, overrides: Mapping[str, dict] | None = None
) -> DataFrame:
    """``day, detector, findings`` for every day of the range and all 27 detectors, zeros included."""
    spark = next(iter(tables.values())).sparkSession
    counts = daily_counts(tables, first, last, overrides)
    names = [n for n in (*packs.CHECK_PACK, *packs.ANOMALY_PACK) if n in counts]
    grid = spark.createDataFrame(
        [(first + timedelta(days=i), n) for i in range((last - first).days + 1) for n in names],
        "day date, detector string",
    )
    found = reduce(
        DataFrame.unionByName,
        [df.select("day", F.lit(name).alias("detector"), F.col("findings").cast("bigint")) for name, df in counts.items()],
    )
    return grid.join(found, ["day", "detector"], "left").select(
        "day", "detector", F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings")
    )

"""Detection packs: every detector of a pack at one evaluation instant.

A pack run writes each detector's rows as its own Parquet result and a summary
of findings per detector.  Counts are read back from the written results, so no
detector is computed twice.  Writes replace earlier results of the same run
folder, so a re-run after a failure converges to one clean run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from logwarden.functions.timeutil import UTC, to_instant
from logwarden.plans import api_abuse, audit, credential, takeover

Tables = Mapping[str, DataFrame]

# Detectors of a pack run side by side, so that one's last tasks leave no executor idle.
DETECTORS_AT_ONCE = 4

# The check pack: twelve security checks, in pack order.
CHECK_PACK: dict[str, Callable[[Tables, datetime, dict], DataFrame]] = {
    "brute_force_logins": lambda t, a, p: credential.brute_force_logins(t["auth_events"], as_of=a, **p),
    "credential_stuffing": lambda t, a, p: credential.credential_stuffing(t["auth_events"], as_of=a, **p),
    "multi_ip_logins": lambda t, a, p: takeover.multi_ip_logins(t["auth_events"], as_of=a, **p),
    "new_user_agents": lambda t, a, p: takeover.new_user_agents(t["auth_events"], as_of=a, **p),
    "sensitive_endpoint_access": lambda t, a, p: api_abuse.sensitive_endpoint_access(t["api_requests"], as_of=a, **p),
    "hourly_denials": lambda t, a, p: api_abuse.hourly_denials(t["api_requests"], as_of=a, **p),
    "request_floods": lambda t, a, p: api_abuse.request_floods(t["api_requests"], as_of=a, **p),
    "slow_requests": lambda t, a, p: api_abuse.slow_requests(t["api_requests"], **p),
    "privileged_actions": lambda t, a, p: audit.privileged_actions(t["audit_log"], as_of=a, **p),
    "unaudited_transactions": lambda t, a, p: audit.unaudited_transactions(t["transactions"], t["audit_log"], as_of=a, **p),
    "inactive_user_activity": lambda t, a, p: takeover.inactive_user_activity(t["api_requests"], t["users"], as_of=a, **p),
    "audit_id_gaps": lambda t, a, p: audit.audit_id_gaps(t["audit_log"], **p),
}

# The anomaly pack: fifteen detections, in pack order.
ANOMALY_PACK: dict[str, Callable[[Tables, datetime, dict], DataFrame]] = {
    "failed_logins_by_ip": lambda t, a, p: credential.failed_logins_by_ip(t["auth_events"], as_of=a, **p),
    "failed_logins_by_user": lambda t, a, p: credential.failed_logins_by_user(t["auth_events"], t["users"], as_of=a, **p),
    "password_spraying": lambda t, a, p: credential.password_spraying(t["auth_events"], as_of=a, **p),
    "ip_churn": lambda t, a, p: takeover.ip_churn(t["auth_events"], t["users"], as_of=a, **p),
    "new_login_ips": lambda t, a, p: takeover.new_login_ips(t["auth_events"], t["users"], as_of=a, **p),
    "request_rate_by_ip": lambda t, a, p: api_abuse.request_rate_by_ip(t["api_requests"], as_of=a, **p),
    "request_rate_by_user": lambda t, a, p: api_abuse.request_rate_by_user(t["api_requests"], t["users"], as_of=a, **p),
    "hot_endpoints": lambda t, a, p: api_abuse.hot_endpoints(t["api_requests"], as_of=a, **p),
    "denials_by_ip": lambda t, a, p: api_abuse.denials_by_ip(t["api_requests"], as_of=a, **p),
    "server_errors_by_endpoint": lambda t, a, p: api_abuse.server_errors_by_endpoint(t["api_requests"], as_of=a, **p),
    "latency_outliers": lambda t, a, p: api_abuse.latency_outliers(t["api_requests"], as_of=a, **p),
    "critical_actions": lambda t, a, p: audit.critical_actions(t["audit_log"], t["users"], as_of=a, **p),
    "audit_bursts": lambda t, a, p: audit.audit_bursts(t["audit_log"], t["users"], as_of=a, **p),
    "logins_with_denials": lambda t, a, p: takeover.logins_with_denials(
        t["auth_events"], t["api_requests"], t["users"], as_of=a, **p
    ),
    "new_endpoints": lambda t, a, p: takeover.new_endpoints(t["api_requests"], t["users"], as_of=a, **p),
}


def pack_results(
    pack: Mapping[str, Callable],
    tables: Tables,
    as_of: datetime,
    overrides: Mapping[str, dict] | None = None,
) -> dict[str, DataFrame]:
    """Lazy result of every detector of ``pack`` (those whose tables are given)."""
    overrides = overrides or {}
    as_of = to_instant(as_of)
    out = {}
    for name, run in pack.items():
        if name == "unaudited_transactions" and tables.get("transactions") is None:
            continue
        out[name] = run(tables, as_of, dict(overrides.get(name, {})))
    return out


def run_pack(
    spark: SparkSession,
    pack: Mapping[str, Callable],
    tables: Tables,
    as_of: datetime,
    out_dir: str,
    overrides: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Write every detector's rows under ``out_dir/run=<id>/<detector>`` and a ``summary``.

    Each run writes a folder of its own, so a re-run never touches an earlier
    run's files.  Returns the summary: one row per detector with its number of
    findings.
    """
    run_dir = os.path.join(out_dir, f"run={uuid.uuid4().hex}")

    def write(result: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = result
        path = os.path.join(run_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(DETECTORS_AT_ONCE) as pool:
        counts = list(pool.map(write, pack_results(pack, tables, as_of, overrides).items()))
    summary = spark.createDataFrame(counts, "detector string, findings bigint")
    summary_path = os.path.join(run_dir, "summary")
    summary.coalesce(1).write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)


def run_check_pack(spark, tables: Tables, as_of: datetime, out_dir: str, overrides=None) -> DataFrame:
    """The twelve security checks; the coverage check runs only with a transactions table."""
    return run_pack(spark, CHECK_PACK, tables, as_of, out_dir, overrides)


def run_anomaly_pack(spark, tables: Tables, as_of: datetime, out_dir: str, overrides=None) -> DataFrame:
    """The fifteen anomaly detections."""
    return run_pack(spark, ANOMALY_PACK, tables, as_of, out_dir, overrides)


_TIME_COLUMNS = {"auth_events": "event_time", "api_requests": "event_time", "audit_log": "event_time", "transactions": "created_at"}


def visible_at(tables: Tables, as_of: datetime) -> dict[str, DataFrame]:
    """The tables as they stood at ``as_of``: later rows hidden, NULL times kept."""
    out = {}
    for name, df in tables.items():
        col = _TIME_COLUMNS.get(name)
        out[name] = df if col is None else df.where(F.col(col).isNull() | (F.col(col) <= F.lit(as_of)))
    return out


def day_end(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time(0), tzinfo=UTC)


def daily_findings(tables: Tables, day: date, overrides=None) -> DataFrame:
    """Findings of both packs for one day, evaluated at the following midnight.

    This replays each detector as defined; ``backfill_daily_findings`` computes
    the same counts for many days at once.
    """
    as_of = day_end(day)
    shown = visible_at(tables, as_of)
    results = {**pack_results(CHECK_PACK, shown, as_of, overrides), **pack_results(ANOMALY_PACK, shown, as_of, overrides)}
    parts = [
        df.agg(F.count(F.lit(1)).alias("findings")).select(
            F.lit(day).alias("day"), F.lit(name).alias("detector"), "findings"
        )
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def backfill_daily_findings(
    spark: SparkSession,
    tables: Tables,
    first_day: date,
    last_day: date,
    out_dir: str,
    overrides=None,
    chunk_days: int = 31,
) -> DataFrame:
    """Both packs' findings for each day from ``first_day`` to ``last_day``.

    Days are computed together, one pass per detector over a run of up to
    ``chunk_days`` days (see ``logwarden.plans.backfill``), and written as one
    ``day=`` folder each.  Days already written are skipped, so an interrupted
    backfill resumes at the days still missing.  Returns the whole range.
    """
    from logwarden.plans.backfill import backfill_counts

    done = _written_days(spark, out_dir)
    missing = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    missing = [d for d in missing if d not in done]
    for run_first, run_last in _runs(missing, chunk_days):
        (
            backfill_counts(tables, run_first, run_last, overrides)
            .repartition("day")
            .write.mode("append")
            .partitionBy("day")
            .parquet(out_dir)
        )
    result = spark.read.parquet(out_dir)
    return result.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))).select(
        F.col("day").cast("date"), "detector", "findings"
    )


def _runs(days: list[date], longest: int) -> list[tuple[date, date]]:
    """Contiguous runs of ``days`` (sorted), each at most ``longest`` days long."""
    runs: list[tuple[date, date]] = []
    for d in sorted(days):
        if runs and d == runs[-1][1] + timedelta(days=1) and (d - runs[-1][0]).days < longest:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def _written_days(spark: SparkSession, path: str) -> set:
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return set()
    return {r["day"] for r in written.select("day").distinct().collect()}

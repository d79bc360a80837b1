"""Scheduled jobs: each reads the tables of one directory and runs one query.

Every job takes ``(spark, tables_dir)``.  Detectors evaluate at one instant,
``evaluation_time(spark)``: the session setting ``logwarden.as_of`` (ISO-8601)
when present, else ``DEFAULT_AS_OF``.  Jobs run the weekly review: every look-back
window shorter than ``REVIEW_PERIOD`` is widened to it, and thresholds keep their
detector defaults.  ``job_parameters`` shows exactly what each job passes.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import uuid
from datetime import datetime, time, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timeutil import UTC, cutoff, to_instant
from logwarden.models.login_risk import login_risk
from logwarden.plans import api_abuse, approx, attack_sequences as sequences, audit, behaviour, credential, endpoints, episodes, impact, integrity, metrics, networks, nightly, packs, report, rule_quality, seasonal, takeover, triage
from logwarden.schemas import LOGIN_REVIEWS, SECURITY_TABLES
from logwarden.session import configure
from logwarden.sources import store
from logwarden.sources.outputs import output_location, store_location
from logwarden.sources.tables import conform, load_tables, read_raw, table_path

AS_OF_CONF = "logwarden.as_of"

# Evaluation instant used when neither the caller nor the session names one.
DEFAULT_AS_OF = datetime(2026, 3, 30, tzinfo=UTC)
# Triage keeps the detectors' short default windows, so it looks at a time with activity.
TRIAGE_AS_OF = datetime(2026, 3, 26, 0, 30, tzinfo=UTC)

# Length of the review: shorter detector windows are widened to it.
REVIEW_PERIOD = timedelta(days=7)

# Per-job parameters that differ from the detector defaults.
JOB_PARAMETERS: dict[str, dict] = {
    "brute_force_logins": {"lookback": REVIEW_PERIOD},
    "credential_stuffing": {"lookback": REVIEW_PERIOD},
    "multi_ip_logins": {"lookback": REVIEW_PERIOD},
    "new_user_agents": {},
    "sensitive_endpoint_access": {},
    "hourly_denials": {},
    "request_floods": {"lookback": REVIEW_PERIOD},
    "slow_requests": {},
    "privileged_actions": {},
    "unaudited_transactions": {},
    "inactive_user_activity": {},
    "audit_id_gaps": {},
    "failed_logins_by_ip": {"lookback": REVIEW_PERIOD},
    "failed_logins_by_user": {"lookback": REVIEW_PERIOD},
    "password_spraying": {"lookback": REVIEW_PERIOD},
    "ip_churn": {"lookback": REVIEW_PERIOD},
    "new_login_ips": {},
    "request_rate_by_ip": {"lookback": REVIEW_PERIOD},
    "request_rate_by_user": {"lookback": REVIEW_PERIOD},
    "hot_endpoints": {"lookback": REVIEW_PERIOD},
    "denials_by_ip": {"lookback": REVIEW_PERIOD},
    "server_errors_by_endpoint": {"lookback": REVIEW_PERIOD},
    "latency_outliers": {"baseline": REVIEW_PERIOD, "lookback": timedelta(hours=24)},
    "critical_actions": {"lookback": REVIEW_PERIOD},
    "audit_bursts": {"lookback": REVIEW_PERIOD},
    "logins_with_denials": {"lookback": REVIEW_PERIOD},
    "new_endpoints": {},
    "inactive_user_logins": {},
    "takeover_after_guessing": {"lookback": REVIEW_PERIOD},
    "new_device_and_ip_logins": {},
    "critical_actions_after_new_ip": {"lookback": REVIEW_PERIOD},
    "password_reset_bursts": {"lookback": REVIEW_PERIOD},
    "denial_spikes": {"lookback": REVIEW_PERIOD},
}


def _load(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Apply the session settings every job assumes (UTC above all), then read tables."""
    configure(spark)
    return load_tables(spark, tables_dir) if names is None else load_tables(spark, tables_dir, names)


def evaluation_time(spark: SparkSession, default: datetime = DEFAULT_AS_OF) -> datetime:
    """The instant detectors evaluate at for this session."""
    value = spark.conf.get(AS_OF_CONF, None)
    return to_instant(value) if value else default


def job_parameters(name: str) -> dict:
    return dict(JOB_PARAMETERS.get(name, {}))


def _run(spark: SparkSession, tables_dir: str, detector, name: str, *tables: str) -> DataFrame:
    """Read ``tables`` and run ``detector`` with the job's parameters (and instant, if it takes one)."""
    loaded = _load(spark, tables_dir, tables)
    kwargs = job_parameters(name)
    if "as_of" in inspect.signature(detector).parameters:
        kwargs["as_of"] = evaluation_time(spark)
    return detector(*(loaded[t] for t in tables), **kwargs)


def brute_force_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.brute_force_logins, "brute_force_logins", "auth_events")


def credential_stuffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.credential_stuffing, "credential_stuffing", "auth_events")


def failed_logins_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.failed_logins_by_ip, "failed_logins_by_ip", "auth_events")


def failed_logins_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.failed_logins_by_user, "failed_logins_by_user", "auth_events", "users")


def password_spraying(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.password_spraying, "password_spraying", "auth_events")


def multi_ip_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.multi_ip_logins, "multi_ip_logins", "auth_events")


def ip_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.ip_churn, "ip_churn", "auth_events", "users")


def new_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.new_user_agents, "new_user_agents", "auth_events")


def new_login_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.new_login_ips, "new_login_ips", "auth_events", "users")


def new_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.new_endpoints, "new_endpoints", "api_requests", "users")


def logins_with_denials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark, tables_dir, takeover.logins_with_denials, "logins_with_denials", "auth_events", "api_requests", "users"
    )


def inactive_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark, tables_dir, takeover.inactive_user_activity, "inactive_user_activity", "api_requests", "users"
    )


def inactive_user_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.inactive_user_logins, "inactive_user_logins", "auth_events", "users")


def takeover_after_guessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.takeover_after_guessing, "takeover_after_guessing", "auth_events")


def new_device_and_ip_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, takeover.new_device_and_ip_logins, "new_device_and_ip_logins", "auth_events")


def sensitive_endpoint_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.sensitive_endpoint_access, "sensitive_endpoint_access", "api_requests")


def hourly_denials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.hourly_denials, "hourly_denials", "api_requests")


def request_floods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.request_floods, "request_floods", "api_requests")


def request_rate_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.request_rate_by_ip, "request_rate_by_ip", "api_requests")


def request_rate_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.request_rate_by_user, "request_rate_by_user", "api_requests", "users")


def hot_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.hot_endpoints, "hot_endpoints", "api_requests")


def denials_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.denials_by_ip, "denials_by_ip", "api_requests")


def server_errors_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.server_errors_by_endpoint, "server_errors_by_endpoint", "api_requests")


def slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.slow_requests, "slow_requests", "api_requests")


def latency_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.latency_outliers, "latency_outliers", "api_requests")


def privileged_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, audit.privileged_actions, "privileged_actions", "audit_log")


def critical_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, audit.critical_actions, "critical_actions", "audit_log", "users")


def audit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, audit.audit_bursts, "audit_bursts", "audit_log", "users")


def unaudited_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark, tables_dir, audit.unaudited_transactions, "unaudited_transactions", "transactions", "audit_log"
    )


def audit_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, audit.audit_id_gaps, "audit_id_gaps", "audit_log")


def password_reset_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, credential.password_reset_bursts, "password_reset_bursts", "auth_events")


def denial_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, api_abuse.denial_spikes, "denial_spikes", "api_requests")


def audit_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = _load(spark, tables_dir, ("transactions", "audit_log"))
    return audit.audit_coverage_daily(loaded["transactions"], loaded["audit_log"])


def critical_actions_after_new_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark,
        tables_dir,
        audit.critical_actions_after_new_ip,
        "critical_actions_after_new_ip",
        "audit_log",
        "auth_events",
    )


# ---------------------------------------------------------------------------
# Reference SQL of each job, with the job's own parameters filled in.

# Reference SQL of each job: (statement, function whose defaults fill it).
REFERENCE_SQL = {
    "brute_force_logins": (credential.BRUTE_FORCE_LOGINS_SQL, credential.brute_force_logins),
    "credential_stuffing": (credential.CREDENTIAL_STUFFING_SQL, credential.credential_stuffing),
    "failed_logins_by_ip": (credential.FAILED_LOGINS_BY_IP_SQL, credential.failed_logins_by_ip),
    "password_spraying": (credential.PASSWORD_SPRAYING_SQL, credential.password_spraying),
    "password_reset_bursts": (credential.PASSWORD_RESET_BURSTS_SQL, credential.password_reset_bursts),
    "multi_ip_logins": (takeover.MULTI_IP_LOGINS_SQL, takeover.multi_ip_logins),
    "new_user_agents": (takeover.NEW_USER_AGENTS_SQL, takeover.new_user_agents),
    "new_login_ips": (takeover.NEW_LOGIN_IPS_SQL, takeover.new_login_ips),
    "new_endpoints": (takeover.NEW_ENDPOINTS_SQL, takeover.new_endpoints),
    "logins_with_denials": (takeover.LOGINS_WITH_DENIALS_SQL, takeover.logins_with_denials),
    "inactive_user_logins": (takeover.INACTIVE_USER_LOGINS_SQL, takeover.inactive_user_logins),
    "takeover_after_guessing": (takeover.TAKEOVER_AFTER_GUESSING_SQL, takeover.takeover_after_guessing),
    "new_device_and_ip_logins": (takeover.NEW_DEVICE_AND_IP_LOGINS_SQL, takeover.new_device_and_ip_logins),
    "sensitive_endpoint_access": (api_abuse.SENSITIVE_ENDPOINT_ACCESS_SQL, api_abuse.sensitive_endpoint_access),
    "hourly_denials": (api_abuse.HOURLY_DENIALS_SQL, api_abuse.hourly_denials),
    "request_floods": (api_abuse.REQUEST_FLOODS_SQL, api_abuse.request_floods),
    "request_rate_by_ip": (api_abuse.REQUEST_RATE_BY_IP_SQL, api_abuse.request_rate_by_ip),
    "hot_endpoints": (api_abuse.HOT_ENDPOINTS_SQL, api_abuse.hot_endpoints),
    "denials_by_ip": (api_abuse.DENIALS_BY_IP_SQL, api_abuse.denials_by_ip),
    "server_errors_by_endpoint": (api_abuse.SERVER_ERRORS_BY_ENDPOINT_SQL, api_abuse.server_errors_by_endpoint),
    "slow_requests": (api_abuse.SLOW_REQUESTS_SQL, api_abuse.slow_requests),
    "latency_outliers": (api_abuse.LATENCY_OUTLIERS_SQL, api_abuse.latency_outliers),
    "denial_spikes": (api_abuse.DENIAL_SPIKES_SQL, api_abuse.denial_spikes),
    "seasonal_denial_baseline": (seasonal.SEASONAL_DENIAL_BASELINE_SQL, seasonal.denial_baseline),
    "privileged_actions": (audit.PRIVILEGED_ACTIONS_SQL, audit.privileged_actions),
    "unaudited_transactions": (audit.UNAUDITED_TRANSACTIONS_SQL, audit.unaudited_transactions),
    "audit_id_gaps": (audit.AUDIT_ID_GAPS_SQL, audit.audit_id_gaps),
    "audit_coverage_daily": (audit.AUDIT_COVERAGE_DAILY_SQL, audit.audit_coverage_daily),
    "login_hour_outliers": (behaviour.LOGIN_HOUR_OUTLIERS_SQL, behaviour.login_hour_outliers),
    "attack_episodes": (episodes.ATTACK_EPISODES_SQL, episodes.attack_episodes),
    "linked_accounts_by_ip": (behaviour.LINKED_ACCOUNTS_BY_IP_SQL, behaviour.linked_accounts_by_ip),
    "daily_security_metrics": (metrics.DAILY_SECURITY_METRICS_SQL, metrics.daily_security_metrics),
    "login_failure_histogram": (metrics.LOGIN_FAILURE_HISTOGRAM_SQL, metrics.login_failure_histogram),
    "request_rate_histogram": (metrics.REQUEST_RATE_HISTOGRAM_SQL, metrics.request_rate_histogram),
    "daily_top_talkers": (metrics.DAILY_TOP_TALKERS_SQL, metrics.daily_top_talkers),
    "constraint_violations": (integrity.CONSTRAINT_VIOLATIONS_SQL, None),
    "quarantine_invalid_rows": (integrity.QUARANTINE_REASONS_SQL, None),
    "load_security_tables": (integrity.LOAD_OUTCOME_SQL, None),
    "reset_store": (store.STORED_ROW_COUNTS_SQL, None),
}

def signature_defaults(fn) -> dict:
    """Default values of ``fn``'s parameters that have one (none for ``None``)."""
    if fn is None:
        return {}
    return {
        k: p.default
        for k, p in inspect.signature(fn).parameters.items()
        if p.default is not inspect.Parameter.empty
    }


def _sql_instant(value: datetime) -> str:
    return "TIMESTAMPTZ '" + value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"


def sql_fields(params: dict, as_of: datetime) -> dict:
    """Format fields of a reference statement from a job's parameters."""
    fields = {}
    for key, value in params.items():
        if isinstance(value, timedelta):
            fields[f"{key}_seconds"] = int(value.total_seconds())
        else:
            fields[key] = value
    if "lookback" in params:
        fields["cutoff"] = _sql_instant(cutoff(as_of, params["lookback"]))
    if "trailing_hours" in params and "lookback" in params:
        fields["trailing_start"] = _sql_instant(
            cutoff(as_of, params["lookback"] + timedelta(hours=params["trailing_hours"]))
        )
    if "history" in params and "lookback" in params:
        fields["history_cutoff"] = _sql_instant(cutoff(as_of, params["lookback"] + params["history"]))
    if "baseline" in params:
        fields["baseline_cutoff"] = _sql_instant(cutoff(as_of, params["baseline"]))
    if "sigmas" in params:
        ratio = Fraction(params["sigmas"]).limit_denominator(1_000_000) ** 2
        fields["sigma_num"], fields["sigma_den"] = ratio.numerator, ratio.denominator
    return fields


def job_sql(name: str, as_of: datetime | None = None, review: bool = True) -> str | None:
    """DuckDB statement stating what job ``name`` returns, or None when it has none.

    Without ``review`` the detector keeps its default windows.
    """
    if name in SUMMARY_SQL:
        detectors, builder = SUMMARY_SQL[name]
        return builder({d: job_sql(d, as_of or TRIAGE_AS_OF, review=False) for d in detectors})
    if name not in REFERENCE_SQL:
        return None
    template, detector = REFERENCE_SQL[name]
    params = {**signature_defaults(detector), **(job_parameters(name) if review else {})}
    return template.format(**sql_fields(params, to_instant(as_of or DEFAULT_AS_OF)))


# ---------------------------------------------------------------------------
# Integrity, triage, dashboards, approximate statistics, behaviour and packs.



def _stamp(as_of: datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%SZ")


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.constraint_violations(_load(spark, tables_dir, tuple(SECURITY_TABLES)))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _load(spark, tables_dir, tuple(SECURITY_TABLES))
    return integrity.quarantine(spark, tables, output_location(spark, "quarantine"))


def audit_details_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.audit_details(_load(spark, tables_dir, ("audit_log",))["audit_log"])


def _review_overrides(names) -> dict:
    return {name: job_parameters(name) for name in names}


def ip_threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, ("auth_events", "api_requests"))
    return triage.ip_threat_summary(
        t["auth_events"],
        t["api_requests"],
        as_of=evaluation_time(spark, TRIAGE_AS_OF),
    )


def user_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, ("auth_events", "api_requests", "users"))
    return triage.user_risk_summary(
        t["auth_events"],
        t["api_requests"],
        t["users"],
        as_of=evaluation_time(spark, TRIAGE_AS_OF),
    )


def daily_security_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, ("auth_events", "api_requests", "audit_log"))
    return metrics.daily_security_metrics(t["auth_events"], t["api_requests"], t["audit_log"])


def login_failure_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.login_failure_histogram(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def request_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.request_rate_histogram(_load(spark, tables_dir, ("api_requests",))["api_requests"])


def daily_top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_top_talkers(_load(spark, tables_dir, ("api_requests",))["api_requests"])


def approx_distinct_ips_per_user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_ips_per_user_daily(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def approx_distinct_targets_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_targets_per_ip(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_latency_percentiles(_load(spark, tables_dir, ("api_requests",))["api_requests"])


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_ips(_load(spark, tables_dir, ("api_requests",))["api_requests"])


def login_hour_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    auth = _load(spark, tables_dir, ("auth_events",))["auth_events"]
    return behaviour.login_hour_outliers(auth, as_of=evaluation_time(spark), **job_parameters("login_hour_outliers"))


def attack_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.attack_episodes(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def attack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with a login, then many denied requests, then a critical action."""
    return sequences.attack_sequences(*_load(spark, tables_dir, ("auth_events", "api_requests", "audit_log")).values())


def endpoint_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and errors per endpoint template; the template of every path goes to a new output folder."""
    out = output_location(spark, "endpoint_templates", uuid.uuid4().hex)
    return endpoints.endpoint_templates(_load(spark, tables_dir, ("api_requests",))["api_requests"], out)


def heavy_address_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks behind the failed logins of all time."""
    return networks.heavy_address_ranges(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def seasonal_denial_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual denials per hour of the week, built up from one date's requests after the other."""
    api = _load(spark, tables_dir, ("api_requests",))["api_requests"]
    location = output_location(spark, "denial_baseline", uuid.uuid4().hex)
    days = api.select(F.to_date("event_time").alias("day")).dropna().distinct().orderBy("day").collect()
    for (day,) in days:
        start = datetime.combine(day, time(), UTC)
        seasonal.merge_dates(api.where(F.col("event_time").between(start, start + timedelta(days=1, microseconds=-1))), location)
    return seasonal.denial_baseline(spark, location)


def takeover_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, impact.takeover_impact, "takeover_impact", "auth_events", "api_requests", "audit_log")


def login_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many confirmed takeovers of the review window each login rule finds."""
    auth = _load(spark, tables_dir, ("auth_events",))["auth_events"]
    reviews = conform(read_raw(spark, table_path(tables_dir, "login_reviews")), LOGIN_REVIEWS)
    return rule_quality.login_rule_quality(auth, reviews, as_of=evaluation_time(spark))


def linked_accounts_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.linked_accounts_by_ip(_load(spark, tables_dir, ("auth_events",))["auth_events"])


def run_check_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = evaluation_time(spark)
    tables = _load(spark, tables_dir)
    out = output_location(spark, "check_pack", _stamp(as_of))
    return packs.run_check_pack(spark, tables, as_of, out, _review_overrides(packs.CHECK_PACK))


def run_anomaly_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = evaluation_time(spark)
    tables = _load(spark, tables_dir)
    out = output_location(spark, "anomaly_pack", _stamp(as_of))
    return packs.run_anomaly_pack(spark, tables, as_of, out, _review_overrides(packs.ANOMALY_PACK))


def backfill_daily_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both packs at default parameters for each day of the review period.

    Every run writes to a folder of its own, so its findings are those of the tables as they
    are now. To resume an interrupted run, call ``packs.backfill_daily_findings`` on its folder.
    """
    as_of = evaluation_time(spark)
    last = (as_of - timedelta(days=1)).date()
    first = (as_of - REVIEW_PERIOD).date()
    out = output_location(spark, "daily_findings", f"{first.isoformat()}_{last.isoformat()}", uuid.uuid4().hex)
    return packs.backfill_daily_findings(spark, _load(spark, tables_dir), first, last, out)


SUMMARY_SQL = {
    "ip_threat_summary": (triage.IP_DETECTORS, triage.ip_threat_summary_sql),
}


# ---------------------------------------------------------------------------
# Store jobs.  Each source directory gets its own store under the store location.


def _folder_name(tables_dir: str) -> str:
    """A name of its own for each source directory, beginning with the directory's last part."""
    path = os.path.normpath(tables_dir)
    return f"{os.path.basename(path)}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def store_for(spark: SparkSession, tables_dir: str) -> str:
    """The store that holds the tables loaded from ``tables_dir``."""
    return os.path.join(store_location(spark), _folder_name(tables_dir))


def initialize_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _load(spark, tables_dir, tuple(SECURITY_TABLES))
    return store.initialize_store(spark, tables, store_for(spark, tables_dir))


def reset_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _load(spark, tables_dir, tuple(SECURITY_TABLES))
    return store.reset_store(spark, tables, store_for(spark, tables_dir))


def alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked findings of the threshold detectors on the stored logs, at their default windows.

    The store is first filled with the tables of ``tables_dir`` as they are now.
    """
    reset_store(spark, tables_dir)
    stored = store.read_store(spark, store_for(spark, tables_dir))
    found = report.alert_report(stored, as_of=evaluation_time(spark, TRIAGE_AS_OF))
    return report.write_report(found, output_location(spark, "alert_report", uuid.uuid4().hex))


def nightly_security_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and store the tables, then report the findings of the last full day and which of them are new."""
    tables = _load(spark, tables_dir, tuple(SECURITY_TABLES))
    day = (evaluation_time(spark, TRIAGE_AS_OF) - timedelta(days=1)).date()
    location = os.path.join(store_location(spark), "nightly", _folder_name(tables_dir))
    out = output_location(spark, "nightly", day.isoformat(), uuid.uuid4().hex)
    return nightly.nightly_security_run(spark, tables, day, location, out)


def load_security_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw tables and replace the loaded store with them if they are clean."""

    raw = {t: read_raw(spark, table_path(tables_dir, t)) for t in SECURITY_TABLES}
    location = os.path.join(store_location(spark), "loaded", _folder_name(tables_dir))
    return store.load_security_tables(spark, raw, location, "overwrite", evaluation_time(spark))


def login_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the takeover-risk model on history and score the review window's logins."""
    t = _load(spark, tables_dir, ("auth_events", "api_requests", "users"))
    return login_risk(
        t["auth_events"], t["api_requests"], t["users"], as_of=evaluation_time(spark), lookback=REVIEW_PERIOD
    )

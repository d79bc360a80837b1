"""Attack episodes, rule quality and the ranked report, on rows with answers worked out by hand."""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from logwarden.plans import report
from logwarden.plans.episodes import attack_episodes
from logwarden.plans.rule_quality import login_rule_quality
from logwarden.sources import store
from tests import builders as b
from tests.builders import AS_OF, at
from tests.conftest import spark_rows

BAD = "203.0.113.5"


def login(event_id, user, minutes, success=False, ip=BAD, agent="a"):
    return (event_id, user, ip, agent, "login", success, at(minutes))


def test_episodes_end_after_a_longer_pause(spark):
    # Made-up accounts. The pauses are exactly 15 minutes, then 15 minutes and a second.
    rows = [login(1, 1, 0), login(2, 2, 15), login(3, None, 30), login(4, 1, 45 + 1 / 60), login(5, 1, 46)]
    rows += [login(6, 1, 5, True), login(7, 2, 10, True), login(8, 2, 45, True), login(9, 3, 20, True), login(1, 1, 0)]
    got = attack_episodes(b.auth(spark, rows), min_failures=2).orderBy("started").collect()
    assert [(r["failed_logins"], r["targeted_users"], r["opened_users"]) for r in got] == [(3, 2, 2), (2, 1, 0)]
    assert attack_episodes(b.auth(spark, rows), min_failures=4).count() == 0


def test_rule_quality_counts_hits_and_misses(spark):
    # Made-up logins: 10 follows five guesses, 11 and 12 do not; 13 is a failed login.
    rows = [login(i, 1, -20 + i) for i in range(5)] + [login(10, 1, -5, True), login(11, 2, -4, True), login(12, 3, -3, True), login(13, 4, -2)]
    reviews = spark.createDataFrame([(10, True), (11, True), (12, None), (13, True), (99, True)], "event_id bigint, confirmed boolean")
    got = {r["rule"]: tuple(r)[1:] for r in login_rule_quality(b.auth(spark, rows), reviews, as_of=AS_OF).collect()}
    columns = login_rule_quality(b.auth(spark, rows), reviews, as_of=AS_OF).columns
    assert columns == ["rule", "flagged", "reviewed", "confirmed", "missed", "precision", "recall"]
    assert got == {
        "takeover_after_guessing": (1, 1, 1, 1, 1.0, 0.5),
        "new_device_and_ip_logins": (3, 2, 2, 0, 1.0, 1.0),
        "login_hour_outliers": (0, 0, 0, 2, None, 0.0),
    }


def test_report_ranks_findings_and_prunes_dates(spark):
    # Made-up addresses: two tie for second place.
    auth = b.auth(spark, b.failures(0, 1, "a", 9) + b.failures(20, 1, "b", 6) + b.failures(40, 1, "c", 6) + b.failures(60, 1, "d", 5))
    raw = {"users": b.users(spark, []), "auth_events": auth, "api_requests": b.api(spark, []), "audit_log": b.audit(spark, [])}
    location = os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex)
    store.initialize_store(spark, raw, location)
    stored = store.read_store(spark, location)
    found = report.alert_report(stored, as_of=AS_OF)
    ranked = found.where("detector = 'brute_force_logins'").select("ip_address", "severity", "position")
    assert spark_rows(ranked) == [("a", 9, 1), ("b", 6, 2), ("c", 6, 2), ("d", 5, 4)]
    assert spark_rows(found) == spark_rows(report.alert_report(raw, as_of=AS_OF))
    wider = report.alert_report(stored, as_of=AS_OF + timedelta(hours=2), overrides={"brute_force_logins": {"lookback": timedelta(hours=3), "min_failures": 9}})
    assert wider.where("detector = 'brute_force_logins'").count() == 1
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters", 1)[1][:300]

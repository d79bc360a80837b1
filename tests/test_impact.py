"""What follows a takeover, and account profiles merged from batches, on hand-made rows."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from logwarden.plans.impact import takeover_impact
from logwarden.plans.profiles import merge_profiles, read_profiles
from tests import builders as b
from tests.builders import AS_OF, at


def test_takeover_impact_counts_what_the_intruder_did(spark):
    logins = b.failures(1, 7, "ip-x", 5, minutes=-10) + [(50, 7, "ip-x", "agent-a", "login", True, at(-5)), (51, 8, "ip-y", "agent-a", "login", True, at(-5))]
    requests = b.requests(1, 7, "ip-x", 2, path="/ADMIN/roles", status=403) + b.requests(10, 7, "ip-x", 1, minutes=-5)
    requests += requests[:1]  # sent twice
    requests += b.requests(20, 7, "ip-z", 1) + b.requests(30, 7, "ip-x", 1, minutes=-6) + b.requests(40, 7, None, 1)
    requests += b.requests(50, 7, "ip-x", 1, minutes=56)  # after the hour that is followed
    records = [
        (1, 7, "export_data", "report", "1", '{"records": 40}', at(1)),
        (2, 7, "export_data", "report", "1", None, at(2)),
        (3, 7, "role_change", "user", "1", '{"records": 9}', at(55)),
        (4, 7, "login", "user", "1", None, at(3)),
    ]
    found = takeover_impact(b.auth(spark, logins), b.api(spark, requests), b.audit(spark, records), as_of=AS_OF, follow=timedelta(hours=1))
    row = found.drop("login_time", "last_activity").collect()
    assert [tuple(r) for r in row] == [(50, 7, "ip-x", 3, 2, 2, 3, 40)]
    assert found.where(f"last_activity = timestamp '{at(55).isoformat()}'").count() == 1


def test_takeover_without_activity_counts_zero(spark):
    logins = b.failures(1, 7, "ip-x", 5, minutes=-10) + [(50, 7, "ip-x", "agent-a", "login", True, at(-5))]
    row = takeover_impact(b.auth(spark, logins), b.api(spark, []), b.audit(spark, []), as_of=AS_OF).first()
    assert tuple(row)[4:] == (0, 0, 0, 0, 0, None)


def test_profiles_do_not_depend_on_batches(spark):
    logins = [(n, 1, f"ip-{n % 2}", None, "login", True, at(n)) for n in range(6)] + [(9, None, "ip-0", "agent-a", "login", True, at(9))]
    requests = b.requests(1, 1, "ip-0", 1, path="/late", minutes=-30)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_profiles(spark, location).count() == 0
    for rows in (logins[4:], logins[:2], logins[4:], logins[2:4]):
        profile = merge_profiles(b.auth(spark, rows), b.api(spark, requests), location)
    whole = merge_profiles(b.auth(spark, logins), b.api(spark, requests), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sorted(map(tuple, profile.collect())) == sorted(map(tuple, whole.collect()))
    spans = {r["value"]: r["last_seen"] - r["first_seen"] for r in profile.collect()}
    assert spans == {"ip-0": timedelta(minutes=4), "ip-1": timedelta(minutes=4), "/late": timedelta(0)}

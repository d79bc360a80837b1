"""The nightly job on rows with findings worked out by hand."""

from __future__ import annotations

import os
import uuid

from logwarden.plans.nightly import nightly_security_run
from logwarden.sources import store
from tests import builders as b
from tests.builders import AS_OF, at
from tests.conftest import spark_rows


def new_folder(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex)


def test_findings_of_the_day_are_new_unless_the_day_before_had_them(spark):
    # Made-up addresses: "old" attacks on both days, "new" on the last one, "past" only before, and
    # "later" after the day has ended. "bad" would be found, but its rows name no known account.
    yesterday, before, today = -24 * 60, -48 * 60, -60
    rows = b.failures(0, 1, "old", 6, yesterday) + b.failures(20, 1, "old", 9, before) + b.failures(40, 1, "new", 7, yesterday)
    rows += b.failures(60, 1, "past", 8, before) + b.failures(80, 1, "later", 9, today) + b.failures(100, 99, "bad", 9, yesterday)
    tables = {
        "users": b.users(spark, [(1, "u1@x", "active", AS_OF)]),
        "auth_events": b.auth(spark, rows + rows[:6]),  # repeated rows count once
        "api_requests": b.api(spark, []),
        "audit_log": b.audit(spark, []),
    }
    location = new_folder(spark)
    expected = [("new", 7, 1, True), ("old", 6, 2, False)]
    for _ in range(2):  # a second run doubles nothing
        out = new_folder(spark)
        found = nightly_security_run(spark, tables, at(yesterday).date(), location, out)
        brute = found.where("detector = 'brute_force_logins'").select("ip_address", "severity", "position", "is_new")
        assert spark_rows(brute) == expected
        assert store.read_stored(spark, location, "auth_events").count() == len(rows) - 9
    aside = spark.read.parquet(os.path.join(out, "checked", "auth_events")).where("verdict = 'rejected'")
    assert {(r["ip_address"], r["reasons"][0]["reason"]) for r in aside.collect()} == {("bad", "foreign_key")}

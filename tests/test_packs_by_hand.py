"""Both packs on a few rows whose findings are worked out by hand. All rows are made up."""

from __future__ import annotations

import pytest

from logwarden.plans import packs
from tests import builders as b
from tests.builders import AS_OF, T0

GUESSER = "203.0.113.77"


@pytest.fixture(scope="module")
def found(spark):
    users = b.users(spark, [(11, "mira@example.org", "ACTIVE", T0), (12, "olu@example.org", "LOCKED", T0)])
    guesses = [(i, 11, GUESSER, "curl/8", "login", False, T0) for i in range(100, 130)]
    auth = b.auth(spark, [*guesses, (130, 11, GUESSER, "curl/8", "login", True, T0)])
    api = b.api(spark, [(200, 12, "198.51.100.4", "GET", "/reports/7", 200, 45, T0)])
    audit = b.audit(spark, [(300, 11, "role_change", "user", "12", "{}", T0), (301, 11, "page_viewed", "report", "7", "{}", T0)])
    tables = {"users": users, "auth_events": auth, "api_requests": api, "audit_log": audit}
    return {**packs.pack_results(packs.CHECK_PACK, tables, AS_OF), **packs.pack_results(packs.ANOMALY_PACK, tables, AS_OF)}


def test_thirty_guesses_at_one_account(found):
    row = found["brute_force_logins"].first()
    assert (row["user_id"], row["ip_address"], row["failed_attempts"]) == (11, GUESSER, 30)


def test_first_login_is_from_a_new_address(found):
    assert [(r["email"], r["ip_address"]) for r in found["new_login_ips"].collect()] == [("mira@example.org", GUESSER)]


def test_request_of_a_locked_account(found):
    assert [r["request_id"] for r in found["inactive_user_activity"].collect()] == [200]


def test_only_the_role_change_is_privileged(found):
    assert [r["audit_id"] for r in found["privileged_actions"].collect()] == [300]

"""Boundary behaviour of the detectors at their default parameters."""

from __future__ import annotations

from datetime import timedelta

from logwarden.plans import audit
from tests import builders as b
from tests.builders import AS_OF, at


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_privileged_and_critical_lists_differ(spark):
    accounts = b.users(spark, [(1, "a@t", "ACTIVE", None)])
    data = [(1, 1, "user_deleted", "user", "5", "{}", at()), (2, 1, "delete_user", "user", "6", "{}", at())]
    data += [(3, 1, "ROLE_CHANGE", "user", "7", "{}", at()), (4, 1, "export_data ", "report", "8", "{}", at())]
    log = b.audit(spark, data)
    assert [r["audit_id"] for r in audit.privileged_actions(log, as_of=AS_OF).collect()] == [1]
    assert [r["target_id"] for r in audit.critical_actions(log, accounts, as_of=AS_OF).collect()] == ["6"]


def test_audit_bursts_any_action(spark):
    accounts = b.users(spark, [(1, "a@t", "ACTIVE", None)])
    data = [(i, 1, "profile_update", "user", "1", "{}", at()) for i in range(10)]
    got = audit.audit_bursts(b.audit(spark, data), accounts, as_of=AS_OF).collect()
    assert [(r["actor"], r["actions_15m"]) for r in got] == [("a@t", 10)]


def test_audit_id_gaps(spark):
    log = b.audit(spark, [(i, 1, "a", None, None, None, at()) for i in (3, 4, 7, 20, 20)])
    got = rows(audit.audit_id_gaps(log))
    assert got == [(5, 6), (8, 19)]
    assert audit.audit_id_gaps(b.audit(spark, [(5, 1, "a", None, None, None, at())])).count() == 0
    assert audit.audit_id_gaps(b.audit(spark, [])).count() == 0


def test_unaudited_transactions_text_match(spark):
    tx = b.transactions(spark, [(123, at()), (124, at()), (125, at()), (126, at(-60 * 24 * 30))])
    log = b.audit(
        spark,
        [
            (1, 1, "transaction_created", "transaction", "123", None, at(-60 * 24 * 365)),
            (2, 1, "transaction_updated", "transaction", "124", None, at()),
            (3, 1, "transaction_created", "transaction", " 125", None, at()),
        ],
    )
    got = sorted(r["transaction_id"] for r in audit.unaudited_transactions(tx, log, as_of=AS_OF).collect())
    assert got == [124, 125]


def test_login_hour_outliers_profile(spark):
    from logwarden.plans import behaviour

    # Twenty logins at 09:00 over the past days build the profile; a recent
    # login at 09:00 is usual, one at 03:00 is not.
    history = [(i, 1, "ip", "a", "login", True, at(-60 * 24 * (i + 2), hours=-3)) for i in range(20)]
    recent = [(100, 1, "ip", "a", "login", True, at(-60 * 3)), (101, 1, "ip", "a", "login", True, at(-60 * 9))]
    thin = [(200 + i, 2, "ip", "a", "login", True, at(-60 * 24 * (i + 2))) for i in range(19)]
    thin += [(300, 2, "ip", "a", "login", True, at(-60 * 5))]
    got = behaviour.login_hour_outliers(b.auth(spark, history + recent + thin), as_of=AS_OF).collect()
    assert [(r["event_id"], r["hour"], r["hour_share"]) for r in got] == [(101, 3, 0.0)]

"""The table store: first start, restart, reset, appends and clustering."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logwarden.schemas import LOG_KEYS, SECURITY_TABLES
from logwarden.sources import partitions, store
from logwarden.sources.tables import load_tables
from tests import builders as b
from tests.builders import T0, at


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _tables(spark, sf_dir):
    return load_tables(spark, sf_dir, tuple(SECURITY_TABLES))


def test_initialize_then_restart_changes_nothing(spark, small_dir):
    loc = _fresh()
    tables = _tables(spark, small_dir)
    first = {r["table"]: (r["stored"], r["loaded"]) for r in store.initialize_store(spark, tables, loc).collect()}
    assert all(first[t] == (tables[t].count(), tables[t].count()) for t in SECURITY_TABLES)
    again = {r["table"]: (r["stored"], r["loaded"]) for r in store.initialize_store(spark, tables, loc).collect()}
    assert all(again[t] == (first[t][0], 0) for t in SECURITY_TABLES)
    for t in SECURITY_TABLES:
        assert _multiset(store.read_stored(spark, loc, t)) == _multiset(tables[t])


def test_reset_equals_fresh_start(spark, small_dir):
    loc = _fresh()
    tables = _tables(spark, small_dir)
    store.initialize_store(spark, {t: df.limit(3) for t, df in tables.items()}, loc)
    store.reset_store(spark, tables, loc)
    store.reset_store(spark, tables, loc)
    for t in SECURITY_TABLES:
        assert _multiset(store.read_stored(spark, loc, t)) == _multiset(tables[t])


def test_append_is_idempotent_and_survives_a_stop(spark, small_dir):
    loc = _fresh()
    logs = load_tables(spark, small_dir, tuple(LOG_KEYS))
    mid = at(0)
    store.append_log_batch(spark, {t: df.where(F.col("event_time") < F.lit(mid)) for t, df in logs.items()}, loc, "b0")
    # A run that stopped after one log was stored in part; the batch name is not recorded yet.
    store.append_new_rows(spark, logs["auth_events"].where("event_id % 3 = 0"), loc, "auth_events")
    first = {r["table"]: r for r in store.append_log_batch(spark, logs, loc, "b1").collect()}
    again = {r["table"]: r for r in store.append_log_batch(spark, logs, loc, "b1").collect()}
    for t, key in LOG_KEYS.items():
        distinct = logs[t].select(key).distinct().count()
        assert first[t]["stored"] == distinct
        assert again[t]["appended"] == 0 and again[t]["stored"] == distinct
        stored = store.read_stored(spark, loc, t)
        assert stored.count() == stored.select(key).distinct().count()


def test_cluster_keeps_rows_and_partitions_by_date(spark, small_dir):
    loc = _fresh()
    tables = _tables(spark, small_dir)
    store.initialize_store(spark, tables, loc)
    report = store.cluster_log_tables(spark, loc)
    for t in LOG_KEYS:
        assert report.where(F.col("table") == t).agg(F.sum("rows")).first()[0] == tables[t].count()
        assert _multiset(store.read_stored(spark, loc, t)) == _multiset(tables[t])
        laid = store.read_stored(spark, loc, t, with_dates=True)
        assert laid.where(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).count() == 0


def test_a_stopped_replacement_is_finished_by_the_next_writer(spark, monkeypatch):
    loc = _fresh()
    rows = b.auth(spark, b.failures(1, 1, "ip", 3) + b.failures(10, 1, "ip", 2, minutes=3 * 1440))
    store.append_log_batch(spark, {"auth_events": rows}, loc, "b0")
    with monkeypatch.context() as patch:
        patch.setattr(partitions, "finish_replacement", lambda *args: None)  # stops before the swap
        changed = store.read_stored(spark, loc, "auth_events", with_dates=True).where("event_id < 10").withColumn("ip_address", F.lit("new"))
        partitions.replace_partitions(changed, os.path.join(loc, "auth_events"), ["event_date"])
    read = lambda: sorted((r["event_id"], r["ip_address"]) for r in store.read_stored(spark, loc, "auth_events").collect())
    assert read() == [(1, "ip"), (2, "ip"), (3, "ip"), (10, "ip"), (11, "ip")]
    store.append_log_batch(spark, {"auth_events": b.auth(spark, b.failures(3, 1, "ip", 2))}, loc, "b1")
    want = [(1, "new"), (2, "new"), (3, "new"), (4, "ip"), (10, "ip"), (11, "ip")]
    assert read() == want
    store.cluster_log_tables(spark, loc)
    assert read() == want


def test_reset_removes_old_files(spark):
    loc = _fresh()
    tables = {"users": b.users(spark, []), "auth_events": b.auth(spark, b.failures(1, 1, "ip", 3)), "api_requests": b.api(spark, []), "audit_log": b.audit(spark, [])}
    store.initialize_store(spark, tables, loc)
    store.cluster_log_tables(spark, loc)
    store.reset_store(spark, {**tables, "auth_events": b.auth(spark, [])}, loc)
    assert spark.read.parquet(os.path.join(loc, "loads")).count() == 1
    assert not [f for f in os.listdir(os.path.join(loc, "auth_events")) if f.startswith("event_date")]


def test_load_refuses_dirty_batch_and_writes_clean_one(spark):
    loc = _fresh()
    users = spark.createDataFrame([(1, "a@t")], "user_id long, email string")
    auth = spark.createDataFrame([(10, 1, "ip", "login", True)], "event_id long, user_id long, ip_address string, event_type string, success boolean")
    api = b.api(spark, [(20, 1, "ip", "GET", "/", 200, 1, at())])
    audit = b.audit(spark, [(30, 1, "role_change", "user", "1", "{}", at())])
    raw = {"users": users, "auth_events": auth, "api_requests": api, "audit_log": audit}
    got = {r["table"]: (r["written"], r["violations"]) for r in store.load_security_tables(spark, raw, loc, "overwrite", at()).collect()}
    assert got == {"users": (1, 0), "auth_events": (1, 0), "api_requests": (1, 0), "audit_log": (1, 0)}
    stored = store.read_stored(spark, loc, "users").first()
    assert stored["status"] == "ACTIVE" and stored["created_at"] is not None
    assert store.read_stored(spark, loc, "auth_events").first()["event_time"] is not None
    # Appending the same ids again breaks the primary keys: nothing is written.
    refused = {r["table"]: (r["written"], r["violations"]) for r in store.load_security_tables(spark, raw, loc, "append", at()).collect()}
    assert all(w == 0 for w, _ in refused.values()) and refused["users"][1] >= 1
    assert store.read_stored(spark, loc, "api_requests").count() == 1
    # An orphan reference also refuses the batch.
    orphan = dict(raw, api_requests=b.api(spark, [(21, 42, "ip", "GET", "/", 200, 1, at())]))
    bad = {r["table"]: r["violations"] for r in store.load_security_tables(spark, orphan, _fresh(), "overwrite", at()).collect()}
    assert bad["api_requests"] == 1


def test_append_mode_accepts_references_to_stored_accounts(spark):
    loc = _fresh()
    base = {
        "users": b.users(spark, [(1, "a@t", "ACTIVE", None)]),
        "auth_events": b.auth(spark, []),
        "api_requests": b.api(spark, []),
        "audit_log": b.audit(spark, []),
    }
    store.load_security_tables(spark, base, loc, "overwrite", at())
    more = {
        "users": b.users(spark, [(2, "b@t", "ACTIVE", None)]),
        "auth_events": b.auth(spark, [(10, 1, "ip", "x", "login", True, at())]),
        "api_requests": b.api(spark, []),
        "audit_log": b.audit(spark, []),
    }
    got = {r["table"]: (r["written"], r["violations"]) for r in store.load_security_tables(spark, more, loc, "append", at()).collect()}
    assert got["auth_events"] == (1, 0) and got["users"] == (1, 0)
    assert store.read_stored(spark, loc, "users").count() == 2


def test_batch_name_is_free_again_after_a_reset(spark, tmp_path):
    location = str(tmp_path / "store")
    users = b.users(spark, [(1, "a@example.org", "ACTIVE", T0)])
    none = {"users": users, "auth_events": b.auth(spark, []), "api_requests": b.api(spark, []), "audit_log": b.audit(spark, [])}
    day = {"auth_events": b.auth(spark, [(1, 1, "192.0.2.1", "agent", "login", True, T0)])}
    store.initialize_store(spark, none, location)
    for _ in range(2):
        assert store.append_log_batch(spark, day, location, "day-1").first()["appended"] == 1
        assert store.append_log_batch(spark, day, location, "day-1").first()["appended"] == 0
        store.reset_store(spark, none, location)

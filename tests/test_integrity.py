"""Constraint checks, quarantine and the JSON details lookup."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logwarden.functions.json_fields import is_valid_json
from logwarden.plans import integrity
from logwarden.sources.tables import apply_defaults, load_tables
from tests import builders as b
from tests.builders import at


def _planted(spark):
    # Made-up rows with one planted violation of each kind.
    users = b.users(spark, [(1, "a@t", "ACTIVE", None), (1, "b@t", "ACTIVE", None), (2, "a@t", None, None), (3, "c@t", "ACTIVE", None)])
    auth = b.auth(spark, [(10, 1, None, "x", "login", True, at()), (11, 99, "ip", "x", "login", True, at()), (12, None, "ip", "x", "login", False, at())])
    api = b.api(spark, [(20, 1, "ip", "GET", "/", 200, 1, at()), (20, 1, "ip", "GET", "/", 200, 1, at())])
    audit = b.audit(spark, [(30, 1, "a", None, None, '{"a":1', at()), (31, 1, "a", None, None, '{"a":1,"a":2}', at()), (32, None, "a", None, None, "3", at())])
    return {"users": users, "auth_events": auth, "api_requests": api, "audit_log": audit}


def test_constraint_violations_counts(spark):
    got = {(r["table"], r["constraint"], r["column"]): r["violations"] for r in integrity.constraint_violations(_planted(spark)).collect()}
    assert len(got) == 14
    assert got[("users", "primary_key", "user_id")] == 2
    assert got[("users", "unique", "email")] == 2
    assert got[("auth_events", "not_null", "ip_address")] == 1
    assert got[("auth_events", "foreign_key", "user_id")] == 1
    assert got[("api_requests", "primary_key", "request_id")] == 2
    assert got[("audit_log", "json", "details")] == 1
    assert got[("audit_log", "foreign_key", "actor_id")] == 0


def test_quarantine_accounts_for_every_distinct_row(spark, sf_dir):
    tables = load_tables(spark, os.path.join(os.path.dirname(sf_dir), "odd"), ("users", "auth_events", "api_requests", "audit_log"))
    split = integrity.split_valid_rows(tables)
    for name, (valid, rejected) in split.items():
        distinct = tables[name].distinct().count()
        assert valid.count() + rejected.count() == distinct
        assert valid.join(rejected.drop("reasons"), valid.columns, "inner").count() == 0
    reasons = integrity.quarantine_reasons(split)
    assert reasons.where(F.col("reason").isNull()).count() == 0


def test_quarantine_repeats_are_not_violations(spark):
    split = integrity.split_valid_rows(_planted(spark))
    valid, rejected = split["api_requests"]
    assert valid.count() == 1 and rejected.count() == 0
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reasons = integrity.quarantine(spark, _planted(spark), out)
    got = {(r["table"], r["row_id"], r["reason"]) for r in reasons.collect()}
    assert ("users", 1, "primary_key") in got and ("users", 2, "unique") in got
    assert ("auth_events", 11, "foreign_key") in got and ("audit_log", 30, "json") in got
    assert ("api_requests", 20, "primary_key") not in got


def test_rows_with_keys_of_their_own_are_not_moved(spark):
    rows = [(n, 1, "ip", "GET", "/", 200, None, at()) for n in range(40)] + [(n, 1, "ip", "GET", "/", 500, None, at()) for n in range(4)]
    api = b.api(spark, rows).repartition(5).withColumn("latency_ms", F.spark_partition_id()).localCheckpoint()
    valid, rejected = integrity.split_valid_rows({**_planted(spark), "api_requests": api})["api_requests"]
    assert valid.where(F.spark_partition_id() == F.col("latency_ms")).count() == valid.count() == 36
    assert rejected.count() == 8


def test_rows_with_keys_of_their_own_are_not_grouped_where_many_keys_repeat(spark, monkeypatch):
    monkeypatch.setattr(integrity, "BROADCAST_VALUES", 0)
    rows = [(n, 1, "ip", "GET", "/", 200, None, at()) for n in range(40)] + [(n, 1, "ip", "GET", "/", status, None, at()) for n in range(4) for status in (200, 500)]
    found = integrity._distinct_rows(b.api(spark, rows), "request_id", "_shared")
    assert sorted((r["request_id"], r["_shared"]) for r in found.collect()) == sorted([(n, n < 4) for n in range(40)] + [(n, True) for n in range(4)])
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()


def test_many_repeated_keys_and_orphans_give_the_same_verdicts(spark, monkeypatch):
    odd = _planted(spark)
    more = b.auth(spark, [(n, user, "ip", "x", "login", True, at()) for n in (None, 50, 51) for user in (1, 98, None)] * 2)
    tables = {**odd, "auth_events": odd["auth_events"].unionByName(more)}

    def verdicts():
        split = integrity.split_valid_rows(tables)
        kept = {name: sorted(map(str, valid.collect())) for name, (valid, _) in split.items()}
        return kept, sorted(map(str, integrity.quarantine_reasons(split).collect()))

    few = verdicts()
    monkeypatch.setattr(integrity, "BROADCAST_VALUES", 0)
    assert verdicts() == few


def test_audit_details_types(spark):
    rows = [
        (1, 1, "role_change", None, None, '{"new_role":"ADMIN","records":5,"amount":1}', at()),
        (2, 1, "export_data", None, None, '{"format":"csv","records":"7","amount":12.5,"currency":"EUR"}', at()),
        (3, 1, "x", None, None, '{"records":1,"records":2}', at()),
        (4, 1, "x", None, None, "[1,2]", at()),
        (5, 1, "x", None, None, '{"cut', at()),
        (6, 1, "x", None, None, None, at()),
        (7, 1, "x", None, None, '{"records":5.5,"new_role":3}', at()),
    ]
    got = {r["audit_id"]: r for r in integrity.audit_details(b.audit(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3, 7]
    assert got[1]["new_role"] == "ADMIN" and got[1]["records"] == 5 and got[1]["amount"] == 1.0
    assert got[2]["records"] is None and got[2]["format"] == "csv" and got[2]["currency"] == "EUR"
    assert got[3]["records"] == 2
    assert got[7]["records"] is None and got[7]["new_role"] is None
    admins = integrity.audit_details(b.audit(spark, rows), F.col("new_role") == "ADMIN").collect()
    assert [r["audit_id"] for r in admins] == [1]


def test_apply_defaults_only_for_absent_columns(spark):
    absent = spark.createDataFrame([(1, "a@t")], "user_id long, email string")
    present = spark.createDataFrame([(1, "a@t", None, None)], "user_id long, email string, status string, created_at timestamp")
    assert apply_defaults(absent, "users", at()).first()["status"] == "ACTIVE"
    assert apply_defaults(absent, "users", at()).first()["created_at"] is not None
    assert apply_defaults(present, "users", at()).first()["status"] is None


@pytest.mark.parametrize("text, valid", [('{"a":1}', True), (" [1, 2] ", True), ("7", True), ('{"a":1} trailing', False), ('{"a":1}}', False), ("1 2", False), ('1], [2', False), ("", False)])
def test_json_is_valid_as_a_whole(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_valid_json("t").alias("ok")).first()
    assert row["ok"] is valid

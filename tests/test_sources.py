"""Typed reads in every supported format."""

from __future__ import annotations

import os
import tempfile

import pytest

from logwarden.schemas import AUTH_EVENTS
from logwarden.sources.tables import read_table
from tests import builders as b
from tests.builders import at


def test_csv_and_json_round_trip_to_declared_types(spark):
    rows = [(1, 7, "10.0.0.1", "agent, with comma", "login", True, at()), (2, None, "::1", None, "logout", None, None)]
    df = b.auth(spark, rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.write.option("header", "true").csv(os.path.join(root, "auth.csv"))
    df.write.json(os.path.join(root, "auth.json"))
    df.write.parquet(os.path.join(root, "auth.parquet"))
    want = sorted(tuple(r) for r in df.collect())
    for fmt in ("csv", "json", "parquet"):
        got = read_table(spark, "auth_events", os.path.join(root, f"auth.{fmt}"), fmt)
        assert [f.dataType for f in got.schema.fields] == [f.dataType for f in AUTH_EVENTS.fields]
        assert sorted(tuple(r) for r in got.collect()) == want, fmt


def test_parquet_with_narrower_ids_is_widened(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(root, "users.parquet")
    spark.createDataFrame([(1, "a@t", "ACTIVE", None)], "user_id int, email string, status string, created_at timestamp").write.parquet(path)
    got = read_table(spark, "users", path)
    assert got.schema["user_id"].dataType.typeName() == "long"
    assert got.first()["user_id"] == 1


def test_json_values_of_another_type_are_errors(spark, tmp_path):
    good = '{"user_id": 1, "email": "a@example.org", "created_at": "2026-03-10T12:00:00Z", "extra": [1]}'
    for name, line in {"good": good, "bad": good.replace("1,", '"one",', 1)}.items():
        (tmp_path / name).write_text(line)
    row = read_table(spark, "users", str(tmp_path / "good"), "json").first()
    assert (row["user_id"], row["status"]) == (1, None) and row["created_at"].minute == 0
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_table(spark, "users", str(tmp_path / "bad"), "json").collect()

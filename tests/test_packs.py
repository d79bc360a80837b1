"""Detection packs, the daily backfill and triage summaries."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from logwarden.plans import packs, triage
from logwarden.schemas import ALL_TABLES
from logwarden.sources.tables import load_tables

AS_OF = datetime(2026, 3, 20, tzinfo=timezone.utc)


def test_check_pack_summary_matches_each_check(spark, small_dir):
    tables = load_tables(spark, small_dir, tuple(ALL_TABLES))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = {r["detector"]: r["findings"] for r in packs.run_check_pack(spark, tables, AS_OF, out).collect()}
    assert list(summary) == list(packs.CHECK_PACK)
    for name, df in packs.pack_results(packs.CHECK_PACK, tables, AS_OF).items():
        assert summary[name] == df.count()
    without = {k: v for k, v in tables.items() if k != "transactions"}
    names = [r["detector"] for r in packs.run_check_pack(spark, without, AS_OF, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()]
    assert "unaudited_transactions" not in names and len(names) == 11


def test_anomaly_pack_overrides_apply(spark, small_dir):
    tables = load_tables(spark, small_dir, tuple(ALL_TABLES))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loose = {"hot_endpoints": {"limit": 3}}
    summary = {r["detector"]: r["findings"] for r in packs.run_anomaly_pack(spark, tables, AS_OF, out, loose).collect()}
    assert len(summary) == 15 and summary["hot_endpoints"] <= 3


def test_backfill_hides_later_rows_and_resumes(spark, small_dir):
    tables = load_tables(spark, small_dir, tuple(ALL_TABLES))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = packs.backfill_daily_findings(spark, tables, date(2026, 3, 10), date(2026, 3, 11), out)
    assert first.count() == 2 * 27
    assert first.where(F.col("findings") < 0).count() == 0
    more = packs.backfill_daily_findings(spark, tables, date(2026, 3, 10), date(2026, 3, 12), out)
    assert more.count() == 3 * 27
    day = {r["detector"]: r["findings"] for r in more.where(F.col("day") == date(2026, 3, 11)).collect()}
    as_of = packs.day_end(date(2026, 3, 11))
    shown = packs.visible_at(tables, as_of)
    assert day["slow_requests"] == packs.pack_results(packs.CHECK_PACK, shown, as_of)["slow_requests"].count()


def test_day_vectorized_counts_equal_daily_replay(spark, sf_dir):
    from logwarden import jobs
    from logwarden.plans.backfill import backfill_counts

    tables = load_tables(spark, sf_dir, tuple(ALL_TABLES))
    first, last = date(2026, 3, 21), date(2026, 3, 23)
    for overrides in (None, {n: jobs.job_parameters(n) for n in (*packs.CHECK_PACK, *packs.ANOMALY_PACK)}):
        got = {(r["day"], r["detector"]): r["findings"] for r in backfill_counts(tables, first, last, overrides).collect()}
        want = {}
        for i in range(3):
            for r in packs.daily_findings(tables, first + __import__("datetime").timedelta(days=i), overrides).collect():
                want[(r["day"], r["detector"])] = r["findings"]
        assert got == want
        assert any(want.values())


def test_triage_lists_are_sorted_and_counted(spark, sf_dir):
    tables = load_tables(spark, sf_dir, ("auth_events", "api_requests", "users"))
    wide = {n: {"lookback": __import__("datetime").timedelta(days=7)} for n in triage.IP_DETECTORS}
    rows = triage.ip_threat_summary(tables["auth_events"], tables["api_requests"], as_of=AS_OF, overrides=wide).collect()
    assert rows, "expected flagged addresses"
    for r in rows:
        assert r["detectors"] == sorted(set(r["detectors"])) and r["detector_count"] == len(r["detectors"])

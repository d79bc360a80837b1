"""Plan shape: filters reach the scan, detectors stay in the JVM, no global funnel."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta, timezone

from logwarden.plans import audit
from logwarden.sources.tables import load_tables

AS_OF = datetime(2026, 3, 20, tzinfo=timezone.utc)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_gap_search_keeps_raw_ids_partitioned(spark, sf_dir):
    log = load_tables(spark, sf_dir, ("audit_log",))["audit_log"]
    plan = _plan(audit.audit_id_gaps(log))
    # Raw ids are spread by bucket; only the per-bucket bounds meet in one partition.
    assert "hashpartitioning(bucket" in plan and "SinglePartition" in plan

"""The weekly denial baseline, merged date by date, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from logwarden.plans.seasonal import denial_baseline, merge_dates
from tests import builders as b

MONDAY = datetime(2026, 3, 9, tzinfo=timezone.utc)


def _denied(start_id, n, **when):
    return [(start_id + k, 1, "ip", "GET", "/x", (401, 403)[k % 2], 1, MONDAY + timedelta(**when)) for k in range(n)]


def test_order_and_repeats_of_dates_do_not_matter(spark, tmp_path):
    first = _denied(0, 7, minutes=4) + _denied(10, 2, minutes=5)
    second = _denied(20, 3, days=7, minutes=59)
    quiet = [(40, 1, "ip", "GET", "/x", None, 1, MONDAY + timedelta(days=1, hours=23)), (41, 1, "ip", "GET", "/x", 401, 1, None)]
    results = []
    for name, order in (("a", (first, second, quiet)), ("b", (quiet, second, first, second, first + first))):
        location = str(tmp_path / name)
        for rows in order:
            merge_dates(b.api(spark, rows), location)
        results.append({r["hour_of_week"]: tuple(r)[1:] for r in denial_baseline(spark, location).collect()})
    assert results[0] == results[1]
    found = results[0]
    assert set(found) == set(range(48))
    # 24 slots in the first hour of both Mondays: 21 quiet ones, then 2, 3 and 7 denials.
    assert found[0] == (24, 0, 3, 7)
    assert found[1] == (24, 0, 0, 0)
    assert found[47] == (12, 0, 0, 0)


def test_nothing_stored(spark, tmp_path):
    assert denial_baseline(spark, str(tmp_path / "none")).count() == 0

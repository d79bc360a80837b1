"""Coordinated attackers, beacons and changed audit records, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations

from logwarden.plans.audit_seal import changed_records, seal_digest, seal_log
from logwarden.plans.beacons import beaconing_clients
from logwarden.plans.coordination import coordinated_attackers
from tests import builders as b
from tests.builders import at


def test_coordinated_attackers_against_all_pairs(spark):
    draw = random.Random(4)
    targets = {}
    for group in range(25):
        wanted = draw.sample(range(2000), 40)
        for machine in range(4):
            targets[f"{group}-{machine}"] = set(draw.sample(wanted, draw.randint(8, 38)))
    rows = [(user, ip) for ip, users in targets.items() for user in users] + [(None, "0-0"), (1, None), (2, None)]
    events = [(n, user, ip, "a", "login", False, at()) for n, (user, ip) in enumerate(rows)]
    other = [(10**6 + n, n, ip, "a", kind, success, at()) for n in range(30) for ip, kind, success in (("x", "login", True), ("y", "logout", False))]
    found = {(r[0], r[1]): r[2:] for r in coordinated_attackers(b.auth(spark, events + events[:200] + other)).collect()}
    wanted = {}
    for first, second in combinations(sorted(targets), 2):
        one, two = targets[first], targets[second]
        similarity = len(one & two) / len(one | two)
        if min(len(one), len(two)) >= 10 and similarity >= 0.5:
            wanted[first, second] = (len(one & two), similarity)
    assert len(wanted) > 30
    assert found.items() <= wanted.items()
    assert len(found) >= 0.9 * len(wanted)


def test_beacons_are_found_and_random_traffic_is_not(spark):
    draw = random.Random(5)
    rows, beats = [], {}

    def client(name, times):
        start = len(rows)
        rows.extend((start + n, 1, name, "GET", "/sync", 200, 1, at() + timedelta(seconds=s)) for n, s in enumerate(times))

    for n, beat in enumerate([60, 61, 300, 3600, 21600, 21600, 777.7]):
        beats[f"beacon-{n}"] = beat
        client(f"beacon-{n}", [beat * (k + draw.choice([-0.1, 0.1, draw.uniform(-0.1, 0.1)])) for k in range(30 + 10 * n)])
    client("short", [300 * k for k in range(29)])
    client("fast", [10 * k for k in range(500)])
    client("same moment", [0] * 40)
    for n in range(100):
        client(f"random-{n}", [draw.uniform(0, 100_000) for _ in range(draw.randint(30, 90))])
    client("missed beats", [600 * k for k in range(60) if k not in (20, 21, 22)])
    rows += [(10**6 + n, 1, ip, "GET", path, 200, 1, when) for n in range(40) for ip, path, when in ((None, "/a", at(n)), ("n", None, at(n)), ("n", "/a", None))]
    found = {r["ip_address"]: r for r in beaconing_clients(b.api(spark, rows + rows[:60])).collect()}
    assert found.keys() == beats.keys()
    for name, beat in beats.items():
        assert abs(found[name]["interval_seconds"] / beat - 1) < 0.05
    assert found["beacon-0"]["requests"] == 30


def _record(n, action="export_data", details="{}"):
    return (n, 7, action, "user", None, details, at(n % 1000, microseconds=n % 3))


def test_changed_audit_records_are_located(spark, tmp_path):
    # Over 1,024 ids and far apart, so that the seal has several levels.
    rows = [_record(n * 5) for n in range(2500)] + [_record(10**12)]
    location = str(tmp_path / "seal")
    overall = seal_log(b.audit(spark, rows + rows[:9]), location)
    assert overall == seal_digest(spark, location)
    assert changed_records(b.audit(spark, rows[::-1] + rows[50:70]), location).count() == 0

    changed = {r[0]: r for r in rows}
    changed[25] = _record(25, action="export_data ")
    changed[5000] = changed[5000][:6] + (changed[5000][6] + timedelta(microseconds=1),)
    changed[5005] = changed[5005][:3] + (None, "user") + changed[5005][5:]  # the same text, one column further on
    del changed[40]
    changed |= {n: _record(n) for n in (26, 10**11, 10**12 + 1)}
    present = [*changed.values(), _record(50, details="another record of a sealed id")]
    found = dict(tuple(r) for r in changed_records(b.audit(spark, present), location).collect())
    assert found == {25: "altered", 5000: "altered", 5005: "altered", 50: "altered", 40: "removed", 26: "inserted", 10**11: "inserted"}
    assert seal_log(b.audit(spark, list(changed.values())), str(tmp_path / "other")) != overall


def test_empty_logs(spark, tmp_path):
    assert coordinated_attackers(b.auth(spark, [])).count() == 0
    assert beaconing_clients(b.api(spark, [])).count() == 0
    location = str(tmp_path / "seal")
    seal_log(b.audit(spark, []), location)
    assert changed_records(b.audit(spark, [_record(1)]), location).count() == 0

"""Ordered steps against a search through all series of events, on made-up rows."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from logwarden.operators.event_sequences import Step, ordered_steps
from logwarden.plans.attack_sequences import attack_sequences
from tests import builders as b
from tests.builders import at

MINUTE = timedelta(minutes=1)
SCHEMA = "kind string, user_id bigint, ip_address string, event_time timestamp"


def _every_match(events, steps):
    """Earliest end per start, by trying every event for every place in the series."""
    order = [i for i, step in enumerate(steps) for _ in range(step.times)]
    found = {}

    def extend(user, ip, start, place, before, step_end):
        if place == len(order):
            key = (user, ip, start)
            found[key] = min(found.get(key, before), before)
            return
        step = steps[order[place]]
        closes = place + 1 == len(order) or order[place + 1] != order[place]
        for kind, who, where, when in events:
            if kind != step.kind or who != user or when is None or (before is not None and when <= before):
                continue
            if where is not None and ip is not None and where != ip:
                continue
            first = start if start is not None else when
            since = first if order[place] == 0 else step_end
            if when - since <= step.within:
                extend(user, ip or where, first, place + 1, when, when if closes else step_end)

    for user in {e[1] for e in events if e[1] is not None}:
        extend(user, None, None, 0, None, None)
    return found


@pytest.mark.parametrize(
    "steps",
    [
        (Step("login"), Step("denial", 2, 4 * MINUTE), Step("critical", 1, 3 * MINUTE)),
        (Step("failure", 3, 20 * MINUTE), Step("login", 1, 9 * MINUTE)),
        (Step("login"), Step("critical", 1, 3 * MINUTE), Step("denial", 2, 6 * MINUTE)),
        (Step("critical", 2, 3 * MINUTE),),
    ],
)
def test_equals_every_series(spark, steps):
    draw = random.Random(len(steps) * 7 + steps[0].times)
    events = []
    for _ in range(160):
        kind = draw.choice(["login", "failure", "denial", "denial", "critical"])
        ip = None if kind == "critical" else draw.choice(["a", "b"])
        events.append((kind, draw.choice([1, 1, 1, 2, None]), ip, draw.choice([None, *(at(m) for m in range(60))])))
    got = ordered_steps(spark.createDataFrame(events + events[:9], SCHEMA), steps, "user_id", "ip_address").collect()
    want = _every_match(set(events), steps)
    utc = lambda t: t.astimezone(at().tzinfo)
    assert {(r[0], r[1], utc(r[2])): utc(r[3]) for r in got} == want and len(got) == len(want) > 0


def test_probing_intruder(spark):
    logins = b.auth(spark, [(1, 7, "x", "agent", "login", True, at(0)), (2, 7, "x", "agent", "LOGIN", True, at(1)), (3, 8, "x", "agent", "login", True, at(0))])
    denials = b.api(spark, [(n, user, "x", "GET", "/", 403, 1, at(5 + n)) for n in range(20) for user in (7, 8)])
    audit = b.audit(spark, [(1, 7, "export_data", None, None, None, at(30)), (2, 8, "export_data", None, None, None, at(23))])
    rows = attack_sequences(logins, denials, audit).collect()
    assert [(r["user_id"], r["ip_address"]) for r in rows] == [(7, "x")]
    assert (rows[0]["completed"] - rows[0]["started"]) == 30 * MINUTE


def test_a_busy_account_over_many_slices(spark):
    hours = [("login", 1, "a", at(60 * h)) for h in range(500)] + [("denial", 1, "a", at(60 * h + 1)) for h in range(500)]
    found = ordered_steps(spark.createDataFrame(hours, SCHEMA), (Step("login"), Step("denial", 1, 5 * MINUTE)), "user_id", "ip_address")
    assert found.count() == 500

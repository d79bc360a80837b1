"""Ordered steps in the events of one subject, each within a time of the step before.

The search runs backwards. Every event that can end the last step completes a match at its own
time. For a step before it, the earliest completion after an event is that of the first event
ending the next step that comes late enough to have all of the next step's events behind it;
a later one is never better. So each step needs running minima over the events in order of
time, no pairs. A match is never longer than the sum of the steps' times, so a busy subject is
cut into slices of that length, each with the events of the one that follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """``times`` events of one ``kind``; the last at most ``within`` after the last of the step before.

    For the first step, ``within`` runs from its own first event.
    """

    kind: str
    times: int = 1
    within: timedelta = timedelta(0)


def _micros(value: timedelta) -> int:
    return value // timedelta(microseconds=1)


def _completed_after(rows: DataFrame, ending: DataFrame, subject: list[str], times: int, within: int) -> DataFrame:
    """``rows`` (subject, ``slice``, ``at``) with ``done``, where ``times`` events of ``ending`` can follow in time.

    ``ending`` has every event of the next step and, where it can end that step, ``done``.
    """
    group = [*subject, "slice"]
    latest_first = Window.partitionBy(*group).orderBy(F.desc("at"))
    able = F.when(F.col("done").isNotNull(), F.struct("at", "done"))
    follow = ending.withColumn("_end", F.min(able).over(latest_first.rowsBetween(Window.unboundedPreceding, 1 - times)))
    # Subjects without any completion need no further look.
    open_ = ending.where("done IS NOT NULL").select(*group).distinct()
    own = rows.join(open_, group, "left_semi")
    both = own.withColumn("_end", F.lit(None).cast(follow.schema["_end"].dataType)).withColumn("_own", F.lit(True)).unionByName(
        follow.drop("done").withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    later = Window.partitionBy(*group).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_end", F.min("_end").over(later)).where("_own")
    done = F.when(F.col("_end.at") <= F.col("at") + within, F.col("_end.done"))
    return found.withColumn("done", done).drop("_end", "_own")


def ordered_steps(events: DataFrame, steps: Sequence[Step], subject: str, place: str) -> DataFrame:
    """Matches of ``steps``: ``subject``, ``place``, ``started`` and ``completed``, the earliest end of a match from there.

    ``events`` has ``kind``, ``subject``, ``place`` and ``event_time``. Events of one match come at
    strictly rising times and from one place; a kind without places (NULL in all its rows) fits
    any. Events without subject or time are ignored, and so are those that repeat.
    """
    if not steps or any(step.times < 1 for step in steps):
        raise ValueError("every step needs at least one event")
    span = max(sum(_micros(step.within) for step in steps), 1)
    timed = events.where(F.col(subject).isNotNull() & F.col("event_time").isNotNull()).select(
        "kind", subject, place, F.unix_micros("event_time").alias("at")
    )
    # An event may belong to a match that began up to one span before it.
    home = F.floor(F.col("at") / F.lit(span))
    sliced = timed.where(F.col("kind").isin([s.kind for s in steps])).distinct().withColumn("slice", F.explode(F.array(home - 1, home)))
    placed = {r["kind"]: r["placed"] for r in timed.groupBy("kind").agg(F.max(F.col(place).isNotNull()).alias("placed")).collect()}
    later_place = [any(placed.get(s.kind, False) for s in steps[i:]) for i in range(len(steps))]

    def of_step(i: int) -> DataFrame:
        """Events of step ``i``, with their place if it matters from there on."""
        rows = sliced.where(F.col("kind") == steps[i].kind).drop("kind")
        if not later_place[i]:
            return rows.drop(place).distinct()
        if placed.get(steps[i].kind, False):
            return rows.where(F.col(place).isNotNull())
        places = sliced.where(F.col(place).isNotNull()).select(subject, "slice", place).distinct()
        return rows.drop(place).join(places, [subject, "slice"])

    last = len(steps) - 1
    reached = of_step(last).withColumn("done", F.col("at"))
    for i in range(last, -1, -1):
        # The first step also needs its own remaining events.
        times, rows = (steps[i].times, of_step(i - 1)) if i else (steps[0].times - 1, of_step(0))
        if times:
            by = [subject, place] if later_place[i] else [subject]
            reached = _completed_after(rows, reached, by, times, _micros(steps[i].within))
    found = reached.where(F.col("done").isNotNull() & (F.col("slice") == F.floor(F.col("at") / F.lit(span))))
    if place not in found.columns:
        found = found.withColumn(place, F.lit(None).cast(events.schema[place].dataType))
    return found.select(subject, place, F.timestamp_micros("at").alias("started"), F.timestamp_micros("done").alias("completed"))

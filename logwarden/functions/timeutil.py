"""Evaluation instants and look-back windows.

A detector is evaluated at an explicit instant ``as_of`` rather than "now", so a
run can be repeated and a past day can be replayed.  A window of length
``lookback`` holds the rows with ``time >= as_of - lookback``; it has no upper
bound, so rows dated after ``as_of`` count.  History is everything strictly
before the cutoff.  A NULL time is in neither.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc


def to_instant(value: datetime | str) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO-8601 text."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def to_delta(value: timedelta | int | float) -> timedelta:
    """A timedelta from a timedelta or a number of seconds."""
    if isinstance(value, timedelta):
        return value
    return timedelta(seconds=value)


def cutoff(as_of: datetime | str, lookback: timedelta | int | float) -> datetime:
    """The first instant inside the window ending at ``as_of``."""
    return to_instant(as_of) - to_delta(lookback)


def _date_pruning(df: DataFrame, edge: datetime, after: bool) -> Column | None:
    # Tables laid out by event date carry ``event_date``; a date predicate lets
    # the scan skip whole partitions, which a time predicate alone does not.
    if "event_date" not in df.columns:
        return None
    day = F.lit(edge.date())
    return F.col("event_date") >= day if after else F.col("event_date") <= day


def in_window(
    df: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | int | float,
    time_col: str = "event_time",
) -> DataFrame:
    """Rows with ``time_col >= as_of - lookback`` (no upper bound)."""
    edge = cutoff(as_of, lookback)
    cond = F.col(time_col) >= F.lit(edge)
    prune = _date_pruning(df, edge, after=True) if time_col == "event_time" else None
    return df.where(cond if prune is None else prune & cond)


def before_window(
    df: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | int | float,
    time_col: str = "event_time",
) -> DataFrame:
    """Rows with ``time_col < as_of - lookback``: the history before a window."""
    edge = cutoff(as_of, lookback)
    cond = F.col(time_col) < F.lit(edge)
    prune = _date_pruning(df, edge, after=False) if time_col == "event_time" else None
    return df.where(cond if prune is None else prune & cond)


def between(
    df: DataFrame,
    start: datetime,
    end: datetime,
    time_col: str = "event_time",
) -> DataFrame:
    """Rows with ``start <= time_col < end``."""
    return df.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))

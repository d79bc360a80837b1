"""Accounts whose events follow the steps of an attack."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import CRITICAL_ACTIONS, is_denied, is_failed_login, is_successful_login
from logwarden.operators.event_sequences import Step, ordered_steps

# A login, then many denied requests, then an action that does harm.
PROBING_INTRUDER = (Step("login"), Step("denial", 20, timedelta(hours=2)), Step("critical", 1, timedelta(hours=2)))


def attack_sequences(auth: DataFrame, api: DataFrame, audit: DataFrame, *, steps: Sequence[Step] = PROBING_INTRUDER) -> DataFrame:
    """Each account and address at which ``steps`` follow one another in time, from every moment they begin.

    Kinds of steps: ``login`` and ``failure`` (logins by outcome), ``denial`` (requests answered with
    401 or 403) and ``critical`` (audited deletions, role changes and exports, which have no address).
    """

    def events(rows: DataFrame, kind: str, account: str = "user_id", address: str | None = "ip_address") -> DataFrame:
        place = F.col(address) if address else F.lit(None).cast("string")
        found = rows.where(place.isNotNull()) if address else rows
        return found.select(F.lit(kind).alias("kind"), F.col(account).alias("user_id"), place.alias("ip_address"), "event_time")

    every = (
        events(auth.where(is_successful_login()), "login")
        .unionByName(events(auth.where(is_failed_login()), "failure"))
        .unionByName(events(api.where(is_denied()), "denial"))
        .unionByName(events(audit.where(F.col("action").isin(*CRITICAL_ACTIONS)), "critical", "actor_id", None))
    )
    return ordered_steps(every, steps, "user_id", "ip_address")

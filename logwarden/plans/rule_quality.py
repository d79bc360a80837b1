"""How well login rules find the takeovers that analysts confirmed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_successful_login
from logwarden.functions.timeutil import in_window
from logwarden.plans.behaviour import login_hour_outliers
from logwarden.plans.takeover import new_device_and_ip_logins, takeover_after_guessing

LOGIN_RULES = {
    "takeover_after_guessing": takeover_after_guessing,
    "new_device_and_ip_logins": new_device_and_ip_logins,
    "login_hour_outliers": login_hour_outliers,
}


def login_rule_quality(
    auth: DataFrame,
    reviews: DataFrame,
    *,
    as_of: datetime,
    lookback: timedelta = timedelta(days=7),
    overrides: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Precision and recall of every login rule, judged by reviewed logins.

    ``overrides`` maps a rule to parameters other than its defaults. Undecided reviews do not
    count. ``missed`` are confirmed takeovers among the window's logins that the rule left out.
    A ratio without any case is NULL.
    """
    overrides = overrides or {}
    verdicts = reviews.where(F.col("confirmed").isNotNull()).groupBy("event_id").agg(F.max("confirmed").alias("confirmed"))
    flagged = [
        rule(auth, as_of=as_of, lookback=lookback, **overrides.get(name, {})).select(F.lit(name).alias("rule"), "event_id", F.lit(True).alias("hit"))
        for name, rule in LOGIN_RULES.items()
    ]
    rules = F.explode(F.array(*map(F.lit, LOGIN_RULES))).alias("rule")
    takeovers = (
        in_window(auth.where(is_successful_login()), as_of, lookback)
        .join(verdicts.where("confirmed"), "event_id", "left_semi")
        .select(rules, "event_id", F.lit(False).alias("hit"))
    )
    # One row without a login for each rule, so that a rule that flags nothing is reported too.
    silent = auth.sparkSession.range(1).select(rules, F.lit(None).cast("bigint").alias("event_id"), F.lit(False).alias("hit"))
    judged = (
        reduce(DataFrame.unionByName, [*flagged, takeovers, silent])
        .groupBy("rule", "event_id")
        .agg(F.max("hit").alias("hit"))
        .join(verdicts, "event_id", "left")
    )
    hit, confirmed = F.col("hit"), F.coalesce("confirmed", F.lit(False))
    counts = judged.groupBy("rule").agg(
        F.count_if(hit).alias("flagged"),
        F.count_if(hit & F.col("confirmed").isNotNull()).alias("reviewed"),
        F.count_if(hit & confirmed).alias("confirmed"),
        F.count_if(~hit & confirmed).alias("missed"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("confirmed", "reviewed"),
            "recall": F.try_divide(F.col("confirmed"), F.col("confirmed") + F.col("missed")),
        }
    )

"""Password attacks as episodes: what one address tried between its first and last failure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_login


def attack_episodes(auth: DataFrame, *, gap: timedelta = timedelta(minutes=15), min_failures: int = 10) -> DataFrame:
    """One row per address and run of failed logins that pauses for ``gap`` at most.

    ``opened_users`` counts the accounts that the address failed on and then logged in to,
    no later than ``gap`` after the last failure. Logins without address or time are left out.

    Failures in one time slot as long as ``gap`` always belong together. So episodes are put
    together from one row per address and slot, and the logins of a busy address are matched
    to them slot by slot.
    """
    width = gap // timedelta(microseconds=1)
    logins = (
        auth.where(is_login() & F.col("ip_address").isNotNull() & F.col("event_time").isNotNull() & F.col("success").isNotNull())
        .select("event_id", "user_id", "ip_address", "success", F.unix_micros("event_time").alias("at"))
        .dropDuplicates(["event_id"])
        .withColumn("slot", F.floor(F.col("at") / width))
    )
    slots = logins.where(~F.col("success")).groupBy("ip_address", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("failures")
    )
    in_order = Window.partitionBy("ip_address").orderBy("slot")
    starts = F.when(F.col("first") - F.lag("last").over(in_order) <= width, 0).otherwise(1)
    episodes = (
        slots.withColumn("starts", starts)
        .withColumn("episode", F.sum("starts").over(in_order))
        .groupBy("ip_address", "episode")
        .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("failures").alias("failed_logins"))
        .where(F.col("failed_logins") >= min_failures)
        .drop("episode")
    )
    covered = F.sequence(F.floor(F.col("started") / width), F.floor((F.col("ended") + width) / width))
    by_account = (
        logins.join(episodes.withColumn("slot", F.explode(covered)), ["ip_address", "slot"])
        .where(F.col("at").between(F.col("started"), F.col("ended") + width))
        .groupBy("ip_address", "started", "ended", "failed_logins", "user_id")
        .agg(F.min(F.when(~F.col("success"), F.col("at"))).alias("failed"), F.max(F.when(F.col("success"), F.col("at"))).alias("opened"))
    )
    known = F.col("user_id").isNotNull()
    return by_account.groupBy("ip_address", "started", "ended", "failed_logins").agg(
        F.count_if(known & F.col("failed").isNotNull()).alias("targeted_users"),
        F.count_if(known & (F.col("opened") >= F.col("failed"))).alias("opened_users"),
    ).select(
        "ip_address",
        F.timestamp_micros("started").alias("started"),
        F.timestamp_micros("ended").alias("ended"),
        "failed_logins",
        "targeted_users",
        "opened_users",
    )


ATTACK_EPISODES_SQL = """
WITH logins AS (
  SELECT DISTINCT event_id, user_id, ip_address, success, event_time AS t FROM auth_events
  WHERE event_type = 'login' AND ip_address IS NOT NULL AND event_time IS NOT NULL
), failed AS (
  SELECT *, t - lag(t) OVER (PARTITION BY ip_address ORDER BY t, event_id) <= INTERVAL {gap_seconds} SECOND AS goes_on
  FROM logins WHERE NOT success
), numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY ip_address ORDER BY t, event_id) AS n FROM failed
), episodes AS (
  SELECT ip_address, n, min(t) AS started, max(t) AS ended, count(*) AS failed_logins, count(DISTINCT user_id) AS targeted_users
  FROM numbered GROUP BY ip_address, n HAVING count(*) >= {min_failures}
), opened AS (
  SELECT e.ip_address, e.n, count(DISTINCT f.user_id) AS opened_users
  FROM episodes e JOIN numbered f USING (ip_address, n)
  JOIN logins s ON s.ip_address = f.ip_address AND s.user_id = f.user_id AND s.success
    AND s.t >= f.t AND s.t <= e.ended + INTERVAL {gap_seconds} SECOND
  GROUP BY e.ip_address, e.n
)
SELECT ip_address, started, ended, failed_logins, targeted_users, coalesce(opened_users, 0) AS opened_users
FROM episodes LEFT JOIN opened USING (ip_address, n)
"""

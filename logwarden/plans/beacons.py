"""Clients that call a path at a steady beat, as malware and forgotten scripts do.

A first pass finds each client's mean interval. Those that send more often than the shortest
beat allows drop out there, so the second pass, which puts a client's requests in order, never
meets more than one request a minute of any client, however busy it is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLIENT = ["ip_address", "path"]


def beaconing_clients(
    api: DataFrame,
    *,
    min_requests: int = 30,
    shortest: timedelta = timedelta(minutes=1),
    longest: timedelta = timedelta(hours=6),
    jitter: float = 0.1,
) -> DataFrame:
    """Address and path of every client whose requests come one per beat.

    A request may be off its beat by ``jitter`` times the interval. Returns the number of
    ``requests`` and the beat's ``interval_seconds``. Rows without address, path or time count nowhere.
    """
    timed = api.dropna(subset=[*CLIENT, "event_time"]).select("request_id", *CLIENT, F.unix_micros("event_time").alias("_at"))
    once = timed.dropDuplicates(["request_id"]).drop("request_id")
    spans = (
        once.groupBy(*CLIENT)
        .agg(F.count(F.lit(1)).alias("requests"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
        .where(F.col("requests") >= max(min_requests, 2))
    )
    # First and last request may be off by the jitter in opposite directions, which shifts the mean by this share.
    shift = 2 * jitter / (F.col("requests") - 1)
    micros = (F.col("_last") - F.col("_first")) / (F.col("requests") - 1)
    steady = spans.withColumns({"_beat": micros, "_shift": shift}).where(
        (F.col("_beat") >= shortest.total_seconds() * 1e6 * (1 - F.col("_shift")))
        & (F.col("_beat") <= longest.total_seconds() * 1e6 * (1 + F.col("_shift")))
    )
    place = F.row_number().over(Window.partitionBy(*CLIENT).orderBy("_at")) - 1
    off = F.abs(F.col("_at") - F.col("_first") - place * F.col("_beat"))
    return (
        once.join(steady, CLIENT)
        .withColumn("_off", off)
        .groupBy(*CLIENT, "requests", "_beat", "_shift")
        .agg(F.max("_off").alias("_off"))
        .where(F.col("_off") <= 2 * jitter * F.col("_beat") / (1 - F.col("_shift")))
        .select(*CLIENT, "requests", (F.col("_beat") / 1e6).alias("interval_seconds"))
    )

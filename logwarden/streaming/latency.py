"""Latency alerts from a stream of requests.

The stream itself only drops repeated requests. What each batch adds is stored by day as window,
path and latency, and a path's baseline over the last 24 hours is a sum over its 30-minute windows.
A late request changes its own window and the baseline of all windows of the next 24 hours; these
are worked out again, and an alert that no longer holds is written with no slow requests.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.outliers import above_sigma, exact, mean_of, std_pop_of
from logwarden.schemas import columns
from logwarden.streaming.alerts import deduplicated, final_alerts, log_stream, start_writer
from logwarden.streaming.sink import latest_per_key, read_batches, store_by_day, write_batch

WIDTH = timedelta(minutes=30)
BASELINE = timedelta(hours=24)
ALERTS = columns(window_start="timestamp", window_end="timestamp", path="string", slow_requests="long", max_latency_ms="integer", mean_ms="double", std_ms="double")


def latencies(requests: DataFrame) -> DataFrame:
    """Window, path and latency of every request, each id once."""
    known = F.col("path").isNotNull() & F.col("latency_ms").isNotNull()
    rows = deduplicated(requests.select("request_id", "event_time", "path", "latency_ms"), "api_requests", known)
    return rows.select(F.window("event_time", f"{int(WIDTH.total_seconds())} seconds").alias("w"), "path", "latency_ms").select(
        F.col("w.start").alias("window_start"), "path", "latency_ms"
    )


def baselines(near: DataFrame) -> DataFrame:
    """Number, sum and sum of squares of the latencies in the 24 hours up to the end of each path's windows."""
    x = F.col("latency_ms").cast("bigint")
    half = F.lit(1 << 32)
    # A sum of squares may exceed a BIGINT, those of its upper and lower halves do not.
    sums = near.groupBy("path", "window_start").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s"), F.sum(F.shiftright(x * x, 32)).alias("_high"), F.sum((x * x) % half).alias("_low")
    )
    # Windows are whole seconds long, so seconds order them exactly.
    back = Window.partitionBy("path").orderBy(F.unix_seconds("window_start")).rangeBetween(-int((BASELINE - WIDTH).total_seconds()), 0)
    day = sums.select("path", "window_start", *(F.sum(c).over(back).alias(c) for c in ("_n", "_s", "_high", "_low")))
    return day.select("path", "window_start", "_n", "_s", exact(exact("_high") * exact(half) + exact("_low")).alias("_q"))


def slow_windows(changed: DataFrame, near: DataFrame, reported: DataFrame, *, sigmas: float = 3) -> DataFrame:
    """Slow requests of the windows whose baseline a changed request belongs to.

    ``near`` holds all requests from 24 hours before the first changed window to 24 hours after the
    last. Of the alerts ``reported`` so far, those that no longer hold come back with no slow requests.
    """
    since = changed.groupBy("path").agg(F.min("window_start").alias("_since"), F.max("window_start").alias("_until"))
    touched = (F.col("window_start") >= F.col("_since")) & (F.col("window_start") < F.col("_until") + F.lit(BASELINE))
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    # None of n values is more than sqrt(n - 1) deviations above their mean.
    able = baselines(near).where(n > sigmas**2).join(since, "path").where(touched)
    judged = able.select("path", "window_start", "_n", "_s", "_q", mean_of(n, s).alias("mean_ms"), std_pop_of(n, s, q).alias("std_ms"))
    # Doubles rule out most requests, with a millisecond to spare; the exact test decides on the rest.
    close = F.col("latency_ms") > F.col("mean_ms") + sigmas * F.col("std_ms") - 1
    slow = near.join(judged, ["path", "window_start"]).where(close).where(above_sigma(F.col("latency_ms"), n, s, q, sigmas))
    found = slow.groupBy("window_start", "path", "mean_ms", "std_ms").agg(
        F.count(F.lit(1)).alias("slow_requests"), F.max("latency_ms").alias("max_latency_ms")
    )
    values = ["slow_requests", "max_latency_ms", "mean_ms", "std_ms"]
    over = reported.where(F.col("slow_requests") > 0).join(since, "path").where(touched).withColumn("slow_requests", F.lit(0).cast("bigint"))
    latest = found.select("window_start", "path", *values).unionByName(over.select("window_start", "path", *values))
    # An alert that still holds has more slow requests than none.
    return latest.groupBy("window_start", "path").agg(F.max(F.struct(*values)).alias("a")).select(
        "window_start", (F.col("window_start") + F.lit(WIDTH)).alias("window_end"), "path", *(f"a.{c}" for c in values)
    )


def start_latency_alerts(requests: DataFrame, out_dir: str, processing_time: str | None = None, *, sigmas: float = 3) -> StreamingQuery:
    """Start raising latency alerts; without ``processing_time``, for the available requests only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed, near = store_by_day(batch, batch_id, out_dir, BASELINE, BASELINE)
        earlier = read_batches(batch.sparkSession, out_dir, ALERTS).where(F.col("batch_id") < batch_id)
        reported = latest_per_key(earlier, ["window_start", "path"])
        write_batch(slow_windows(changed, near.drop("batch_id"), reported, sigmas=sigmas), batch_id, out_dir)

    return start_writer(latencies(requests), out_dir, write, processing_time, "append")


def latency_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window and path with slow requests, as last reported."""
    return final_alerts(spark, out_dir, ["path"], ALERTS).where(F.col("slow_requests") > 0)


def stream_latency_outliers(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, *, sigmas: float = 3) -> DataFrame:
    """Process all available files, then read the alerts."""
    start_latency_alerts(log_stream(spark, source_dir, "api_requests", files_per_trigger), out_dir, sigmas=sigmas).awaitTermination()
    return latency_alerts(spark, out_dir)

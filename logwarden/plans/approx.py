"""Approximate statistics for long histories.

Distinct counts use mergeable theta sketches (``theta_sketch_agg``): each task keeps
a sketch of bounded size per group instead of the group's distinct values, and the
shuffle moves sketches, not (group, value) pairs.  Counts below the sketch's size
are exact.  Percentiles use ``percentile_approx`` with a rank
error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_login, is_successful_login

# log2 of the sketch size: relative standard error about 1 / sqrt(2**14) = 0.8%.
SKETCH_LG_K = 14

# percentile_approx accuracy: ranks within 0.1% of the group size.
PERCENTILE_ACCURACY = 1000


def _distinct_estimate(col: str) -> F.Column:
    # A sketch skips the empty text, which is a value like any other here.
    value = F.concat(F.lit("="), F.col(col).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LG_K)).cast("double")


def approx_distinct_ips_per_user_daily(auth: DataFrame) -> DataFrame:
    """Estimated distinct login addresses per account and UTC day."""
    ok = auth.where(is_successful_login() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return ok.groupBy(F.to_date("event_time").alias("day"), "user_id").agg(
        _distinct_estimate("ip_address").alias("est_distinct_ips")
    )


def approx_distinct_targets_per_ip(auth: DataFrame) -> DataFrame:
    """Per address over all history: exact attempts and estimated distinct target accounts."""
    attempts = auth.where(is_login() & F.col("ip_address").isNotNull())
    return attempts.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("attempts"), _distinct_estimate("user_id").alias("est_targets")
    )


def approx_latency_percentiles(api: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Daily p50, p95 and p99 latency per path, with the exact request count."""
    timed = api.where(F.col("path").isNotNull() & F.col("latency_ms").isNotNull() & F.col("event_time").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy(F.to_date("event_time").alias("day"), "path")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select(
            "day",
            "path",
            "requests",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_hitter_ips(api: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``min_share`` of all requests, with their counts.

    Per-address counts are combined map-side, so the shuffle carries one partial
    count per address and task.  The total is a one-row aggregate joined to every
    address; broadcasting it costs one row whatever the data size.
    """
    total = api.agg(F.count(F.lit(1)).alias("total")).withColumn("one", F.lit(1))
    per_ip = (
        api.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("one", F.lit(1))
    )
    return (
        per_ip.join(F.broadcast(total), "one")
        .where(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select(
            "ip_address",
            F.col("n").cast("double").alias("est_requests"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )

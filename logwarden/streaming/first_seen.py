"""Alert the first time an account logs in successfully from an address.

The stream is keyed by (account, address).  Per key, Spark keeps one small
state row (the first event id and time, and when the pair arrived) for as long as
the job runs, so an alert is emitted once per pair across batches and restarts.
Within a batch the pair's smallest event id wins; later batches carry larger ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_successful_login
from logwarden.streaming.alerts import log_stream, start_alert_sink
from logwarden.streaming.sink import read_batches


def new_login_pairs(logins: DataFrame) -> DataFrame:
    """One row per (account, address) pair, emitted the first time it appears (in update mode)."""
    ok = logins.where(is_successful_login() & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
    # All rows of a batch, and of its repetition after a restart, have the same current time.
    pairs = ok.withColumn("_now", F.current_timestamp()).groupBy("user_id", "ip_address").agg(
        F.min(F.struct("event_id", "event_time")).alias("_first"), F.min("_now").alias("_since"), F.max("_now").alias("_until")
    )
    return pairs.where(F.col("_since") == F.col("_until")).select(
        "user_id", "ip_address", F.col("_first.event_id").alias("first_event_id"), F.col("_first.event_time").alias("first_seen")
    )


def stream_new_login_ips(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the first-seen alert stream over the available files and read the alerts."""
    alerts = new_login_pairs(log_stream(spark, source_dir, "auth_events", files_per_trigger))
    start_alert_sink(alerts, out_dir).awaitTermination()
    return read_batches(spark, out_dir, alerts.schema).drop("batch_id")

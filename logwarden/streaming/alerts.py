"""Continuous detectors over log streams.

A log arrives as files in id order.  Rows without a time are dropped, repeated
ids are dropped with ``dropDuplicatesWithinWatermark`` (copies carry the same
time, so the duplicate state ages out with the watermark), and counts are kept
per tumbling window and key.  The watermark trails the newest event time by
three days: later rows are counted however late, within that bound.

Windows are emitted in update mode, so a window that crosses its threshold is
reported at once and again whenever its count grows; the sink keeps the latest
report of each window, which after the last batch is the final count.  Progress
lives in the query checkpoint, so a restart resumes where it stopped.

Each ``*_alerts`` builder turns a stream of raw log rows into an alert stream;
``start_alert_sink`` runs it continuously (or once over what is available), and
the ``stream_*`` functions do a catch-up run over a folder of files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from logwarden.functions.predicates import count_where, is_failed_login, is_login, is_server_error
from logwarden.schemas import LOG_KEYS, columns, schema_of
from logwarden.streaming.sink import latest_per_key, read_batches, write_batch, write_with_alerts

LATENESS = "3 days"

SPRAYING = columns(window_start="timestamp", window_end="timestamp", ip_address="string", failed_logins="long", distinct_users="long")
STUFFING = columns(window_start="timestamp", window_end="timestamp", ip_address="string", targeted_users="long", attempts="long")


def log_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Files of one log as a stream, read with the declared schema, oldest file first."""
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def deduplicated(stream: DataFrame, table: str, kind: Column | None = None, lateness: str = LATENESS) -> DataFrame:
    """Timed rows of a log stream with each id once; only those of ``kind``, if given.

    Rows of other kinds go first, so their ids take up no state.
    """
    timed = stream.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    return (
        (timed if kind is None else timed.where(kind))
        .dropDuplicatesWithinWatermark([LOG_KEYS[table]])
    )


def _seconds(width: timedelta) -> str:
    return f"{int(width.total_seconds())} seconds"


def windowed_counts(
    rows: DataFrame,
    width: timedelta,
    keys: Sequence[str],
    aggs: Sequence[Column],
    having: Column | None,
) -> DataFrame:
    """Per tumbling window (aligned to UTC midnight) and key: ``aggs``, kept where ``having`` holds."""
    grouped = rows.groupBy(F.window("event_time", _seconds(width)).alias("w"), *keys).agg(*aggs)
    if having is not None:
        grouped = grouped.where(having)
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *[a for a in grouped.columns if a not in ("w", *keys)]
    )


def start_writer(stream: DataFrame, out_dir: str, write: Callable[[DataFrame, int], None], processing_time: str | None, mode: str) -> StreamingQuery:
    """Start handing each batch to ``write``; without ``processing_time``, those of the available input only."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).foreachBatch(write)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_alert_sink(
    alerts: DataFrame, out_dir: str, processing_time: str | None = None, mode: str = "update"
) -> StreamingQuery:
    """Start writing an alert stream to the idempotent sink under ``out_dir``.

    With ``processing_time`` (for example ``"1 minute"``) the query keeps running
    and reports every interval; without it, it processes what is available and
    stops.  Progress and state live in ``out_dir/_checkpoint``.
    """
    return start_writer(alerts, out_dir, lambda batch, batch_id: write_batch(batch, batch_id, out_dir), processing_time, mode)


def start_derived_alert_sink(
    counts: DataFrame,
    out_dir: str,
    keys: Sequence[str],
    alerts_of: Callable[[DataFrame, DataFrame], DataFrame],
    processing_time: str | None = None,
) -> StreamingQuery:
    """Like ``start_alert_sink``, for alerts that each batch derives from a stream of counts per window and ``keys``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_with_alerts(batch, batch_id, out_dir, list(keys), alerts_of)

    return start_writer(counts, out_dir, write, processing_time, "update")


def final_alerts(spark: SparkSession, out_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """The latest report of every window and key written to the sink so far."""
    return latest_per_key(read_batches(spark, out_dir, schema), ["window_start", *keys])


def run_to_sink(alerts: DataFrame, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """Process all available input, then read the final alert table."""
    start_alert_sink(alerts, out_dir).awaitTermination()
    return final_alerts(alerts.sparkSession, out_dir, keys, alerts.schema)


def failed_logins_by_ip_alerts(logins: DataFrame, *, min_failures: int = 10, width: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Failed logins per address and 15-minute window, at or above ``min_failures``."""
    rows = deduplicated(logins, "auth_events", is_failed_login())
    return windowed_counts(
        rows, width, ["ip_address"], [F.count(F.lit(1)).alias("failed_logins")], F.col("failed_logins") >= min_failures
    )


def brute_force_alerts(logins: DataFrame, *, min_failures: int = 5, width: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Failed logins per account, address and 15-minute window, at or above ``min_failures``."""
    rows = deduplicated(logins, "auth_events", is_failed_login())
    return windowed_counts(
        rows,
        width,
        ["user_id", "ip_address"],
        [F.count(F.lit(1)).alias("failed_attempts")],
        F.col("failed_attempts") >= min_failures,
    )


def logins_by_account(logins: DataFrame, kind: Column, *, width: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Login rows of ``kind`` per window, address and account.

    One small state row per account keeps an address that meets very many accounts spread over
    all tasks. ``spraying_addresses`` and ``stuffing_addresses`` turn the counts into alerts.
    """
    rows = deduplicated(logins, "auth_events", kind)
    return windowed_counts(rows, width, ["ip_address", "user_id"], [F.count(F.lit(1)).alias("logins")], None)


def _of_changed_addresses(changed: DataFrame, counts: DataFrame, *aggs: Column) -> DataFrame:
    """``aggs`` over the accounts of every window and address that has a changed count."""
    touched = changed.select(F.col("window_start").alias("_start"), F.col("ip_address").alias("_ip")).distinct()
    same = (F.col("window_start") == F.col("_start")) & F.col("ip_address").eqNullSafe(F.col("_ip"))
    return counts.join(touched, same, "left_semi").groupBy("window_start", "window_end", "ip_address").agg(*aggs)


def spraying_addresses(changed: DataFrame, counts: DataFrame, *, min_users: int = 5, min_failures: int = 15) -> DataFrame:
    """Addresses whose failed logins in a window are numerous and hit many accounts."""
    found = _of_changed_addresses(changed, counts, F.sum("logins").alias("failed_logins"), F.count("user_id").alias("distinct_users"))
    return found.where((F.col("distinct_users") >= min_users) & (F.col("failed_logins") >= min_failures))


def stuffing_addresses(changed: DataFrame, counts: DataFrame, *, min_users: int = 10) -> DataFrame:
    """Addresses that attempt logins to many accounts in a window, whatever the outcome."""
    found = _of_changed_addresses(changed, counts, F.count("user_id").alias("targeted_users"), F.sum("logins").alias("attempts"))
    return found.where(F.col("targeted_users") >= min_users)


def request_rate_alerts(requests: DataFrame, *, min_requests: int = 300, width: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Requests per address and 5-minute window, at or above ``min_requests``."""
    rows = deduplicated(requests, "api_requests")
    return windowed_counts(rows, width, ["ip_address"], [F.count(F.lit(1)).alias("requests")], F.col("requests") >= min_requests)


def hourly_denial_counts(requests: DataFrame, *, width: timedelta = timedelta(hours=1)) -> DataFrame:
    """Requests, 401s and 403s per hour."""
    rows = deduplicated(requests, "api_requests")
    return windowed_counts(
        rows,
        width,
        [],
        [
            F.count(F.lit(1)).alias("requests"),
            count_where(F.col("status_code") == 401).alias("cnt_401"),
            count_where(F.col("status_code") == 403).alias("cnt_403"),
        ],
        None,
    )


def server_error_alerts(requests: DataFrame, *, min_errors: int = 10, width: timedelta = timedelta(hours=1)) -> DataFrame:
    """Server errors per path and hour, at or above ``min_errors``."""
    rows = deduplicated(requests, "api_requests", is_server_error())
    return windowed_counts(rows, width, ["path"], [F.count(F.lit(1)).alias("errors_5xx")], F.col("errors_5xx") >= min_errors)


def audit_burst_alerts(records: DataFrame, *, min_actions: int = 10, width: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Audit rows per actor and 15-minute window, at or above ``min_actions``."""
    rows = deduplicated(records, "audit_log", F.col("actor_id").isNotNull())
    return windowed_counts(rows, width, ["actor_id"], [F.count(F.lit(1)).alias("actions")], F.col("actions") >= min_actions)


# Catch-up runs: every available file of one log, then the final alert table.


def stream_failed_logins_by_ip(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = failed_logins_by_ip_alerts(log_stream(spark, source_dir, "auth_events", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, ["ip_address"])


def stream_brute_force_logins(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = brute_force_alerts(log_stream(spark, source_dir, "auth_events", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, ["user_id", "ip_address"])


def stream_password_spraying(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    counts = logins_by_account(log_stream(spark, source_dir, "auth_events", files_per_trigger), is_failed_login())
    start_derived_alert_sink(counts, out_dir, ["ip_address", "user_id"], partial(spraying_addresses, **params)).awaitTermination()
    return final_alerts(spark, out_dir, ["ip_address"], SPRAYING)


def stream_credential_stuffing(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    counts = logins_by_account(log_stream(spark, source_dir, "auth_events", files_per_trigger), is_login())
    start_derived_alert_sink(counts, out_dir, ["ip_address", "user_id"], partial(stuffing_addresses, **params)).awaitTermination()
    return final_alerts(spark, out_dir, ["ip_address"], STUFFING)


def stream_request_rate_by_ip(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = request_rate_alerts(log_stream(spark, source_dir, "api_requests", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, ["ip_address"])


def stream_hourly_denials(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = hourly_denial_counts(log_stream(spark, source_dir, "api_requests", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, [])


def stream_server_errors_by_endpoint(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = server_error_alerts(log_stream(spark, source_dir, "api_requests", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, ["path"])


def stream_audit_bursts(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1, **params) -> DataFrame:
    alerts = audit_burst_alerts(log_stream(spark, source_dir, "audit_log", files_per_trigger), **params)
    return run_to_sink(alerts, out_dir, ["actor_id"])

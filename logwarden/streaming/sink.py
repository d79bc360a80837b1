"""``foreachBatch`` sinks that hold every micro-batch exactly once.

Each batch is one partition, ``batch_id=<n>``. A batch that Spark replays after a restart
overwrites its own partition and no other.

Some alerts need more than one aggregation, which a stream in update mode cannot chain. Their
stream keeps counts, and ``write_with_alerts`` turns each batch's changed counts into alerts. The
counts are also partitioned by the day of their window, so a batch reads only the days it touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.sources.partitions import read_partitions

DATA = "data"
COUNTS = "counts"


def write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch over whatever an earlier attempt at it left."""
    batch.write.mode("overwrite").parquet(os.path.join(out_dir, DATA, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every row written so far, with its ``batch_id``; ``schema`` is that of the stream."""
    fields = [T.StructField(f.name, f.dataType, True) for f in schema.fields]
    return read_partitions(spark, os.path.join(out_dir, DATA), T.StructType(fields + [T.StructField("batch_id", T.LongType(), True)]))


def _days_of(changed: DataFrame, before: timedelta, after: timedelta) -> list[date]:
    """The days of the windows from ``before`` the changed ones to ``after`` them."""
    first, last = changed.agg(F.min("window_start"), F.max("window_start")).select(
        F.to_date(F.col("min(window_start)") - F.lit(before)), F.to_date(F.col("max(window_start)") + F.lit(after))
    ).first()
    return [first + timedelta(days=n) for n in range((last - first).days + 1)] if first else []


def store_by_day(
    batch: DataFrame, batch_id: int, out_dir: str, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
) -> tuple[DataFrame, DataFrame]:
    """Store the batch by the day of ``window_start``.

    Returns its rows, and with their ``batch_id`` those of all batches up to it on the days from
    ``before`` its first window to ``after`` its last.
    """
    spark, path = batch.sparkSession, os.path.join(out_dir, COUNTS)
    rows = batch.withColumns({"day": F.to_date("window_start"), "batch_id": F.lit(batch_id).cast("bigint")})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields])
    # A batch that is replayed must not see later ones.
    stored = read_partitions(spark, path, schema).where(F.col("batch_id") <= batch_id)
    changed = stored.where(F.col("batch_id") == batch_id).drop("day", "batch_id")
    return changed, stored.where(F.col("day").isin(_days_of(changed, before, after))).drop("day")


def write_with_alerts(
    batch: DataFrame, batch_id: int, out_dir: str, keys: list[str], alerts_of: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Store the batch's counts, then write the alerts that they change.

    ``alerts_of`` gets the changed counts and the latest counts of every window and ``keys`` on their days.
    """
    changed, near = store_by_day(batch, batch_id, out_dir)
    write_batch(alerts_of(changed, latest_per_key(near, ["window_start", *keys])), batch_id, out_dir)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest batch that emitted it."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")

"""Consecutive surrogate ids in a total order, without a single-task window.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead rows are range-partitioned on the order (plus a tie-breaker, so
that even a third of the rows being identical still spreads over many tasks),
sorted within partitions and checkpointed.  The position of each row inside
its partition comes from ``monotonically_increasing_id`` (partition index in the
upper bits, position in the lower), the per-partition row counts give each
partition's offset, and the small (one row per partition) offset table is
broadcast back.  Checkpointing first makes both passes see the same
partitioning, and lets a lost executor recompute from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import checkpoint_dir

_POSITION_BITS = 33


def assign_consecutive_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[Column],
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = start, start + 1, ... following ``order``.

    Rows equal under ``order`` take consecutive ids in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = (
        keyed.repartitionByRange(n, *order, F.col("_tie"))
        .sortWithinPartitions(*order, F.col("_tie"))
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    with_part = ordered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    )
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    numbered = with_part.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_tie", "_mid", "_part", "_pos", "_offset")


def audit_order() -> list[Column]:
    """The order in which new audit records take sequence numbers."""
    return [
        F.asc_nulls_last("event_time"),
        F.asc_nulls_last("actor_id"),
        F.asc_nulls_last("action"),
        F.asc_nulls_last("target_type"),
        F.asc_nulls_last("target_id"),
        F.asc_nulls_last("details"),
    ]


def assign_audit_ids(records: DataFrame, start: int = 1) -> DataFrame:
    """Audit records awaiting ids, numbered from ``start`` in time order."""
    columns = ["audit_id", "actor_id", "action", "target_type", "target_id", "details", "event_time"]
    return assign_consecutive_ids(records, "audit_id", audit_order(), start).select(*columns)

"""Missing runs in an integer sequence, without a single-partition window.

A window over all ids in order would run in one task.  Instead ids are cut into ranges that
hold about as many ids each, however sparse they are: gaps inside a range come from ``lead``
within the range, and gaps between ranges come from a table with one (min, max) row per range,
the only rows that see a global order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import checkpoint_dir


def sequence_gaps(df: DataFrame, id_col: str, ranges: int | None = None) -> DataFrame:
    """Inclusive ``(gap_start, gap_end)`` ranges missing between present ids.

    Repeated ids count once; NULL ids are ignored; nothing is reported below the
    smallest id or above the largest. Spark chooses the number of ``ranges`` unless it is given.
    """
    checkpoint_dir(df.sparkSession)
    ids = df.select(F.col(id_col).cast("bigint").alias("id")).dropna().distinct()
    # Read twice below; written once, so that both readings see the same ranges.
    dealt = ids.repartitionByRange(ranges, "id") if ranges else ids.repartitionByRange("id")
    dealt = dealt.withColumn("bucket", F.spark_partition_id()).checkpoint()
    inner = (
        dealt.withColumn("next_id", F.lead("id").over(Window.partitionBy("bucket").orderBy("id")))
        .where(F.col("next_id") > F.col("id") + 1)
        .select((F.col("id") + 1).alias("gap_start"), (F.col("next_id") - 1).alias("gap_end"))
    )
    bounds = dealt.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    across = (
        bounds.withColumn("next_lo", F.lead("lo").over(Window.orderBy("lo")))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select((F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across)

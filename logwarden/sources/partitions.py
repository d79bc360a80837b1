"""Replace partitions of a stored table with rows that were read from it.

Spark cannot overwrite files that the same query still reads, and a run that stops while it
overwrites leaves a partition half written. The new rows are therefore written in full to a
folder beside the table (``<table>_next``) before any partition is touched. A run that stops
after that is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the folder ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table under ``path``, partition columns included; empty if nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, columns: Sequence[str], order: Sequence[str] = ()) -> None:
    """Replace those partitions of the table under ``path`` that ``rows`` has rows for; the others stay.

    ``rows`` may be computed from the table itself. The old rows are readable until the new ones
    are complete. Within each file, rows are in the order of the columns in ``order``.
    """
    finish_replacement(rows.sparkSession, path, rows.schema, columns, order)
    rows.sortWithinPartitions(*columns, *order).write.mode("overwrite").partitionBy(*columns).parquet(_next(path))
    finish_replacement(rows.sparkSession, path, rows.schema, columns, order)


def finish_replacement(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], order: Sequence[str] = ()) -> None:
    """Complete a replacement that stopped half way; without one, nothing changes.

    Every writer of the table calls this first, so no later row is overwritten.
    """
    if not is_complete(spark, _next(path)):
        return
    waiting = spark.read.schema(schema).parquet(_next(path))
    if waiting.isEmpty():
        return
    writer = waiting.sortWithinPartitions(*columns, *order).write.mode("overwrite").partitionBy(*columns)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*columns).parquet(_next(path))


def _next(path: str) -> str:
    return path.rstrip("/") + "_next"

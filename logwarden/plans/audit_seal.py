"""Seals the audit log with digests, so that later changes to it can be found without a copy.

The seal is a tree. Its leaves are digests of single records; each node above digests the up to
``FAN_OUT`` nodes of its range of ids, and one overall digest covers all. To check a log, its own
tree is compared with the seal from the top, and only ranges that differ are looked at further down.
Keep the overall digest elsewhere: it shows whether the seal itself was changed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from logwarden.session import checkpoint_dir

BITS = 10
FAN_OUT = 1 << BITS


def _record_digest(audit: DataFrame) -> Column:
    """Digest of all columns, each with its length, so that no two different records read alike."""

    def field(name: str) -> Column:
        column = F.col(name)
        text = F.unix_micros(column).cast("string") if isinstance(audit.schema[name].dataType, TimestampType) else column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(field(name) for name in sorted(audit.columns))), 256)


def _leaves(audit: DataFrame) -> DataFrame:
    """One digest per ``audit_id``. Copies count once; a second, different record of an id changes its digest."""
    records = audit.where("audit_id IS NOT NULL").select(F.col("audit_id").alias("node"), _record_digest(audit).alias("digest"))
    return records.groupBy("node").agg(F.sha2(F.array_join(F.array_sort(F.collect_set("digest")), ""), 256).alias("digest"))


def _combined(nodes: Column, digests: Column) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(nodes.cast("string").alias("node"), digests.alias("digest"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda n: F.concat_ws(":", n["node"], n["digest"])), ","), 256)


def _above(level: DataFrame) -> DataFrame:
    return level.groupBy(F.shiftright("node", BITS).alias("parent")).agg(_combined(F.col("node"), F.col("digest")).alias("digest")).withColumnRenamed("parent", "node")


def _level_path(location: str, level: int) -> str:
    return os.path.join(location, f"level={level}")


def _overall(top: DataFrame) -> str:
    return top.agg(_combined(F.col("node"), F.col("digest")).alias("digest")).first()["digest"]


def seal_log(audit: DataFrame, location: str) -> str:
    """Write the seal of ``audit`` to the new folder ``location`` and return the overall digest."""
    spark = audit.sparkSession
    level, nodes = 0, _leaves(audit)
    while True:
        nodes.write.parquet(_level_path(location, level))
        nodes = spark.read.parquet(_level_path(location, level))
        if nodes.limit(FAN_OUT + 1).count() <= FAN_OUT:
            spark.range(1).select(F.lit(level).alias("top")).write.parquet(os.path.join(location, "top"))
            return _overall(nodes)
        level, nodes = level + 1, _above(nodes)


def seal_digest(spark: SparkSession, location: str) -> str:
    """The overall digest, worked out anew from the stored records' digests."""
    nodes = spark.read.parquet(_level_path(location, 0))
    for _ in range(spark.read.parquet(os.path.join(location, "top")).first()["top"]):
        nodes = _above(nodes)
    return _overall(nodes)


def changed_records(audit: DataFrame, location: str) -> DataFrame:
    """``audit_id`` and ``change`` of every record that differs from the seal at ``location``.

    ``change`` is ``altered``, ``removed`` or ``inserted``. Ids above the largest sealed one are new
    records and give no row.
    """
    spark = audit.sparkSession
    checkpoint_dir(spark)
    top = spark.read.parquet(os.path.join(location, "top")).first()["top"]
    sealed = [spark.read.parquet(_level_path(location, level)) for level in range(top + 1)]
    largest = sealed[0].agg(F.max("node")).first()[0]
    present = [_leaves(audit.where(F.col("audit_id") <= F.lit(largest))).checkpoint()]
    for _ in range(top):
        present.append(_above(present[-1]))
    suspects = None
    for old, new in zip(reversed(sealed), reversed(present)):
        if suspects is not None:
            inside = suspects.select(F.col("node").alias("parent"))
            old, new = (nodes.join(inside, F.shiftright("node", BITS) == F.col("parent"), "left_semi") for nodes in (old, new))
        both = old.withColumnRenamed("digest", "was").join(new.withColumnRenamed("digest", "is"), "node", "full")
        suspects = both.where(~F.col("was").eqNullSafe(F.col("is")))
    change = F.when(F.col("was").isNull(), "inserted").when(F.col("is").isNull(), "removed").otherwise("altered")
    return suspects.select(F.col("node").alias("audit_id"), change.alias("change"))

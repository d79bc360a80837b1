"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. A document first gets the whole copies that are
certain (target / source size, rounded down). What is left of the target is filled by a
sample: every document draws a random number u, and documents are taken in the order of
odds(u) / odds(p), where p is the share of a further copy that is due. A document larger than
what is still missing is set aside and the sample goes on with those that fit, until none does.
This fixes its size in advance, unlike independent draws; if one more document brings the
source closer to its target than it is without, the closest one completes it.

The order is never taken over a whole source at once. It is cut into ``SLICES`` slices, whose
summed sizes tell where each slice begins, so that a source holding a third of the corpus is
ordered by thousands of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import checkpoint_dir

SLICES = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``_source_size``, ``_target`` per ``_source`` (one row per source, NULL sorts last).

    Sources take ``weights`` in turn, in code point order, and share ``share`` times all
    words. No target exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("_source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources reach their limit in the order of limit / weight. The level at which the rest
    # stays below theirs is what the unspent words give per unit of the remaining weight.
    filling = Window.orderBy("_ratio", F.asc_nulls_last("_source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    limits = sizes.withColumns({"_weight": weight, "_limit": F.col("_source_size") * F.lit(float(most))})
    levels = limits.withColumn("_ratio", F.col("_limit") / F.col("_weight")).withColumn(
        "_level",
        (F.sum("_source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))),
    )
    level = F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level"))).over(everything)
    target = F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return levels.withColumn("_target", target).select("_source", "_source_size", "_target")


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _fill(rows: DataFrame) -> DataFrame:
    """``_key``, ``_slice``, ``_row`` of the documents that fill the ``_gap`` of their source.

    Documents are taken in order, each if it fits into what those before it left. One pass takes
    all up to the first that does not fit; the next one goes on with those that still do. As the
    order is random, the gap shrinks by a large part with each pass, and so do the rows.
    """
    place = ["_key", "_slice"]
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    in_slice = Window.partitionBy(*place).orderBy("_rank", "_id", "_size", "_row").rowsBetween(Window.unboundedPreceding, 0)
    fitting = (F.col("_size") > 0) & (F.col("_size") <= F.col("_gap"))
    rest = rows.where(fitting).select(*place, "_rank", "_id", "_size", "_row", "_gap")
    taken = rest.select(*place, "_row").limit(0)
    while True:
        slices = rest.groupBy(*place).agg(F.sum("_size").alias("_slice_size"))
        starts = slices.select(*place, F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)).alias("_start"))
        passed = (
            rest.join(starts, place)
            .withColumn("_reached", F.col("_start") + F.sum("_size").over(in_slice))
            .drop("_start")
            .checkpoint()
        )
        fits = F.col("_reached") <= F.col("_gap")
        taken = taken.unionByName(passed.where(fits).select(*place, "_row"))
        if passed.where(~fits).isEmpty():
            return taken
        reached = passed.groupBy(*place).agg(F.max(F.when(fits, F.col("_reached"))).alias("_reached"), F.max("_gap").alias("_gap"))
        gaps = reached.select(*place, (F.col("_gap") - F.max("_reached").over(Window.partitionBy("_key"))).alias("_gap"))
        rest = passed.where(~fits).drop("_gap", "_reached").join(gaps, place).where(fitting)


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    most: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns id, ``size`` (words), ``source_size``, ``target`` (of the source) and ``copies``.
    Equal input gives equal output. A NULL text has no words, NULL sources form one source,
    documents without words are never taken. Rows that share an id are judged each on its own.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    u = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("_source"),
        # NULL keys do not join, so the source is also kept in a form that is never NULL.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("_size"),
        u.alias("_u"),
    ).withColumn("_slice", F.floor(F.col("_u") * SLICES).cast("int"))
    # Rows may share an id, so each has a number of its own.
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    slices = rows.groupBy("_key", "_source", "_slice").agg(F.sum("_size").alias("_slice_size"))
    sizes = slices.groupBy("_source").agg(F.sum("_slice_size").alias("_source_size"))
    whole = F.floor(F.try_divide("_target", F.col("_source_size")))
    targets = source_targets(sizes, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("_source").cast("string")), F.lit("")).alias("_key"),
        "_source_size",
        "_target",
        F.coalesce(whole, F.lit(0)).cast("bigint").alias("_whole"),
    )
    # Within a source p is the same for all, so the order of u is that of the odds and slices
    # of u are slices of the order.
    due = (
        slices.join(targets, "_key")
        .withColumn("_due", F.col("_target") - F.col("_whole") * F.col("_source_size"))
        .select("_key", "_slice", "_source_size", "_target", "_whole", "_due")
    )
    p = F.col("_due") / F.col("_source_size")
    ranked = rows.join(due, ["_key", "_slice"]).withColumn("_rank", F.when(F.col("_due") > 0, _odds(F.col("_u")) / _odds(p))).checkpoint()
    taken = _fill(ranked.withColumn("_gap", F.col("_due"))).withColumn("_taken", F.lit(True))
    sampled = (
        ranked.join(taken, ["_key", "_slice", "_row"], "left").withColumn("_sampled", F.coalesce("_taken", F.lit(False))).drop("_taken").checkpoint()
    )
    filled = sampled.groupBy("_key", "_slice").agg(
        F.sum(F.when(F.col("_sampled"), F.col("_size")).otherwise(0)).alias("_filled"), F.max("_due").alias("_due")
    )
    gaps = filled.select("_key", "_slice", (F.col("_due") - F.sum("_filled").over(Window.partitionBy("_key"))).alias("_gap"))
    spare = sampled.where(~F.col("_sampled") & (F.col("_size") > 0)).join(gaps, ["_key", "_slice"])
    miss = F.abs(F.col("_gap") - F.col("_size"))
    last = (
        spare.where(miss < F.col("_gap"))
        .groupBy("_key")
        .agg(F.min(F.struct(miss.alias("miss"), "_slice", "_rank", "_id", "_row")).alias("_last"))
        .select("_key", "_last._slice", F.col("_last._row").alias("_last_row"))
    )
    final = sampled.join(last, ["_key", "_slice"], "left")
    extra = F.col("_sampled") | F.coalesce(F.col("_last_row") == F.col("_row"), F.lit(False))
    copies = F.when(F.col("_size") > 0, F.col("_whole") + extra.cast("bigint")).otherwise(0)
    return final.select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        copies.cast("bigint").alias("copies"),
    )


def apply_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` takes its id (rows that share an id: the highest count)."""
    copies = mixed.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)

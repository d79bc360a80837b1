"""Facts about whole groups when one group may hold a large share of all rows.

A window partitioned by the group, or a plain join on it, puts the whole group into one
task. Here a group is first cut into ``PARTS`` parts by a hash of the row's own id; the
facts are worked out from one row per part and joined back on (group, part), so no task
ever holds more than one part of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256

Fold = Callable[[Column], Column]


def _with_part(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int"))


def over_group(rows: DataFrame, group: Sequence[str], by: Sequence[str], facts: Mapping[str, tuple[Fold, Column]]) -> DataFrame:
    """``rows`` with one column per fact, folded over all rows of the same group.

    ``facts`` maps a name to a fold that may be applied twice (``F.min``, ``F.max``,
    ``F.sum``) and its input. Rows with a NULL in ``group`` belong to no group and get NULLs.
    """
    parted = _with_part(rows, by)
    parts = (
        parted.dropna(subset=list(group))
        .groupBy(*group, "_part")
        .agg(*(fold(column).alias(name) for name, (fold, column) in facts.items()))
    )
    whole = Window.partitionBy(*group)
    totals = parts.select(*group, "_part", *(fold(F.col(name)).over(whole).alias(name) for name, (fold, _) in facts.items()))
    return parted.join(totals, [*group, "_part"], "left").drop("_part")


def join_group(rows: DataFrame, facts: DataFrame, group: Sequence[str], by: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined to ``facts``, which has one row per group."""
    parted = _with_part(rows, by)
    parts = parted.select(*group, "_part").distinct().join(facts, list(group))
    return parted.join(parts, [*group, "_part"], how).drop("_part")

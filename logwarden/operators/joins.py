"""Join shapes used across detectors.

``pool_by_email`` merges per-account partial aggregates into per-email rows
after one join to ``users``; the log side is aggregated before it meets the
dimension, so the join sees one row per account instead of one per event.

``anti_join_reduced`` finds left rows with no right match.  The right side is
first cut down with a semi-join against the distinct left keys: when the left
side is a recent slice and the right side is all history, adaptive execution
broadcasts the small key set, the history scan is filtered before any shuffle,
and only matching history keys travel.  NULL keys never match, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pool_by_email(
    per_user: DataFrame,
    users: DataFrame,
    aggs: Sequence[Column],
    user_col: str = "user_id",
    email_alias: str = "email",
) -> DataFrame:
    """Join per-account rows to ``users`` and merge them per exact email text.

    Accounts sharing an email text are pooled; unknown or NULL accounts drop out.
    """
    accounts = users.select(F.col("user_id").alias(user_col), F.col("email"))
    joined = per_user.join(accounts, user_col, "inner")
    return joined.groupBy(F.col("email").alias(email_alias)).agg(*aggs)


def anti_join_reduced(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_unique: bool = False
) -> DataFrame:
    """Rows of ``left`` whose ``keys`` equal no row of ``right`` (NULL equals nothing).

    With ``left_unique`` (``left`` holds each key once) the left side itself is
    the probe, so its scan and shuffle are shared rather than repeated.
    """
    keys = list(keys)
    probe = left.select(*keys) if left_unique else left.select(*keys).distinct()
    seen = right.select(*keys).join(probe, keys, "left_semi").distinct()
    return left.join(seen, keys, "left_anti")

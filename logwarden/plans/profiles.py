"""Stored profiles of the addresses, clients and paths that each account has used.

Novelty checks that read the profile need not read all history again. It holds one row
per account, kind and value, so it grows with what accounts use and not with their traffic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_successful_login
from logwarden.schemas import columns
from logwarden.session import checkpoint_dir
from logwarden.sources.partitions import finish_replacement, read_partitions, replace_partitions

PROFILES = "profiles"
PART = "account_part"
PARTS = 256
STORED = columns(user_id="long", kind="string", value="string", first_seen="timestamp", last_seen="timestamp", **{PART: "integer"})


def _merged(rows: DataFrame, *also: str) -> DataFrame:
    return rows.groupBy("user_id", "kind", "value", *also).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def observed_values(auth: DataFrame, api: DataFrame) -> DataFrame:
    """Addresses and clients of successful logins and paths of requests, with first and last use.

    Rows without an account, value or time do not count.
    """
    pairs = F.explode(F.create_map(F.lit("ip_address"), "ip_address", F.lit("user_agent"), "user_agent")).alias("kind", "value")
    used = auth.where(is_successful_login()).select("user_id", "event_time", pairs)
    used = used.unionByName(api.select("user_id", "event_time", F.lit("path").alias("kind"), F.col("path").alias("value")))
    return _merged(used.dropna().select("user_id", "kind", "value", F.col("event_time").alias("first_seen"), F.col("event_time").alias("last_seen")))


def read_profiles(spark: SparkSession, location: str) -> DataFrame:
    """The profile as of the last complete merge; empty before the first."""
    return read_partitions(spark, os.path.join(location, PROFILES), STORED).drop(PART)


def merge_profiles(auth: DataFrame, api: DataFrame, location: str) -> DataFrame:
    """Merge a batch of both logs into the profile under ``location`` and return the result.

    Batches may come in any order, late or twice. Accounts are spread over ``PARTS`` partitions,
    and only those that the batch touches are rewritten. Readers see the old profile until the
    new rows are complete.
    """
    spark = auth.sparkSession
    path = os.path.join(location, PROFILES)
    finish_replacement(spark, path, STORED, [PART])
    checkpoint_dir(spark)
    seen = observed_values(auth, api).withColumn(PART, F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")).checkpoint()
    touched = [r[0] for r in seen.select(PART).distinct().collect()]  # at most PARTS numbers
    known = read_partitions(spark, path, STORED).where(F.col(PART).isin(touched))
    replace_partitions(_merged(known.unionByName(seen), PART), path, [PART])
    return read_profiles(spark, location)

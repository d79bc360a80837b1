"""How many denied requests are usual in each hour of the week, maintained day by day.

For every date the store keeps how often each count of denials occurred among the five-minute slots
of each hour. That is at most 288 rows a day, whatever the traffic. These counts add up over dates, so
the baseline's quantiles are exact and no earlier request is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_denied
from logwarden.schemas import columns
from logwarden.sources.partitions import read_partitions

SLOT = "5 minutes"
SLOTS_PER_HOUR = 12
PERCENTILES = (50, 95, 99)
STORED = columns(hour="integer", denials="long", slots="long", event_date="date")


def merge_dates(api: DataFrame, location: str) -> None:
    """Add the requests of whole UTC dates to the baseline under ``location``.

    A date that is delivered again replaces what was stored for it, so a stopped run is simply
    repeated. Repeated request ids count once; requests without a time don't count.
    """
    timed = api.where(F.col("event_time").isNotNull())
    hours = timed.select(F.to_date("event_time").alias("event_date")).distinct().select("event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    busy = (
        timed.where(is_denied())
        .dropDuplicates(["request_id"])
        .groupBy(F.window("event_time", SLOT)["start"].alias("start"))
        .agg(F.count(F.lit(1)).alias("denials"))
        .groupBy(F.to_date("start").alias("event_date"), F.hour("start").alias("hour"), "denials")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    filled = busy.groupBy("event_date", "hour").agg(F.sum("slots").alias("filled"))
    quiet = hours.join(filled, ["event_date", "hour"], "left").select(
        "event_date", "hour", F.lit(0).cast("bigint").alias("denials"), (SLOTS_PER_HOUR - F.coalesce("filled", F.lit(0))).alias("slots")
    )
    rows = busy.unionByName(quiet.where("slots > 0")).select(*STORED.names).repartition("event_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(location)


def denial_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Per hour of the week (0: Monday, 00:00 to 01:00 UTC) the number of slots and quantiles of their denials."""
    hour_of_week = (F.weekday("event_date") * 24 + F.col("hour")).cast("int").alias("hour_of_week")
    counts = read_partitions(spark, location, STORED).groupBy(hour_of_week, "denials").agg(F.sum("slots").alias("slots"))
    hour = Window.partitionBy("hour_of_week")
    placed = counts.select(
        "*",
        F.sum("slots").over(hour.orderBy("denials").rowsBetween(Window.unboundedPreceding, 0)).alias("_up_to"),
        F.sum("slots").over(hour).alias("_total"),
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("_up_to") >= percent * F.col("_total"), F.col("denials"))).alias(f"p{percent}")

    return placed.groupBy("hour_of_week").agg(F.sum("slots").alias("slots"), *map(quantile, PERCENTILES))


SEASONAL_DENIAL_BASELINE_SQL = """
WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM api_requests WHERE event_time IS NOT NULL),
starts AS (SELECT CAST(day AS TIMESTAMP) + n * INTERVAL 5 MINUTE AS start FROM days, range(288) AS s(n)),
denied AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, CAST(event_time AS TIMESTAMP)) AS start, COUNT(DISTINCT request_id) AS denials
  FROM api_requests WHERE status_code IN (401, 403) AND event_time IS NOT NULL GROUP BY 1
),
slots AS (
  SELECT (isodow(start) - 1) * 24 + hour(start) AS hour_of_week, COALESCE(denials, 0) AS denials
  FROM starts LEFT JOIN denied USING (start)
),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY hour_of_week ORDER BY denials) AS place, COUNT(*) OVER (PARTITION BY hour_of_week) AS slots
  FROM slots
)
SELECT CAST(hour_of_week AS INTEGER) AS hour_of_week, ANY_VALUE(slots) AS slots,
  MIN(denials) FILTER (100 * place >= 50 * slots) AS p50,
  MIN(denials) FILTER (100 * place >= 95 * slots) AS p95,
  MIN(denials) FILTER (100 * place >= 99 * slots) AS p99
FROM placed GROUP BY 1
"""

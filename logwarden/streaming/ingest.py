"""Continuous ingest of the three logs into the stored tables.

Each log is a file stream read with its declared schema.  Every micro-batch appends the rows
whose ids are not stored yet, in one partition per event date, so a micro-batch that Spark
replays after a restart adds nothing twice.  No row is dropped for being late: copies are found
in the stored partitions, not in watermark-bounded state.  Every micro-batch adds files;
``store.cluster_log_tables`` merges them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.schemas import LOG_KEYS
from logwarden.sources import store
from logwarden.streaming.alerts import log_stream


def _append(location: str, table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        store.append_new_rows(batch.sparkSession, batch, location, table)

    return run


def start_ingest(
    spark: SparkSession,
    sources: Mapping[str, str],
    location: str,
    processing_time: str | None = None,
    files_per_trigger: int | Mapping[str, int] = 1,
) -> list[StreamingQuery]:
    """Start one ingest query per log.

    With ``processing_time`` the queries keep running; without it each one
    processes the files available and stops.  Appends of different logs touch
    different tables, so the queries run side by side.  ``files_per_trigger`` may
    differ by log.
    """
    queries = []
    first = store.loads(spark, location).agg(F.unix_micros(F.min("loaded_at"))).first()[0]
    start = str(first or 0)  # a store that was reset is filled from the beginning
    for table, source in sources.items():
        if table not in LOG_KEYS:
            raise ValueError(f"{table!r} is not a log")
        files = files_per_trigger if isinstance(files_per_trigger, int) else files_per_trigger[table]
        writer = (
            log_stream(spark, source, table, files)
            .writeStream.option("checkpointLocation", os.path.join(location, "streams", start, table))
            .foreachBatch(_append(location, table))
        )
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def stream_ingest_logs(
    spark: SparkSession,
    sources: Mapping[str, str],
    location: str,
    files_per_trigger: int | Mapping[str, int] = 1,
) -> DataFrame:
    """Ingest every available file of each log, then report distinct ids stored per log."""
    for query in start_ingest(spark, sources, location, None, files_per_trigger):
        query.awaitTermination()
    rows = [(t, store.read_stored(spark, location, t).select(LOG_KEYS[t]).distinct().count()) for t in sources]
    return spark.createDataFrame(rows, "table string, stored bigint")

"""The stored security tables: plain Parquet tables, the logs partitioned by event date.

Layout under the store location::

    users/
    <log>/event_date=<day>/      ordered by time within each file
    loads/                       names and times of completed loads

Every write can simply be run again after a stop: first loads and resets replace whole tables,
appends add only rows whose ids are not stored yet, and ``cluster_log_tables`` replaces
partitions when their new content is complete. A store has one writer at a time per table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.schemas import LOG_KEYS, SECURITY_TABLES, TIME_COLUMN, columns, schema_of
from logwarden.sources.partitions import finish_replacement, read_partitions, replace_partitions
from logwarden.sources.tables import conform

DATE = "event_date"
FIRST_LOAD = "initial rows"
LOADS = columns(name="string", loaded_at="timestamp")


def is_log(table: str) -> bool:
    return table in LOG_KEYS


def stored_schema(table: str) -> T.StructType:
    """Declared columns, all nullable as Parquet keeps them; logs also have ``event_date``."""
    fields = [T.StructField(f.name, f.dataType, True) for f in schema_of(table).fields]
    return T.StructType(fields + [T.StructField(DATE, T.DateType(), True)] * is_log(table))


def _path(location: str, table: str) -> str:
    return os.path.join(location, table)


def loads(spark: SparkSession, location: str) -> DataFrame:
    """``name`` and ``loaded_at`` of every completed load since the store was last reset."""
    return read_partitions(spark, _path(location, "loads"), LOADS)


def _is_loaded(spark: SparkSession, location: str, name: str) -> bool:
    return not loads(spark, location).where(F.col("name") == name).isEmpty()


def _record_load(spark: SparkSession, location: str, name: str | None, mode: str = "append") -> None:
    rows = [] if name is None else [(name, datetime.now(timezone.utc))]
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode(mode).parquet(_path(location, "loads"))


def read_stored(spark: SparkSession, location: str, table: str, with_dates: bool = False) -> DataFrame:
    """The stored rows of ``table``; empty with the declared schema when there are none.

    ``with_dates`` keeps ``event_date`` on logs, which lets the detectors' window filters skip
    whole partitions.
    """
    stored = read_partitions(spark, _path(location, table), stored_schema(table))
    return stored if with_dates else stored.select(*schema_of(table).names)


def read_store(
    spark: SparkSession, location: str, tables=tuple(SECURITY_TABLES), with_dates: bool = True
) -> dict[str, DataFrame]:
    """The store's tables; logs keep ``event_date`` for partition pruning unless ``with_dates`` is off."""
    return {t: read_stored(spark, location, t, with_dates) for t in tables}


def with_event_date(df: DataFrame, table: str) -> DataFrame:
    """Rows in declared types; logs gain ``event_date``, the UTC date of their time."""
    df = conform(df, schema_of(table))
    return df.withColumn(DATE, F.to_date(TIME_COLUMN[table])) if is_log(table) else df


def _write(df: DataFrame, location: str, table: str, mode: str) -> None:
    """Write rows of ``table``, logs in one partition per event date and ordered by time."""
    rows = with_event_date(df, table)
    if not is_log(table):
        rows.write.mode(mode).parquet(_path(location, table))
        return
    order = [DATE, TIME_COLUMN[table]]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(DATE).parquet(_path(location, table))


def _replace_all(spark: SparkSession, tables: Mapping[str, DataFrame], location: str) -> dict[str, int]:
    """Empty the store, then store ``tables``; returns the rows of each."""
    _record_load(spark, location, None, "overwrite")
    for table in SECURITY_TABLES:
        if is_log(table):  # else a rearrangement that stopped half way would bring old rows back
            finish_replacement(spark, _path(location, table), stored_schema(table), [DATE])
        _write(tables[table], location, table, "overwrite")
    _record_load(spark, location, FIRST_LOAD)
    return stored_counts(spark, location, SECURITY_TABLES)


def stored_counts(spark: SparkSession, location: str, tables) -> dict[str, int]:
    """Rows of each table, from the footers of its files."""
    return {t: read_stored(spark, location, t).count() for t in tables}


def initialize_store(spark: SparkSession, tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """First start: create the four tables and store every initial row unchanged.

    On a later start nothing is added, dropped or changed; a first start that stopped half way
    begins anew. Returns ``table, stored, loaded``.
    """
    first = not _is_loaded(spark, location, FIRST_LOAD)
    counts = _replace_all(spark, tables, location) if first else stored_counts(spark, location, SECURITY_TABLES)
    rows = [(t, n, n if first else 0) for t, n in counts.items()]
    return spark.createDataFrame(rows, "table string, stored bigint, loaded bigint")


def reset_store(spark: SparkSession, tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Remove everything stored and store the initial rows, as on a fresh first start.

    ``tables`` must not be read from the store itself. Names of batches and the progress of
    streams from before the reset no longer count. Returns ``table, stored``.
    """
    counts = _replace_all(spark, tables, location)
    return spark.createDataFrame(list(counts.items()), "table string, stored bigint")


def append_new_rows(spark: SparkSession, rows: DataFrame, location: str, table: str) -> None:
    """Append the rows of a log whose ids are not stored yet, each id once.

    Rows with equal ids are copies, so a stored copy has the same event date: only the ids of
    those dates are read. After a stop, the rows that were already stored are left out.
    """
    key, path = LOG_KEYS[table], _path(location, table)
    finish_replacement(spark, path, stored_schema(table), [DATE], [TIME_COLUMN[table]])
    dated = with_event_date(rows, table)
    new = dated.dropDuplicates([key])
    dates = [r[0] for r in dated.select(DATE).distinct().collect()]  # one row per day of the batch
    known = F.col(DATE).isin([d for d in dates if d is not None])
    stored = read_partitions(spark, path, stored_schema(table)).where((known | F.col(DATE).isNull()) if None in dates else known)
    _write(new.join(stored.select(key), key, "left_anti"), location, table, "append")


def append_log_batch(
    spark: SparkSession,
    batch: Mapping[str, DataFrame],
    location: str,
    batch_name: str,
) -> DataFrame:
    """Append one batch of log rows so that re-runs neither lose nor double rows.

    A batch row is kept unless its id is already stored or appears earlier in the batch (equal
    ids are the same row). A batch name that was completed before adds nothing.
    Returns ``table, appended, stored``.
    """
    logs = [t for t in LOG_KEYS if t in batch]
    before = stored_counts(spark, location, logs)
    if not _is_loaded(spark, location, batch_name):
        for table in logs:
            append_new_rows(spark, batch[table], location, table)
        _record_load(spark, location, batch_name)
    after = stored_counts(spark, location, logs)
    return spark.createDataFrame([(t, after[t] - before[t], after[t]) for t in logs], "table string, appended bigint, stored bigint")


def load_security_tables(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    location: str,
    mode: str,
    as_of: datetime,
) -> DataFrame:
    """Load the four tables with declared types and defaults, only if every check passes.

    The checks are those of ``constraint_violations``; in append mode keys and
    emails are also checked against the stored rows, and references may point
    at stored accounts.  Any violation refuses the whole batch.  An append that stops half way
    leaves rows that a second run reports as repeated keys; ``append_log_batch`` goes on instead.  Returns
    ``table, written, violations``.
    """
    from logwarden.plans.integrity import CONSTRAINTS, constraint_violations
    from logwarden.sources.tables import apply_defaults

    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    tables = {t: apply_defaults(raw[t], t, as_of) for t in SECURITY_TABLES}
    extra: dict[str, int] = {t: 0 for t in SECURITY_TABLES}
    if mode == "append":
        # Keys and emails must also be new to the store, and references may
        # point at accounts stored earlier.
        stored = read_store(spark, location, with_dates=False)
        for table, constraint, column in CONSTRAINTS:
            if constraint in ("primary_key", "unique"):
                known = stored[table].select(column).where(F.col(column).isNotNull()).distinct()
                # Keys repeated inside the batch are counted by its own checks.
                once = tables[table].groupBy(column).count().where("count = 1")
                extra[table] += once.join(known, column, "left_semi").count()
        all_users = tables["users"].select("user_id").unionByName(stored["users"].select("user_id")).dropna()
        report = constraint_violations({**tables, "users": _with_known_ids(tables["users"], all_users)})
    else:
        report = constraint_violations(tables)
    per_table = {r["table"]: r["violations"] for r in report.groupBy("table").agg(F.sum("violations").alias("violations")).collect()}
    violations = {t: int(per_table.get(t, 0)) + extra[t] for t in SECURITY_TABLES}
    if any(violations.values()):
        rows = [(t, 0, violations[t]) for t in SECURITY_TABLES]
    elif mode == "overwrite":
        rows = [(t, n, 0) for t, n in _replace_all(spark, tables, location).items()]
    else:
        before = stored_counts(spark, location, SECURITY_TABLES)
        for table in SECURITY_TABLES:
            if is_log(table):
                finish_replacement(spark, _path(location, table), stored_schema(table), [DATE], [TIME_COLUMN[table]])
            _write(tables[table], location, table, "append")
        rows = [(t, n - before[t], 0) for t, n in stored_counts(spark, location, SECURITY_TABLES).items()]
    return spark.createDataFrame(rows, "table string, written bigint, violations bigint")


def _with_known_ids(batch_users: DataFrame, all_ids: DataFrame) -> DataFrame:
    """Batch accounts plus stored ids, for reference checks only.

    Stored ids join as rows with a placeholder email that cannot collide, so
    they satisfy references without adding key or email violations of the batch.
    """
    stored_only = all_ids.join(batch_users.select("user_id"), "user_id", "left_anti").distinct()
    filler = stored_only.select(
        "user_id",
        F.concat(F.lit("\u0000stored:"), F.col("user_id").cast("string")).alias("email"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    return batch_users.unionByName(filler)


def cluster_log_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite the partitions of each stored log in order of time and in files of even size.

    Many small appends leave many small files. No row is added, dropped or changed, and readers
    see the old files until the new ones are complete. Returns ``table, event_date, rows``.
    """
    parts = []
    for table in LOG_KEYS:
        path, order = _path(location, table), [TIME_COLUMN[table]]
        finish_replacement(spark, path, stored_schema(table), [DATE], order)  # before the table is listed
        stored = read_partitions(spark, path, stored_schema(table))
        replace_partitions(stored.repartitionByRange(DATE, *order), path, [DATE], order)
        parts.append(read_partitions(spark, path, stored_schema(table)).groupBy(F.lit(table).alias("table"), DATE).agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts)


# Rows of each security table, as stored after a reset from those tables.
STORED_ROW_COUNTS_SQL = """
SELECT 'users' AS "table", COUNT(*) AS stored FROM users
UNION ALL SELECT 'auth_events', COUNT(*) FROM auth_events
UNION ALL SELECT 'api_requests', COUNT(*) FROM api_requests
UNION ALL SELECT 'audit_log', COUNT(*) FROM audit_log
"""

"""The nightly job: from raw tables to one day's findings, marked if they are new since the day before."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.plans import report
from logwarden.plans.integrity import write_verdicts
from logwarden.plans.packs import day_end, visible_at
from logwarden.sources import store

ONE_DAY = timedelta(days=1)
FINDING = ("detector", *report.SUBJECT)  # two findings that agree in these are the same one


def daily_report(stored: Mapping[str, DataFrame], day: date, overrides: Mapping[str, dict] | None = None) -> DataFrame:
    """``alert_report`` at the end of ``day`` (UTC), with windows of 24 hours so that no hour goes unwatched."""
    as_of = day_end(day)
    windows = {name: {"lookback": ONE_DAY, **(overrides or {}).get(name, {})} for name in report.SEVERITY}
    return report.alert_report(visible_at(stored, as_of), as_of=as_of, overrides=windows)


def mark_new(found: DataFrame, before: DataFrame) -> DataFrame:
    """``found`` with ``is_new``: whether ``before`` lacks the finding, however grave it was (NULL matches NULL)."""
    known = before.select(*(F.col(c).alias(f"_{c}") for c in FINDING)).distinct().withColumn("_known", F.lit(True))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FINDING))
    return found.join(known, same, "left").select(*found.columns, F.col("_known").isNull().alias("is_new"))


def nightly_security_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    day: date,
    store_dir: str,
    out_dir: str,
    overrides: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Set invalid rows aside, store the others by event date and report the findings of ``day``.

    ``out_dir``, a new folder for each run, gets every table's rows with their verdict and reasons
    (``checked``) and the ``report``. The store under ``store_dir`` afterwards holds exactly the
    valid rows of ``tables``, so running a day again doubles nothing. Returns the report.
    """
    checked = write_verdicts(spark, tables, os.path.join(out_dir, "checked"))
    valid = {name: rows.where("verdict = 'valid'").select(*tables[name].columns) for name, rows in checked.items()}
    store.reset_store(spark, valid, store_dir)
    stored = store.read_store(spark, store_dir)
    found = mark_new(daily_report(stored, day, overrides), daily_report(stored, day - ONE_DAY, overrides))
    return report.write_report(found, os.path.join(out_dir, "report"))

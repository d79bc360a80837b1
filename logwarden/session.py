"""Session settings the detectors rely on.

All times are UTC instants, so the session zone must be UTC for ``date_trunc``,
``to_date`` and window alignment to mean UTC hours and days.  Duplicate JSON keys
keep their last value, as the audit details lookup promises.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied by ``configure``: zone, adaptive execution and JSON parsing. A union must not
# promise the partitioning of its inputs, which adaptive execution may still change one by one.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this library assumes."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or the one the
    application already gave the context.

    Jobs that cut lineage write there, so it must be on storage every executor
    can reach; this library never picks a machine-local folder itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if path:
        if current is None:
            spark.sparkContext.setCheckpointDir(path)
        return path
    if current:
        return current
    raise RuntimeError(
        "no checkpoint folder: start the session with spark.checkpoint.dir on shared storage"
    )


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Pandas-based operators run library functions inside Python workers.  When
    the package is not installed on the executors (pass it with ``--py-files``
    on a cluster), a zip of it is added to the context, which Spark copies to
    every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="logwarden-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))

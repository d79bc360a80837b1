"""Where jobs write their results.

Results go under the session setting ``logwarden.output.dir`` when present, else
under ``<spark.checkpoint.dir>/logwarden``: shared storage every executor can
reach, never a machine-local folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from logwarden.session import checkpoint_dir

OUTPUT_CONF = "logwarden.output.dir"
STORE_CONF = "logwarden.store.dir"


def output_location(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "logwarden", "output")
    return os.path.join(base, *parts)


def store_location(spark: SparkSession) -> str:
    """The security table store: ``logwarden.store.dir`` or a folder beside the outputs."""
    return spark.conf.get(STORE_CONF, None) or os.path.join(checkpoint_dir(spark), "logwarden", "store")

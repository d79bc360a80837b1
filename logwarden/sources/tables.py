"""Typed reads of the security tables.

Tables are read with their declared schemas, never inferred, and cast to the
declared types so that a CSV or JSON export lines up with Parquet.  A table
directory holds one ``<name>.parquet`` (file or folder) per table.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.schemas import ALL_TABLES, schema_of

SUPPORTED_FORMATS = ("parquet", "csv", "json")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, in declared column order (missing columns are an error)."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing: {missing}")
    return df.select(
        [
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``path`` with its declared schema.

    Parquet keeps predicate pushdown and column pruning; CSV expects a header
    row, JSON one object per line.  In both, a value of another type is an error.
    """
    schema = schema_of(name)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        # Columns are found by name, whatever their order; a value of the wrong type is an error.
        return conform(spark.read.option("header", "true").csv(path), schema)
    if fmt == "json":
        # Values are read as text first: the parser would turn one of another type into NULL, the cast fails.
        text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        return conform(spark.read.schema(text).option("mode", "FAILFAST").json(path), schema)
    raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a batch as it arrives, keeping whichever columns it has."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def load_tables(
    spark: SparkSession,
    tables_dir: str,
    names=tuple(ALL_TABLES),
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several tables of one directory into a ``{name: DataFrame}`` map."""
    return {name: read_table(spark, name, table_path(tables_dir, name, fmt), fmt) for name in names}


def apply_defaults(df: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Fill the declared defaults of columns the batch does not carry at all.

    An absent ``status`` becomes ``'ACTIVE'``; an absent ``event_time`` or
    ``created_at`` becomes ``as_of``; any other absent column is NULL.  A column
    that is present keeps its values, explicit NULLs included.
    """
    schema = schema_of(name)
    filled = {}
    for field in schema.fields:
        if field.name in df.columns:
            continue
        if field.name == "status":
            filled[field.name] = F.lit("ACTIVE")
        elif field.name in ("event_time", "created_at"):
            filled[field.name] = F.lit(as_of)
        else:
            filled[field.name] = F.lit(None)
        filled[field.name] = filled[field.name].cast(field.dataType)
    if filled:
        df = df.withColumns(filled)
    return conform(df, schema)

"""Traffic and errors per endpoint template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import count_where, is_denied, is_server_error
from logwarden.operators.path_templates import path_templates
from logwarden.session import checkpoint_dir


def endpoint_templates(api: DataFrame, templates_path: str, *, max_values: int = 50, min_share: float = 0.01) -> DataFrame:
    """Requests, distinct paths, denials and server errors of each template, over all time.

    A path counts without its query string. The template of every distinct path is written to
    the new folder ``templates_path`` (``path``, ``template``) for other jobs to join.
    """
    checkpoint_dir(api.sparkSession)
    once = api.where(F.col("path").isNotNull()).select("request_id", F.substring_index("path", "?", 1).alias("path"), "status_code")
    paths = once.dropDuplicates(["request_id"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), count_where(is_denied()).alias("auth_errors"), count_where(is_server_error()).alias("errors_5xx")
    ).checkpoint()
    path_templates(paths, max_values=max_values, min_share=min_share).write.parquet(templates_path)
    found = api.sparkSession.read.parquet(templates_path)
    return paths.join(found, "path").groupBy("template").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("distinct_paths"),
        F.sum("auth_errors").alias("auth_errors"),
        F.sum("errors_5xx").alias("errors_5xx"),
    )

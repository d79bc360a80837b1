"""Templates of request paths, so that ``/users/17`` and ``/users/18`` are one endpoint.

Templates grow from the left, one segment at a time. Where the requests with one template so far
go on with more than ``max_values`` different segments, rare ones become ``{}``. The work is done
on distinct paths with their numbers of requests. A template that fits no more than
``max_values`` paths cannot branch that often further on, so its paths are finished at once and
the number of passes follows from the endpoints, not from the longest path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import checkpoint_dir

ANY = "{}"


def path_templates(paths: DataFrame, *, max_values: int = 50, min_share: float = 0.01) -> DataFrame:
    """``path`` and its ``template`` for each row of ``paths`` (distinct ``path``, ``requests``)."""
    checkpoint_dir(paths.sparkSession)
    # ``_rest`` holds the segments that are still to come.
    open_ = paths.select("path", "requests", F.split("path", "/").alias("_rest"), F.lit(None).cast("string").alias("template")).checkpoint()
    finished = open_.select("path", "template").limit(0)
    while not open_.isEmpty():
        steps = open_.withColumns({"_segment": F.element_at("_rest", 1), "template": F.coalesce("template", F.lit(""))})
        values = steps.groupBy("template", "_segment").agg(F.count(F.lit(1)).alias("_paths"), F.sum("requests").alias("_requests"))
        groups = (
            values.groupBy("template")
            .agg(F.sum("_paths").alias("_paths"), F.count(F.lit(1)).alias("_values"), F.sum("_requests").alias("_total"))
            .where(F.col("_paths") > max_values)
            .drop("_paths")
        )
        common = F.col("_requests") >= F.lit(Decimal(str(min_share))) * F.col("_total")
        # At most 1 / min_share segments of a template are common.
        branches = values.join(groups, "template").groupBy("template", "_values").agg(F.collect_list(F.when(common, F.col("_segment"))).alias("_common"))
        joined = steps.join(branches, "template", "left")
        stays = (F.col("_values") <= max_values) | F.array_contains("_common", F.col("_segment"))
        grown = F.concat("template", F.when(stays, F.col("_segment")).otherwise(ANY))
        ends = F.col("_values").isNull() | (F.size("_rest") == 1)
        template = F.when(F.col("_values").isNull(), F.concat("template", F.array_join("_rest", "/"))).otherwise(grown)
        taken = joined.select("path", "requests", "_rest", template.alias("template"), ends.alias("_ends")).checkpoint()
        finished = finished.unionByName(taken.where("_ends").select("path", "template"))
        open_ = taken.where("NOT _ends").select("path", "requests", F.slice("_rest", 2, F.size("_rest")).alias("_rest"), F.concat("template", F.lit("/")).alias("template"))
    return finished

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry.session import new_path
from field_telemetry.sources.layers import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node except roots.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any order
    and number. Each round, every node hands its smallest neighbour to its
    larger neighbours and then to its smaller ones, which pulls a component
    into a star around its smallest node within few rounds, whatever its shape.
    """
    staged = lambda df: stage(df.distinct(), new_path(df.sparkSession, "links"))
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root"))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = staged(edges.select(F.col("root").alias("node"), F.col("node").alias("to")).join(least, "node")
                       .select(F.col("to").alias("node"), F.col("low").alias("root")))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = staged(large.join(low, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .unionByName(low.select("node", F.col("low").alias("root"))))

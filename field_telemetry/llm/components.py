"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node except roots.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any order
    and number. Large-star and small-star steps alternate: each node hands
    its smallest neighbour to its other neighbours, which pulls a component
    into a star around its smallest node within few rounds, whatever its shape.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .filter("node != root").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (edges.select(F.col("root").alias("node"), F.col("node").alias("to")).join(least, "node")
                 .select(F.col("to").alias("node"), F.col("low").alias("root")))
        large = staged(large.distinct(), "links")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .unionByName(low.select("node", F.col("low").alias("root"))))
        edges = staged(small.distinct(), "links")

"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for each linked node but the roots.

    ``links`` has the long columns ``a`` and ``b``. Each round hangs a node's larger
    neighbours on the smallest one, then its smaller neighbours, until only
    stars are left; the number of rounds grows with the logarithm of the size.
    """
    edges, before = written(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(smaller.union(least).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state

"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, for every node of ``edges`` (``a``, ``b``) that is not its own root.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest one (Kiveris et al., 2014).
    The number of rounds grows with the logarithm of the component size.
    Neighbours are never gathered in one place, so a hub costs no task much.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        smaller = joined.select("a", F.col("m").alias("b")).union(joined.where("b != m").select("b", "m")).distinct()
        edges = materialize(smaller, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now

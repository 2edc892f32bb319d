"""Connected components of a link table, by repeated joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.scratch import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(_node, _root): the smallest node that each node of ``links`` (_a, _b) reaches.

    Large-star and small-star steps alternate: each node hands its larger, then
    its smaller neighbours to the smallest node it knows, until every component
    is a star.  That takes a number of rounds logarithmic in a component's size,
    never gathers a component in one task, and each round is a written table.
    """
    links = stored(links.filter("_a <> _b").select(
        F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        least = both.groupBy("_a").agg(F.least(F.min("_b"), F.col("_a")).alias("_m"))
        large = (both.join(least, "_a").filter("_b > _a")
                 .select(F.col("_b").alias("_a"), F.col("_m").alias("_b")).distinct())
        least = large.groupBy("_a").agg(F.min("_b").alias("_m"))
        small = large.join(least, "_a")
        links = stored(small.select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
                       .unionByName(least.select("_a", F.col("_m").alias("_b")))
                       .filter("_a <> _b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("_a").alias("_node"), F.col("_b").alias("_root"))
        before = now

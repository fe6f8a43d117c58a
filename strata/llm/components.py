"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``.

    ``links`` has two columns of node numbers.  In turns, every node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    until nothing changes; the number of turns grows with the logarithm of
    the longest path.  Minima are combined before they are shuffled, so a node
    may have any number of links.  Nodes without links to others don't appear.
    """
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = written(smaller.union(least.toDF("node", "root")).distinct(), "links")

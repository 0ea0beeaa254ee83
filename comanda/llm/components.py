"""Connected components of a graph whose links are rows.

Each round gives every node the smallest node among its neighbours, alternating
between larger and smaller neighbours, so that long chains shrink by a factor in
every round and every component ends as a star around its smallest node.  Nodes
with many links only ever take part in grouped minima and joins, which Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (columns ``a`` and ``b``); the component is its smallest node."""
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = materialize(stars), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Every larger neighbour moves to the smallest neighbour of its node.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        # Then every smaller neighbour does.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    parents = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return parents.unionByName(parents.select(F.col("component").alias("node"), "component").distinct())

"""Connected components of a graph whose nodes and links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b): component is its smallest reachable node.

    Union-find by rounds: each node hands the larger and then the smaller of its
    neighbours to the smallest one it knows, until every link points at a root. The
    smallest neighbour is found by a partial aggregate and joined back, so a node with
    very many neighbours is never gathered in one place.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            # A node without larger neighbours still has to keep its own link.
            least.where("root < a")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
        links = checkpointed(smaller.where("a <> b").distinct())

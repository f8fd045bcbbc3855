"""Connected components of a graph of document links, by repeated grouping on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: rows (node, component) for every node but the smallest.

    ``links`` has columns a and b.  Every round ties each node's larger
    neighbours, then the node and its smaller neighbours, to the smallest
    neighbour, until every node hangs on the smallest of its component.  The
    number of rounds grows with the logarithm of the component size.  Each
    round is written to the shared folder, and no node's links are gathered in
    one place.  Null ends and links of a node to itself are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(spark, edges, "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Larger neighbours of a node hang on its smallest neighbour.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(smallest, "a")
        large = large.select(F.col("other").alias("a"), F.col("m").alias("b")).distinct()
        # A node and its smaller neighbours hang on the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(spark, small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        previous, state = state, _fingerprint(edges)
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 31)))).first())

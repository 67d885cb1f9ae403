"""Connected components of large graphs, whatever their shape.

Each round re-hangs every link on smaller nodes (alternating "large star" and
"small star" steps): first all larger neighbours of a node are linked to its
smallest neighbour, then all smaller ones.  Long chains fold up in a number of
rounds that grows with the logarithm of their length, and the loop ends when a
round changes nothing: every node then hangs on the smallest node of its
component.  The minimum of a node's neighbours combines map-side and the joins
may be split by adaptive execution, so a node with very many links does not
gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.sources.tables import work_dir


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``links(a, b)`` -> ``(node, root)``: each linked node with the smallest node it can reach.

    The root itself has no row, nor has a node without a link to another one.
    """
    work_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    hung = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
            .where("high > low").distinct().checkpoint())
    before = None
    while (now := hung.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        # Large star: what is above a node goes to the smallest neighbour of that node (or to the node itself).
        least = hung.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        hung = hung.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        # Small star: what is below a node, and the node, go to the smallest node below it.
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        below = hung.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        hung = below.union(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
    return hung.select(F.col("high").alias("node"), F.col("low").alias("root"))


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """``edges(node, token)`` -> ``(node, component)`` with component = smallest node id.

    Nodes that share a token are linked to the smallest of them, not to each
    other, so a widely shared token costs one link per node.  Nodes without any
    edge do not appear.
    """
    work_dir(edges.sparkSession)
    pairs = edges.select(F.col(node).alias("node"), F.col(token).alias("token")).distinct()
    least = pairs.groupBy("token").agg(F.min("node").alias("least"))
    links = pairs.join(least, "token").select("node", "least").checkpoint()
    roots = component_roots(links, "node", "least")
    return (links.select("node").distinct().join(roots, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("root", "node").alias("component")))

"""Connected components of a graph given as an edge table.

In each round every node joins the neighbour (or itself) that comes first in a
random order, and the graph shrinks to the nodes that were joined. The order is
drawn anew each round, so a constant share of the nodes vanishes per round on
average: the number of rounds grows with the logarithm of the longest chain,
not with its length. A node with very many edges is reduced by partial
aggregation and met in skew-splittable joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge, as ``(node, component)``.

    ``component`` is the smallest node of the component. Edges have no
    direction; repeated edges, loops and edges with NULL change nothing (a node
    that only has loops is its own component).
    """
    left = F.col(a).alias("a")
    edges = materialize(edges.select(left, F.col(b).alias("b")).where("a is not null and b is not null").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.select("node", F.col("node").alias("label"))
    joined = []
    turn = 0
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        order = F.xxhash64("other", F.lit(turn))
        both = edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
                )
            ).alias("e")
        ).select("e.*")
        first = both.groupBy("node").agg(F.min(F.struct(order.alias("rank"), "other")).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), F.col("node").alias("other"))
        step = first.select("node", F.least("best", own)["other"].alias("to"))
        joined.append(step)
        moved = edges.join(step.withColumnRenamed("to", "x"), edges["a"] == F.col("node")).drop("node")
        moved = moved.join(step.withColumnRenamed("to", "y"), moved["b"] == F.col("node"))
        moved = moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b")
        edges = materialize(moved.distinct())
        turn += 1
    for step in joined:
        step = step.withColumnRenamed("node", "label")
        labels = labels.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
    labels = materialize(labels)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")

"""Connected components of an undirected graph held as an edge DataFrame.

Each round hooks every label onto its smallest neighbour, follows that pointer once more, and rewrites
the edges between the labels that are left. Edges inside a label vanish, so every round works on a
fraction of the one before; it ends when no edge is left. Each node ends with the smallest node id of its
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.session import stored


def star_edges(rows: DataFrame, node: str, group_key) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    A group of ``m`` nodes gives ``m`` edges rather than ``m*m`` pairs.
    ``group_key`` is a column expression; rows where it is null link nothing.
    """
    keyed = rows.select(F.col(node).alias("src"), group_key.alias("_g")).where(F.col("_g").isNotNull())
    roots = keyed.groupBy("_g").agg(F.min("src").alias("dst"))
    return keyed.join(roots, "_g", "inner").select("src", "dst").where(F.col("src") != F.col("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) for every node that has an edge.

    ``edges`` has columns ``src`` and ``dst``; direction is ignored, and so are edges from a node to
    itself. Returns ``node`` and ``component``. At least half of the labels with edges vanish each round.
    Merge joins keep the labels, which grow with the graph, out of Spark's driver.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        reverse = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        return pairs.unionByName(reverse).where("src != dst").distinct()

    pairs, labels = stored(both_ways(edges.select("src", "dst"))), None
    while labels is None or not pairs.isEmpty():
        hooks = stored(pairs.groupBy("src").agg(F.min("dst").alias("to")).select("src", F.least("src", "to").alias("to")))
        onward = hooks.select(F.col("src").alias("to"), F.col("to").alias("further"))
        hooks = stored(hooks.join(onward.hint("merge"), "to", "left").select("src", F.coalesce("further", "to").alias("to")))
        if labels is None:
            labels = hooks.select(F.col("src").alias("node"), F.col("to").alias("component"))
        else:
            labels = stored(labels.join(hooks.withColumnRenamed("src", "component").hint("merge"), "component", "left")
                            .select("node", F.coalesce("to", "component").alias("component")))
        ends = hooks.select(F.col("src").alias("dst"), F.col("to").alias("to_dst"))
        moved = pairs.where("src < dst").join(hooks.hint("merge"), "src").join(ends.hint("merge"), "dst")
        pairs = stored(both_ways(moved.select(F.col("to").alias("src"), F.col("to_dst").alias("dst"))))
    return labels

"""Connected components of an undirected graph held as an edge DataFrame.

The graph is contracted with alternating large-star and small-star rounds (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014). Each round is two group-bys
and two joins over the edge list, and the number of rounds grows with log² of the node
count, not with the graph's diameter. At the fixed point every component is a star whose
centre is its smallest node, so the label of a node is the smallest node of its component.

Each step's minimum is a partial aggregate, and each join pairs an edge with one row per
node. The edges of a node with a large share of all edges stay spread over the tasks (see
`vetline.operators.hot_keys`). No step collects a neighbour list. Lineage is cut after every
round (see `vetline.operators.lineage`), so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.operators.hot_keys import join_per_key
from vetline.operators.lineage import LineageCutter


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (big, small) with small < big; self loops dropped."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small"))
            .distinct())


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("big").alias("u"), F.col("small").alias("v")).unionByName(
        edges.select(F.col("small").alias("u"), F.col("big").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    return (join_per_key(both.filter(F.col("v") > F.col("u")), least, "u", "n", total)
            .select(F.col("v").alias("big"), F.least("m", "u").alias("small"))
            .distinct())


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of those neighbours."""
    least = edges.groupBy("big").agg(F.min("small").alias("m"), F.count("*").alias("n"))
    moved = (join_per_key(edges, least, "big", "n", total).filter(F.col("small") != F.col("m"))
             .select(F.col("small").alias("big"), F.col("m").alias("small")))
    centre = least.select("big", F.col("m").alias("small"))
    return moved.unionByName(centre).distinct()


def _same(new: DataFrame, old: DataFrame) -> bool:
    """True when the two edge sets are equal (one full outer join, stopped at the first
    difference)."""
    a = new.withColumn("_new", F.lit(True))
    b = old.withColumn("_old", F.lit(True))
    return a.join(b, ["big", "small"], "full_outer").filter(
        F.col("_new").isNull() | F.col("_old").isNull()).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of `edges` (columns src, dst) and of `nodes`
    (column node): component is the smallest node, in the column type's order, of the
    node's connected component. Nodes of `nodes` without edges are their own component.
    """
    spark = edges.sparkSession
    with LineageCutter(spark, "components") as cut:
        current = cut(_canonical(edges))
        total, settled = current.count(), False  # later rounds never have more edges
        while not settled:
            contracted = cut(_small_star(_large_star(current, total), total))
            settled = _same(contracted, current)
            current = contracted
        labels = current.select(F.col("big").alias("node"), F.col("small").alias("component"))
        centres = current.select(F.col("small").alias("node")).distinct().withColumn(
            "component", F.col("node"))
        labelled = labels.unionByName(centres)
        # A node whose only edges are self loops has no canonical edge; it stands alone.
        looped = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
        if nodes is not None:
            looped = looped.unionByName(nodes.select("node"))
        alone = (looped.filter(F.col("node").isNotNull()).distinct()
                 .join(labelled, "node", "left_anti"))
        labelled = labelled.unionByName(alone.withColumn("component", F.col("node")))
        # The edge tables end with this call, so the result must not depend on them.
        return cut(labelled, keep=True)


def component_sizes(labelled: DataFrame, counted: str | None = None) -> DataFrame:
    """Adds `size`: nodes per component, or only nodes where the boolean column `counted`
    holds. The rows of a huge component stay spread over the tasks."""
    flag = F.col(counted) if counted else F.lit(True)
    sizes = labelled.groupBy("component").agg(F.count_if(flag).alias("size"),
                                              F.count("*").alias("_nodes"))
    return join_per_key(labelled, sizes, "component", "_nodes", labelled.count()).drop("_nodes")

"""Connected components of a link table, by alternating stars.

Each step points every node's larger neighbours at its smallest one, then every node and its
smaller neighbours at the smallest of those. The links shrink to one star per component in
a few steps, whatever its shape. A step shuffles them twice, by node; Spark sorts a node's
neighbours, on disk if they are many, and no task gathers them.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipbook.llm.common import reliable


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of `n` rows by the links a-b."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of `links` (a, b).

    Nodes are numbers. Repeated links, both directions of one and links of a node with
    itself do no harm; links with a NULL are ignored. Without links there are no rows.
    """
    by_node = Window.partitionBy("node").orderBy("other")

    def with_least(ends: DataFrame) -> DataFrame:
        """`ends` (node, other) without repeats, and each node's smallest `other`."""
        return (ends.withColumns({"least": F.first("other").over(by_node), "last": F.lag("other").over(by_node)})
                .where("last is null or last <> other"))

    edges = reliable(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                  F.least("a", "b").alias("low")).distinct())
    while True:
        ends = edges.selectExpr("inline(array(struct(high as node, low as other), struct(low as node, high as other)))")
        # In a star, a node with a smaller neighbour has no other one.
        unfinished = (ends.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"))
                      .agg(F.bool_or(F.expr("least < node and least <> most"))).first()[0])
        if not unfinished:
            break
        large = with_least(ends).where("other > node").select(F.col("other").alias("node"),
                                                              F.least("least", "node").alias("other"))
        edges = reliable(with_least(large).select(F.when(F.col("other") == F.col("least"), F.col("node"))
                                                  .otherwise(F.col("other")).alias("high"), F.col("least").alias("low")))
    return reliable(edges.selectExpr("inline(array(struct(high as node, low as component), "
                                     "struct(low as node, low as component)))").distinct())

"""Connected components by repeated contraction, with every step written out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written


def smallest_reachable(links: DataFrame, labels: DataFrame) -> DataFrame:
    """For each row (``node``, ``label``) of ``labels``, the smallest label that links (``a``, ``b``) reach.

    Each round moves every node to its smallest neighbour and rewrites the links
    between the nodes that are left, until no link is.  Only counts come to the
    driver.  A node without links keeps its own label.
    """
    edges, roots = written(links.where("a <> b").select("a", "b"), "links"), None
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = written(ends.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to"))
                        .select("from", F.least("from", "to").alias("to")), "moves")
        if roots is None:
            roots = moved.withColumnsRenamed({"from": "node", "to": "root"})
        else:
            roots = written(roots.join(moved, F.col("root") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "root").alias("root")), "roots")
        by_a = edges.join(moved, F.col("a") == F.col("from")).select(F.col("to").alias("x"), "b")
        by_b = by_a.join(moved, F.col("b") == F.col("from")).select("x", F.col("to").alias("y"))
        edges = written(by_b.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if roots is None:
        return labels.select("node", "label")
    rooted = labels.join(roots, "node", "left").select("node", "label", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("smallest"))
    return rooted.join(smallest, "root").select("node", F.col("smallest").alias("label"))

"""Connected components of a link table by distributed label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    In each round every node takes the smallest label among its own and its
    neighbours', then the label of that label, so long chains shrink quickly.
    Nothing is collected, and each round's labels are written, so a lost
    executor costs no earlier round.
    """
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        better = written(labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")), "better")
        jump = better.select(F.col("node").alias("to"), F.col("component").alias("further"))
        new = written(better.join(jump, F.col("component") == F.col("to")).select(
            "node", "old", F.least("component", "further").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where(F.col("old") != F.col("component")).isEmpty():
            return labels

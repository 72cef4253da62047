"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Gives each node of `links` (a, b) the label of its component.

    Each round folds every node into its smallest neighbour and keeps the links
    between the folded nodes, until none is left; the rounds' folds are then
    chained. Node ids should be hashes: their order is then unrelated to the
    graph, so that even long chains shrink by a constant share each round.

    Returns (node, label), one row per node that has a link to another node.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    folds = []
    while folds == [] or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        fold = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "fold")
        folds.append(fold)
        links = stored(
            links.join(fold.toDF("a", "low_a"), "a").join(fold.toDF("b", "low_b"), "b")
            .where("low_a <> low_b")
            .select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b")).distinct(),
            "links",
        )
    labels = folds.pop()
    for fold in reversed(folds):
        labels = fold.toDF("node", "next").join(labels.toDF("next", "label"), "next", "left").select(
            "node", F.coalesce("label", "next").alias("label"))
    return labels

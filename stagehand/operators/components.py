"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, label) per node of ``links(a, b)``; label is the component's smallest node.

    Every round, a link whose ends carry different labels offers the smaller
    one to both ends and to both old labels; then every node takes its label's
    label.  Lowering the old labels merges whole trees at once, so long chains
    settle in a logarithmic number of rounds, whatever order their nodes are
    numbered in.  Offers are reduced map-side, so a node with very many links
    gathers no rows.  Rounds go on until no link joins two labels.
    """
    links = materialise(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = materialise(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels"
    )
    while True:
        ends = links.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b")
        low = F.least("la", "lb")
        offers = materialise(
            ends.where("la <> lb")
            .select(F.explode(F.array("a", "b", "la", "lb")).alias("node"), low.alias("offer"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer")),
            "offers",
        )
        if offers.isEmpty():
            return labels
        lowered = materialise(
            labels.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label")), "labels"
        )
        labels = materialise(
            lowered.join(lowered.toDF("label", "parent"), "label").select("node", F.col("parent").alias("label")),
            "labels",
        )

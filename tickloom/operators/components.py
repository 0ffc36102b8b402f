"""Connected components of an undirected graph held in DataFrames.

Each round lowers every node's label to the smallest label among its
neighbours, passes the same offer on to the node it points at, and then
follows the pointer one step further. Rounds therefore grow with the
logarithm of a component's diameter, not with the diameter. Every round is
written to the shared work folder and planned anew from its files, and joins run
on plain key columns, so adaptive execution can split the rows of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import RoundTables, cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its
    smallest node. Edges with a null end are ignored, repeated edges and loops
    change nothing, and an empty table gives an empty result."""
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    links = cut_lineage(ends.union(ends.select("v", "u")).distinct())
    rounds = RoundTables(edges.sparkSession, "components")
    labels = rounds.write(links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("near"))
                          .select("node", F.least("node", "near").alias("label")))
    while True:
        far = labels.select(F.col("node").alias("v"), F.col("label").alias("offer"))
        own = labels.select(F.col("node").alias("u"), F.col("label").alias("root"))
        offers = links.join(far, "v").join(own, "u").where(F.col("offer") < F.col("root"))
        lowered = rounds.write(
            labels.select("node", "label", F.col("label").alias("was"))
            .unionByName(offers.select(F.explode(F.array("u", "root")).alias("node"),
                                       F.col("offer").alias("label")), allowMissingColumns=True)
            .groupBy("node").agg(F.min("label").alias("label"), F.max("was").alias("was")))
        further = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        stepped = rounds.write(lowered.join(further, "label").select("node", F.col("next").alias("label"), "was"))
        labels = stepped.select("node", "label")
        if stepped.where(F.col("label") != F.col("was")).isEmpty():
            return labels.withColumnRenamed("label", "component")

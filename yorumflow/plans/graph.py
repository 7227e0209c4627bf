"""Connected components over an edge table, by minimum labels with jumps.

Every node starts with its own id as label.  In each round an edge offers the
label of one end to the other end and to that end's label node, and then every
node takes over the label of its label.  The jumps make long chains collapse in
a number of rounds that grows with the logarithm of their length.  Each round is
a few joins and one aggregation keyed by node, written to the checkpoint folder,
so lineage never grows with the number of rounds.  Callers build edges as stars
(each member linked to one representative of its group) rather than all pairs,
which keeps the edge count linear in members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yorumflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id in its component.

    ``edges`` has the columns src and dst, both of one orderable type; rows with a null
    end are ignored.
    """
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).dropna()
    e = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(e.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        ends = e.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b")
        offers = ends.where(F.col("label_b") < F.col("label_a")) \
            .select(F.explode(F.array("a", "label_a")).alias("node"), F.col("label_b").alias("offer")) \
            .groupBy("node").agg(F.min("offer").alias("offer"))
        hooked = materialize(labels.join(offers, "node", "left").select(
            "node", F.coalesce("offer", "label").alias("label"), F.col("offer").isNotNull().alias("changed")))
        if hooked.where("changed").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(hooked.join(jump, "label").select("node", F.col("next").alias("label")))

"""Connected components of records linked by shared attribute values.

Records and attribute values form a bipartite graph. Labels start as the
record id and propagate by minimum: each attribute value takes the smallest
label of its records, each record the smallest label of its values. Both
steps are partial aggregates, so a value shared by a huge share of records
is combined map-side rather than collected. Each round also replaces a label by
that label's own one, so rounds grow with the logarithm of a chain's length.
Iteration stops when no label changes; lineage is cut with a reliable
checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str, value: str) -> DataFrame:
    """Map each node of ``edges(node, value)`` to the smallest node id of its component.

    Returns ``(node, component)`` for every node that has at least one edge.
    """
    e = edges.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct()
    e = e.checkpoint()
    labels = e.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        value_label = (e.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl")))
        proposed = (e.join(value_label, "v").groupBy("n").agg(F.min("vl").alias("nl")))
        lower = (labels.join(proposed, "n", "left")
                 .select("n", F.least("label", F.coalesce("nl", "label")).alias("label"))
                 .checkpoint())
        further = lower.select(F.col("n").alias("label"), F.col("label").alias("next"))
        nxt = lower.join(further, "label").select("n", F.col("next").alias("label")).checkpoint()
        moved = nxt.join(labels.withColumnRenamed("label", "old"), "n").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if moved == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))

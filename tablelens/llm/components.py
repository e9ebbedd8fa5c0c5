"""Connected components of a link table, spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import write_and_reread


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node of its component: (node, component).

    In every round a node takes the smallest label among its own, its neighbours' and that of the node its
    label names, so labels travel twice as far each time. Rounds end when no label changes; each is written
    to shared storage, so a lost executor costs one round at most. Links with a null end are ignored, loops
    and repeats do no harm.
    """
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other")).dropna()
    both = write_and_reread(ends.union(ends.select("other", "node")).distinct())
    labels = write_and_reread(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        nearest = both.join(of_other, "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        lower = labels.join(nearest, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "theirs").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        after = write_and_reread(lower.join(jump, "component")
                                 .select("node", "was", F.least("component", "beyond").alias("component")))
        labels = after.select("node", "component")
        if after.filter("component < was").isEmpty():
            return labels

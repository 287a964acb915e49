"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``edges`` (a, b) can reach: columns vertex, component.

    In each round a vertex takes the smallest label among its own and its
    neighbours', then the label of that label, so chains halve in length.
    Rounds are written to the shared folder; nothing is collected.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("low")).select("vertex", F.least("vertex", "low").alias("component"))
    while True:
        near = both.join(labels.withColumnRenamed("vertex", "b"), "b").groupBy(F.col("a").alias("vertex")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "vertex").select("vertex", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jumps = lower.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
        moved = cut_lineage(lower.join(jumps, "component").select("vertex", "before", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("vertex", "component")
        if moved.where("component != before").isEmpty():
            return labels

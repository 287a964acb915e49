"""Bounded training samples that don't depend on how the data is laid out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` documents (text, label) of each label, chosen by a hash of the id.

    ``labels`` has columns id and label; ``docs`` has id and text. The hashes
    are dealt to stretches first, and only the first stretches are ranked, each
    on its own. So a label that most rows have doesn't gather in one task.
    """
    draw = F.xxhash64("id")
    drawn = labels.where(F.col("label").isNotNull()).select("id", "label", draw.alias("draw"), F.shiftright(draw, 52).alias("stretch"))
    before = F.coalesce(F.sum("count").over(Window.partitionBy("label").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = drawn.groupBy("label", "stretch").count().select("label", "stretch", before.alias("before")).where(F.col("before") < size)
    order = Window.partitionBy("label", "stretch").orderBy("draw", "id")
    ranked = drawn.join(first, ["label", "stretch"]).withColumn("n", F.col("before") + F.row_number().over(order))
    return docs.join(F.broadcast(ranked.where(F.col("n") <= size).select("id", "label")), "id")

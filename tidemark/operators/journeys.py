"""Client journeys: the order in which an assignment's touchpoints happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.attribution import join_population_facts

#: Touchpoints and the columns that date them; those of one day are taken in this order.
TOUCHPOINTS = {
    "SENT": "sent_date", "OPENED": "opened_date", "CLICKED": "clicked_date", "UNSUBSCRIBED": "unsubscribed_date",
    "SUCCESS": "first_success_date", "FULFILLED": "fulfilled_date",
}
NO_TOUCHPOINT = "NONE"


def dated_touchpoints(attributed: DataFrame, engagement: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Each assignment with ``touchpoints``: an array of (on, name) in the order they happened.

    ``engagement`` holds the first dates per client and tactic. Email and
    fulfilment may lie outside of the assignment's window.
    """
    dates = engagement.select("client_id", "tactic_id", "sent_date", "opened_date", "clicked_date", "unsubscribed_date")
    paid = fulfillment.groupBy("client_id", "tactic_id").agg(F.min("fulfillment_date").alias("fulfilled_date"))
    wide = join_population_facts(attributed, {"engagement": dates, "fulfillment": paid})
    points = [F.struct(F.col(c).alias("on"), F.lit(i).alias("rank"), F.lit(name).alias("name")) for i, (name, c) in enumerate(TOUCHPOINTS.items())]
    in_order = F.sort_array(F.filter(F.array(*points), lambda p: p["on"].isNotNull()))
    return wide.select(*attributed.columns, F.transform(in_order, lambda p: F.struct(p["on"], p["name"])).alias("touchpoints"))


def count_paths(journeys: DataFrame) -> DataFrame:
    """How many assignments of each campaign and test group took each path, and their share in percent."""
    names = F.array_join(F.transform("touchpoints", lambda p: p["name"]), " > ")
    path = F.when(F.size("touchpoints") > 0, names).otherwise(F.lit(NO_TOUCHPOINT))
    counts = journeys.groupBy("campaign", "test_group", path.alias("path")).agg(F.count("*").alias("assignments"))
    every = F.sum("assignments").over(Window.partitionBy("campaign", "test_group"))
    return counts.withColumn("share", F.col("assignments") / every * F.lit(100.0))

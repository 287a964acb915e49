"""Whether the targeting model finds the clients whom an offer moves.

A useful model puts clients with a high lift into the upper deciles. A high
success rate alone says little: such clients may have acted anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.population import assignment_projection
from tidemark.operators.value import percent
from tidemark.plans.workspace import cut_lineage
from tidemark.schemas import POPULATION_COLUMNS

#: Scores are added up in steps of one hundredth first, so that no task has to order all scores of a campaign.
STEPS_PER_POINT = 100


def scored_population(history: DataFrame) -> DataFrame:
    """The population with each assignment's greatest ``model_score`` among its history rows; null if none has one."""
    return history.select(*assignment_projection(), "model_score").groupBy(*POPULATION_COLUMNS).agg(F.max("model_score").alias("model_score"))


def score_deciles(attributed: DataFrame, controls: DataFrame) -> DataFrame:
    """Success rate of treated and control clients, and the lift, per campaign and decile of model score.

    Decile 1 holds the highest scores. Equal scores share the decile of the
    last of them, so a decile can be missing. Assignments without a score or
    a test group are left out. A rate without clients is null, and so is its lift.
    """
    rows = attributed.where("test_group IS NOT NULL AND model_score IS NOT NULL").join(controls, "campaign")
    treated, success = F.col("test_group") != F.col("control"), F.col("success_flag") == 1
    counted = {
        "treated_clients": treated, "treated_successes": treated & success,
        "control_clients": ~treated, "control_successes": ~treated & success,
    }
    step = F.floor(F.col("model_score") * STEPS_PER_POINT).alias("_step")
    by_score = rows.groupBy("campaign", step, "model_score").agg(F.count("*").alias("_rows"), *[F.count_if(c).alias(n) for n, c in counted.items()])
    by_score = cut_lineage(by_score, "scores")

    higher = Window.partitionBy("campaign").orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = by_score.groupBy("campaign", "_step").agg(F.sum("_rows").alias("_in_step")).select(
        "campaign", "_step",
        F.coalesce(F.sum("_in_step").over(higher), F.lit(0)).alias("_above"),
        F.sum("_in_step").over(Window.partitionBy("campaign")).alias("_all"),
    )
    within = Window.partitionBy("campaign", "_step").orderBy(F.desc("model_score")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = by_score.join(steps, ["campaign", "_step"]).withColumn("_at_least", F.col("_above") + F.sum("_rows").over(within))
    deciles = ranked.withColumn("decile", F.expr("CAST((10 * _at_least + _all - 1) DIV _all AS INT)")).groupBy("campaign", "decile").agg(
        F.min("model_score").alias("min_score"), F.max("model_score").alias("max_score"), *[F.sum(n).alias(n) for n in counted]
    )
    treated_rate, control_rate = (F.when(F.col(f"{side}_clients") > 0, percent(f"{side}_successes", f"{side}_clients")) for side in ("treated", "control"))
    return deciles.select("*", treated_rate.alias("treated_rate"), control_rate.alias("control_rate"), (treated_rate - control_rate).alias("lift"))

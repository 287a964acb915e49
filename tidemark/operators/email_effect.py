"""What emails achieve once delivered, and how clients react to many of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lift import lift_confidence
from tidemark.operators.population import is_email


def delivered_email_effect(enriched: DataFrame, controls: DataFrame) -> DataFrame:
    """Lift per delivered email, per campaign and cohort.

    The history records decisions: some targeted clients were never sent the
    email, or it bounced. If it can't affect those, the whole lift is due to
    the delivered ones, so it is scaled by targeted over delivered.
    """
    rows = enriched.where("cohort IS NOT NULL AND test_group IS NOT NULL").join(controls, "campaign")
    held, success = F.col("test_group") == F.col("control"), F.col("success_flag") == 1
    targeted, delivered = ~held & is_email(), (F.col("email_sent") == 1) & (F.col("email_bounced") == 0)
    counts = rows.groupBy("campaign", "cohort").agg(
        F.count_if(targeted).alias("test_clients"), F.count_if(targeted & delivered).alias("delivered"), F.count_if(targeted & success).alias("test_successes"),
        F.count_if(held).alias("control_clients"), F.count_if(held & success).alias("control_successes"),
    ).where("test_clients > 0 AND control_clients > 0")
    lift = F.col("test_successes") / F.col("test_clients") * F.lit(100.0) - F.col("control_successes") / F.col("control_clients") * F.lit(100.0)
    per_delivered = F.try_divide(F.col("test_clients"), F.col("delivered"))
    return lift_confidence(counts.withColumn("lift", lift)).select(
        "campaign", "cohort", F.col("test_clients").alias("targeted"), "delivered", F.col("test_successes").alias("targeted_successes"), "control_clients", "control_successes",
        "lift", *[(F.col(c) * per_delivered).alias(name) for c, name in (("lift", "effect"), ("lower", "lower"), ("upper", "upper"))],
    )


def email_pressure(engagement: DataFrame, days: int = 30) -> DataFrame:
    """Opens, clicks and unsubscriptions by the number of emails that the client had been sent in the ``days`` before.

    ``engagement`` holds the first dates per client and tactic. Emails of one
    day don't count for each other.
    """
    sent = engagement.where(F.col("sent_date").isNotNull()).withColumn("day", F.unix_date("sent_date"))
    earlier = F.count("*").over(Window.partitionBy("client_id").orderBy("day").rangeBetween(-days, -1))
    flags = {"opened": "email_opened", "clicked": "email_clicked", "unsubscribed": "email_unsubscribed"}
    counts = sent.withColumn("earlier_emails", earlier).groupBy("earlier_emails").agg(
        F.count("*").alias("emails"), F.count_distinct("client_id").alias("clients"), *[F.sum(flag).alias(name) for name, flag in flags.items()]
    )
    rates = {"open_rate": "opened", "click_rate": "clicked", "unsubscribe_rate": "unsubscribed"}
    return counts.withColumns({rate: F.col(name) / F.col("emails") * F.lit(100.0) for rate, name in rates.items()})

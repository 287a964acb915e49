"""Email engagement: vendor feedback turned into per-assignment flags and dates.

The vendor's recipient master maps a hashed recipient and tactic to a
client; the event log carries dispositions (1 sent, 2 opened, 3 clicked,
4 unsubscribed, 5 bounced). Feedback is kept only for tactics that have an
email assignment, then pivoted to one row per client and tactic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import days_between, normalize_client_id, utc_date
from tidemark.sources.tables import require_columns

# Disposition codes and the name each gets in flag and date columns.
STANDARD_CODES: Mapping[int, str] = {1: "sent", 2: "opened", 3: "clicked", 4: "unsubscribed"}
WITH_BOUNCES: Mapping[int, str] = {**STANDARD_CODES, 5: "bounced"}


def flag_column(name: str) -> str:
    return f"email_{name}"


def date_column(name: str) -> str:
    return f"{name}_date"


def scope_feedback_to_tactics(feedback: DataFrame, tactics: DataFrame) -> DataFrame:
    """Feedback rows of the listed tactics (a semi-join, never a collected list).

    Tactics are few and uneven, so feedback shouldn't be shuffled by them. Give
    the list as a stored table: its size is then known when the join is planned.
    """
    ids = tactics.select("tactic_id").distinct()
    return feedback.join(ids, "tactic_id", "left_semi")


def join_feedback_events(
    recipients: DataFrame,
    events: DataFrame,
    email_tactic_ids: DataFrame | None = None,
    date_col: str | None = None,
) -> DataFrame:
    """Events with the client id of their recipient: (client_id, tactic_id, disposition, event_date).

    One row per joined pair, so repeats on either side multiply. Recipients
    without a client id are dropped; the event date is the UTC calendar date
    of ``event_ts``, or ``date_col`` when the events already carry a date.
    """
    if email_tactic_ids is not None:
        events = scope_feedback_to_tactics(events, email_tactic_ids)
        recipients = scope_feedback_to_tactics(recipients, email_tactic_ids)
    rec = recipients.select(
        F.col("recipient_hash").alias("_r_hash"),
        F.col("tactic_id").alias("_r_tactic"),
        normalize_client_id("raw_client_id").alias("client_id"),
    ).filter(F.col("client_id").isNotNull())
    joined = events.join(
        rec, (events["recipient_hash"] == rec["_r_hash"]) & (events["tactic_id"] == rec["_r_tactic"]), "inner"
    )
    day = events[date_col] if date_col else utc_date(events["event_ts"])
    return joined.select("client_id", events["tactic_id"], "disposition", day.alias("event_date"))


def daily_feedback(events: DataFrame) -> DataFrame:
    """Events reduced to distinct (recipient, tactic, disposition, UTC day) rows.

    Flags and first or latest dates do not depend on how often an event
    repeats, so the engagement pivot joins these rows instead of raw events:
    a recipient with millions of repeated opens costs one row per day, and
    partial aggregation removes the repeats before any shuffle.
    """
    return events.select(
        "recipient_hash", "tactic_id", "disposition", utc_date("event_ts").alias("event_date")
    ).distinct()


def engagement_from_events(
    recipients: DataFrame,
    events: DataFrame,
    email_tactic_ids: DataFrame | None = None,
    codes: Mapping[int, str] = STANDARD_CODES,
    pick: str = "last",
) -> DataFrame:
    """The engagement pivot straight from the vendor tables, via ``daily_feedback``."""
    feedback = join_feedback_events(recipients, daily_feedback(events), email_tactic_ids, date_col="event_date")
    return pivot_engagement(feedback, codes, pick)


def pivot_engagement(feedback: DataFrame, codes: Mapping[int, str] = STANDARD_CODES, pick: str = "last") -> DataFrame:
    """One row per (client_id, tactic_id) with a 0/1 flag and a date per code.

    ``pick='last'`` keeps the latest date of each code and ``pick='first'``
    the earliest. Unknown or null codes only create the row. Partial
    aggregation runs before the shuffle, so repeated opens cost little.
    """
    if pick not in ("last", "first"):
        raise ValueError("pick must be 'last' or 'first'")
    require_columns(feedback, ("client_id", "tactic_id", "disposition", "event_date"), "engagement feedback")
    choose = F.max if pick == "last" else F.min
    aggs = []
    for code, name in codes.items():
        hit = F.col("disposition") == F.lit(code)
        aggs.append(F.coalesce(F.max(F.when(hit, F.lit(1))), F.lit(0)).alias(flag_column(name)))
        aggs.append(choose(F.when(hit, F.col("event_date"))).alias(date_column(name)))
    return feedback.groupBy("client_id", "tactic_id").agg(*aggs)


def join_sent_to_targeted(email_population: DataFrame, engagement: DataFrame) -> DataFrame:
    """Everyone targeted by email with sent flag, latest send date and days to send."""
    eng = engagement.select(
        F.col("client_id").alias("_g_client"),
        F.col("tactic_id").alias("_g_tactic"),
        F.col("email_sent").alias("_g_sent"),
        F.col("sent_date").alias("_g_sent_date"),
    )
    joined = email_population.join(
        eng,
        (email_population["client_id"] == eng["_g_client"]) & (email_population["tactic_id"] == eng["_g_tactic"]),
        "left",
    )
    return joined.select(
        *[email_population[c] for c in email_population.columns],
        F.coalesce(F.col("_g_sent"), F.lit(0)).cast("int").alias("sent_flag"),
        F.col("_g_sent_date").alias("sent_date"),
        days_between(F.col("_g_sent_date"), email_population["start_date"]).alias("days_to_send"),
    )

"""Attribution: which assignments succeeded inside their treatment window.

The interval join matches an event to an assignment of the same client and
metric when ``start_date <= success_date <= end_date``. Two things keep it
cheap at scale:

* events are first reduced to one row per (metric, client, day) with a hit
  count, with partial aggregation before the shuffle, so a card with
  millions of transactions contributes at most one row per day;
* the equi-join key is (metric, client, month): each assignment is expanded
  to the months its window touches and each event day sits in one month.
  Only events of those months meet the range test, and a heavy client's rows
  spread over many join keys instead of one. Adaptive execution splits any
  key that is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import days_between, month_index
from tidemark.sources.tables import require_columns

# Largest array built when expanding a day's repeated events back into rows.
REPEAT_CHUNK = 1024


def daily_event_hits(events: DataFrame) -> DataFrame:
    """(metric, client_id, success_date, hits): events reduced to one row per day. Stored events have hits already."""
    hits = F.sum("hits") if "hits" in events.columns else F.count(F.lit(1))
    return events.groupBy("metric", "client_id", "success_date").agg(hits.alias("hits"))


def window_buckets(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    months = F.when(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)),
        F.sequence(month_index(start), month_index(end)),
    )
    return df.withColumn("_bucket", F.explode_outer(months))


def match_events(
    population: DataFrame, daily: DataFrame, metric_col: str = "metric_name", end_col: str = "end_date", by_month: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Population rows (one per touched month) left-joined to their events in window.

    Without ``by_month`` rows are matched by metric and client alone. That is
    for events stored in buckets of these columns, which then stay in place.
    ``carry`` names further event columns to keep, each with ``_e_`` before it.
    """
    require_columns(population, ("client_id", "start_date", end_col, metric_col), "attribution population")
    require_columns(daily, ("metric", "client_id", "success_date", "hits"), "attribution events")
    ev = daily.select(
        F.col("metric").alias("_e_metric"),
        F.col("client_id").alias("_e_client"),
        F.col("success_date").alias("_e_date"),
        month_index("success_date").alias("_e_bucket"),
        F.col("hits").alias("_e_hits"),
        *[F.col(c).alias(f"_e_{c}") for c in carry],
    )
    pop = window_buckets(population, end=end_col) if by_month else population
    cond = (
        (pop[metric_col] == ev["_e_metric"])
        & (pop["client_id"] == ev["_e_client"])
        & (ev["_e_date"] >= pop["start_date"])
        & (ev["_e_date"] <= pop[end_col])
    )
    if by_month:
        cond = cond & (pop["_bucket"] == ev["_e_bucket"])
    return pop.join(ev, cond, "left")


def join_outcomes_in_window(
    population: DataFrame, events: DataFrame, metric_col: str = "metric_name", end_col: str = "end_date"
) -> DataFrame:
    """Interval left join: one row per assignment and matching event.

    Repeated events give repeated rows. Assignments without a match (or with
    a null client or date) appear once with null ``success_date``.
    """
    daily = daily_event_hits(events)
    joined = match_events(population, daily, metric_col, end_col)
    base = list(population.columns)
    # One row per assignment with its event days, at most one per day of the window.
    day = F.when(F.col("_e_date").isNotNull(), F.struct("_e_date", "_e_hits"))
    days = joined.groupBy(*base).agg(F.collect_list(day).alias("_days")).select(*base, F.explode_outer("_days").alias("_day"))
    # Repeated events were counted into hits; expand them back into rows in
    # chunks, so no array holds more than REPEAT_CHUNK elements however many
    # times one card repeats an event on one day.
    hits = F.coalesce("_day._e_hits", F.lit(1))
    chunks = F.explode(F.sequence(F.lit(0), ((hits - 1) / F.lit(REPEAT_CHUNK)).cast("long")))
    chunked = days.select(*base, F.col("_day._e_date").alias("success_date"), hits.alias("_hits"), chunks.alias("_chunk"))
    in_chunk = F.least(F.lit(REPEAT_CHUNK).cast("long"), F.col("_hits") - F.col("_chunk") * F.lit(REPEAT_CHUNK))
    out = chunked.select(
        *base, "success_date", F.explode(F.array_repeat(F.lit(1), in_chunk.cast("int"))).alias("_one")
    ).drop("_one")
    return out.withColumn("days_to_success", days_between("success_date", "start_date"))


def detect_success(
    population: DataFrame,
    events: DataFrame,
    metric_col: str = "metric_name",
    end_col: str = "end_date",
    keys: Sequence[str] | None = None,
    by_month: bool = True,
) -> DataFrame:
    """Per assignment: success flag, first success date, days to it, and hit count.

    Grouping is on the assignment's own columns (the population is distinct
    on them), never on a generated id, so a recomputed task yields the same
    groups. Row count equals the population's.
    """
    keys = list(keys or population.columns)
    joined = match_events(population, daily_event_hits(events), metric_col, end_col, by_month)
    agg = joined.groupBy(*keys).agg(
        F.min("_e_date").alias("first_success_date"),
        F.coalesce(F.sum("_e_hits"), F.lit(0)).cast("bigint").alias("success_hits"),
    )
    return agg.select(
        *keys,
        F.col("first_success_date").isNotNull().cast("int").alias("success_flag"),
        "first_success_date",
        days_between("first_success_date", "start_date").alias("days_to_first_success"),
        "success_hits",
    )


def enrich_with_engagement(
    attributed: DataFrame,
    engagement: DataFrame,
    on: Sequence[str] = ("client_id", "tactic_id"),
    flags: Sequence[str] = ("email_sent", "email_opened", "email_clicked", "email_unsubscribed"),
    dates: Sequence[str] = ("sent_date", "opened_date", "clicked_date", "unsubscribed_date"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join engagement flags and dates; missing flags become 0.

    The default matches on client and tactic, so a client mailed under
    several tactics gets each tactic's own engagement. ``on=("client_id",)``
    reproduces the legacy client-only match, which multiplies rows; ``keep``
    names further engagement columns to carry along.
    """
    on = list(on)
    wanted = [*keep, *flags, *dates]
    renamed = engagement.select(*[F.col(c).alias(f"_g_{c}") for c in on], *wanted)
    cond = None
    for c in on:
        term = attributed[c] == renamed[f"_g_{c}"]
        cond = term if cond is None else cond & term
    joined = attributed.join(renamed, cond, "left")
    pairs = []
    for f, d in zip(flags, dates):
        pairs += [F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f), F.col(d)]
    return joined.select(*[attributed[c] for c in attributed.columns], *[F.col(k) for k in keep], *pairs)


# Reference SQL (DuckDB): population rows with their campaign's metrics, and
# attribution written as a plain range join plus grouping.
POPULATION_METRICS_SQL = """
population_metrics AS (
  SELECT p.*, c.metric_role, c.metric_name
  FROM population p JOIN catalog_metrics c ON trim(p.campaign) = c.campaign
)"""

ATTRIBUTED_ALL_SQL = """
attributed_hits AS (
  SELECT p.*, min(o.success_date) AS first_success_date, count(o.success_date) AS success_hits
  FROM population_metrics p
  LEFT JOIN outcomes o
    ON o.metric = p.metric_name AND o.client_id = p.client_id
   AND o.success_date >= p.start_date AND o.success_date <= p.end_date
  GROUP BY ALL
),
attributed_all AS (
  SELECT * EXCLUDE (first_success_date, success_hits),
         CASE WHEN first_success_date IS NULL THEN 0 ELSE 1 END AS success_flag,
         first_success_date,
         CAST(date_diff('day', start_date, first_success_date) AS INTEGER) AS days_to_first_success,
         success_hits
  FROM attributed_hits
)"""

ATTRIBUTED_SQL = """
attributed AS (
  SELECT * EXCLUDE (metric_role, metric_name) FROM attributed_all WHERE metric_role = 'PRIMARY'
)"""


def join_population_facts(
    population: DataFrame, facts: dict[str, DataFrame], keys: Sequence[str] = ("client_id", "tactic_id")
) -> DataFrame:
    """Left-join several fact tables on the assignment keys into one wide row.

    Each fact table must hold at most one row per key (aggregate it first);
    its columns are added as they are, and ``has_<name>`` says whether it
    matched. Row count equals the population's.
    """
    out = population
    for name, fact in facts.items():
        values = [c for c in fact.columns if c not in keys]
        f = fact.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], *values, F.lit(1).alias(f"has_{name}"))
        cond = None
        for k in keys:
            term = out[k] == f[f"_{name}_{k}"]
            cond = term if cond is None else cond & term
        out = out.join(f, cond, "left").drop(*[f"_{name}_{k}" for k in keys])
        out = out.withColumn(f"has_{name}", F.coalesce(F.col(f"has_{name}"), F.lit(0)))
    return out

"""A measurement run: every campaign, metric and curve in one Spark plan.

``Analysis`` wires the operators together lazily. Each step is a property
that builds a DataFrame once, so the population, the stacked outcome events
and the engagement pivot are each declared once and shared by every output
that needs them. Campaigns are a key column throughout, never a Python loop:
the number of scans doesn't grow with the number of campaigns.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import trimmed
from tidemark.operators.attribution import detect_success, enrich_with_engagement
from tidemark.operators.catalog import attach_metrics, catalog_metrics, measured_campaigns
from tidemark.operators.curves import (
    channel_breakdown,
    cumulative_curves,
    curve_input,
    offset_when,
)
from tidemark.operators.engagement import (
    STANDARD_CODES,
    WITH_BOUNCES,
    engagement_from_events,
    join_feedback_events,
    join_sent_to_targeted,
    scope_feedback_to_tactics,
)
from tidemark.operators.outcomes import MetricDefinition, outcome_events, standard_metrics
from tidemark.operators.population import email_tactics, filter_channel, load_population
from tidemark.plans.workspace import cut_lineage
from tidemark.schemas import BREAKDOWN_COLUMNS, CELL, CURVE_COLUMNS, POPULATION_COLUMNS

log = logging.getLogger(__name__)

ATTRIBUTION_COLUMNS = ("success_flag", "first_success_date", "days_to_first_success", "success_hits")
EMAIL_FLAGS = ("email_sent", "email_opened", "email_clicked", "email_unsubscribed")
EMAIL_DATES = ("sent_date", "opened_date", "clicked_date", "unsubscribed_date")
# Email curves over assignments that were sent an email: (metric, flag, date).
SENT_BASED_CURVES = (
    ("EMAIL_OPEN", "email_opened", "opened_date"),
    ("EMAIL_CLICK", "email_clicked", "clicked_date"),
    ("EMAIL_UNSUB", "email_unsubscribed", "unsubscribed_date"),
)
BOUNCE_CURVE = ("EMAIL_BOUNCE", "email_bounced", "bounced_date")
# The intermediate step each curve's rows come from.
METRIC_SOURCES = {
    "PRIMARY": "attribution", "SECONDARY": "attribution", "EMAIL_SENT": "sent_targeted",
    "EMAIL_OPEN": "enriched", "EMAIL_CLICK": "enriched", "EMAIL_UNSUB": "enriched", "EMAIL_BOUNCE": "enriched",
}


@dataclass(frozen=True)
class RunResult:
    curves: DataFrame
    breakdown: DataFrame


class Analysis:
    """Lazily built steps of one run over a set of input tables.

    ``campaigns`` restricts the run to those codes (default: all). ``history``
    replaces the assignment history, e.g. with a filtered copy. ``cohorts``
    (campaign, cohort) limits what is attributed; tactics are still told from
    the whole population. ``outcomes`` gives the success events as stored by
    ``outcome_store``, in place of the sources. ``mark`` is a condition on
    history rows, for ``marked_part``.
    """

    def __init__(
        self,
        tables,
        campaigns: Sequence[str] | None = None,
        include_engagement: bool = True,
        metrics: Mapping[str, MetricDefinition] | None = None,
        history: DataFrame | None = None,
        cohorts: DataFrame | None = None,
        outcomes: DataFrame | None = None,
        mark: Column | None = None,
    ):
        self.tables = tables
        self.campaigns = list(campaigns) if campaigns is not None else None
        self.include_engagement = include_engagement
        self.metrics = dict(metrics or standard_metrics())
        self._history = history
        self._cohorts = cohorts
        self._outcomes = outcomes
        self._mark = mark
        self._materialized = False

    @property
    def spark(self):
        return self.tables.spark

    @property
    def history(self) -> DataFrame:
        return self._history if self._history is not None else self.tables["tactic_history"]

    @property
    def catalog(self) -> DataFrame:
        return self.tables["campaign_catalog"]

    @cached_property
    def population(self) -> DataFrame:
        return load_population(self.history, self.campaigns, self._mark)

    def limited_to(self, cohorts: DataFrame) -> "Analysis":
        """The same analysis for some cohorts only."""
        return Analysis(self.tables, self.campaigns, self.include_engagement, self.metrics, self._history, cohorts, self._outcomes, self._mark)

    def marked_part(self) -> "Analysis":
        """The analysis of only those history rows that meet ``mark``.

        An assignment's success depends on no other assignment, and a tactic's
        engagement on no other tactic, so both are taken from this analysis
        instead of joining the events again.
        """
        self.materialize()
        part = Analysis(self.tables, self.campaigns, self.include_engagement, self.metrics, self._history, self._cohorts, self._outcomes, self._mark)
        part.__dict__["population"] = self.population.where("marked")
        part.__dict__["attributed_all"] = self.attributed_all.where("marked")
        if self.include_engagement:
            part.__dict__["engagement"] = scope_feedback_to_tactics(self.engagement, part.email_tactic_ids)
        part._materialized = True
        return part

    @property
    def analysed_population(self) -> DataFrame:
        if self._cohorts is None:
            return self.population
        return self.population.join(self._cohorts, ["campaign", "cohort"], "left_semi").select(*self.population.columns)

    @cached_property
    def metric_names(self) -> list[str]:
        """Metric names the catalog uses, limited to defined metrics.

        Read from the catalog, a dimension table of one row per campaign. A
        name without a definition is skipped with a warning, so one
        misconfigured campaign does not stop the others.
        """
        metrics = catalog_metrics(self.catalog)
        if self.campaigns is not None:
            metrics = metrics.filter(F.col("campaign").isin([c.strip() for c in self.campaigns]))
        rows = metrics.select("metric_name").distinct().collect()
        names = sorted(r.metric_name for r in rows)
        unknown = [n for n in names if n not in self.metrics]
        if unknown:
            log.warning("catalog names metrics without a definition, skipped: %s", unknown)
        return [n for n in names if n in self.metrics]

    @cached_property
    def events(self) -> DataFrame:
        if self._outcomes is not None:
            return self._outcomes.where(F.col("metric").isin(self.metric_names))
        return outcome_events(self.tables, self.metric_names, self.metrics)

    @cached_property
    def population_metrics(self) -> DataFrame:
        pm = attach_metrics(self.analysed_population, self.catalog)
        return pm.filter(F.col("metric_name").isin(self.metric_names))

    @cached_property
    def attributed_all(self) -> DataFrame:
        """Attribution of every population row for each of its campaign's metrics."""
        events = self.events
        if self.campaigns is not None or self._cohorts is not None:
            # Chosen campaigns or cohorts span few dates: read no events outside of them.
            first, last = self.analysed_population.agg(F.min("start_date"), F.max("end_date")).first()
            events = events.filter(F.col("success_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return detect_success(self.population_metrics, events, by_month=self._outcomes is None)

    def attributed_for(self, role: str) -> DataFrame:
        return self.attributed_all.filter(F.col("metric_role") == role).select(
            *POPULATION_COLUMNS, *ATTRIBUTION_COLUMNS
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """Primary-metric attribution: one row per population row of a measured campaign."""
        return self.attributed_for("PRIMARY")

    @cached_property
    def measured_population(self) -> DataFrame:
        codes = measured_campaigns(self.catalog)
        population = self.analysed_population
        return population.join(codes, trimmed(population["campaign"]) == codes["campaign"], "left_semi")

    @cached_property
    def email_tactic_ids(self) -> DataFrame:
        """Tactics with email, written as a table: Spark then knows how short the list is, and sends it to the feedback."""
        return cut_lineage(email_tactics(self.population), "email-tactics")

    @cached_property
    def feedback(self) -> DataFrame:
        return join_feedback_events(
            self.tables["email_recipients"], self.tables["email_events"], self.email_tactic_ids
        )

    @cached_property
    def engagement(self) -> DataFrame:
        """Per client and tactic flags and latest dates, bounces included."""
        return self.engagement_pivot(WITH_BOUNCES, "last")

    def engagement_pivot(self, codes=STANDARD_CODES, pick: str = "last") -> DataFrame:
        """The engagement pivot from events reduced to distinct days first."""
        return engagement_from_events(
            self.tables["email_recipients"], self.tables["email_events"], self.email_tactic_ids, codes, pick
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_with_engagement(
            self.attributed,
            self.engagement,
            flags=(*EMAIL_FLAGS, "email_bounced"),
            dates=(*EMAIL_DATES, "bounced_date"),
        )

    @cached_property
    def sent_targeted(self) -> DataFrame:
        return join_sent_to_targeted(filter_channel(self.measured_population), self.engagement)

    def curve_rows(self, metrics: Sequence[str] | None = None) -> DataFrame:
        """Kernel rows of the requested metrics, stacked for one curve pass."""
        wanted = set(metrics) if metrics is not None else None

        def want(m: str) -> bool:
            return wanted is None or m in wanted

        parts: list[DataFrame] = []
        roles = [r for r in ("PRIMARY", "SECONDARY") if want(r)]
        if roles:
            att = self.attributed_all.filter(F.col("metric_role").isin(roles))
            if len(roles) > 1:
                # A whole run reports measured campaigns; one with a secondary metric alone isn't.
                codes = measured_campaigns(self.catalog)
                att = att.join(codes, trimmed(att["campaign"]) == codes["campaign"], "left_semi")
            parts.append(curve_input(att, F.col("metric_role"), offset_when("success_flag", "first_success_date")))
        if want("EMAIL_SENT"):
            parts.append(curve_input(self.sent_targeted, "EMAIL_SENT", F.when(F.col("sent_flag") == 1, F.col("days_to_send"))))
        sent_based = [c for c in SENT_BASED_CURVES if want(c[0])]
        if wanted is not None and want(BOUNCE_CURVE[0]):
            sent_based.append(BOUNCE_CURVE)
        if sent_based:
            sent = self.enriched.filter(F.col("email_sent") == 1)
            for metric, flag, date in sent_based:
                parts.append(curve_input(sent, metric, offset_when(flag, date)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def curves(self, metrics: Sequence[str] | None = None) -> DataFrame:
        """Dense cumulative curves; by default primary, secondary and, with engagement, the four email curves."""
        if metrics is None:
            metrics = ["PRIMARY", "SECONDARY"]
            if self.include_engagement:
                metrics += ["EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB"]
        sources = {METRIC_SOURCES.get(m, m) for m in metrics}
        if len(sources) > 1:
            # Attribution or engagement would feed more than one branch of the stack.
            self.materialize()
        return cumulative_curves(self.curve_rows(metrics)).select(*CURVE_COLUMNS)

    def breakdown(self) -> DataFrame:
        return channel_breakdown(self.attributed, CELL).select(*BREAKDOWN_COLUMNS)

    def result(self) -> RunResult:
        return RunResult(self.curves(), self.breakdown())

    def materialize(self) -> "Analysis":
        """Cut the lineage of the shared steps for runs that read them several times.

        The population, the attributed table and the engagement pivot feed several
        branches of a full run (primary and secondary curves, email curves, breakdown).
        Filters pushed into each branch keep Spark from reusing one shuffle
        for all of them, so without this each branch reads the history and
        recomputes the interval join. Each is written once as reliable checkpoints in the shared
        folder, which also survive lost executors.
        """
        if not self._materialized:
            self.__dict__["population"] = cut_lineage(self.population, "population")
            for derived in ("population_metrics", "attributed_all", "measured_population", "email_tactic_ids", "feedback", "engagement"):
                self.__dict__.pop(derived, None)
            self.__dict__["attributed_all"] = cut_lineage(self.attributed_all)
            if self.include_engagement:
                self.__dict__["engagement"] = cut_lineage(self.engagement)
            for derived in ("attributed", "enriched", "sent_targeted"):
                self.__dict__.pop(derived, None)
            self._materialized = True
        return self

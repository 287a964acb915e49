"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables under ``root`` and returns a lazy
DataFrame (jobs that store results write them first and return the stored
table read back). Parameters have the defaults a routine run uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import __version__
from tidemark.operators import population as pop
from tidemark.operators.attribution import (
    detect_success,
    enrich_with_engagement,
    join_outcomes_in_window,
    join_population_facts,
)
from tidemark.operators.catalog import catalog_coverage as catalog_coverage_op
from tidemark.operators.catalog import catalog_summary as catalog_summary_op
from tidemark.operators.catalog import measurable_campaigns as measurable_campaigns_op
from tidemark.operators.catalog import resolve_campaign_metrics, validate_catalog
from tidemark.operators.curves import (
    approx_cell_windows,
    channel_label,
    cumulative_curves,
    curve_input,
    daily_event_counts,
    exact_cell_totals,
    offset_when,
)
from tidemark.operators.curves import approx_unique_clients as approx_unique_clients_op
from tidemark.operators.history import cohort_maturity as cohort_maturity_op
from tidemark.operators.history import duplicate_load_report as duplicate_load_report_op
from tidemark.operators.history import latest_load_date
from tidemark.operators.lift import campaign_controls, compare_arms, compare_groups, lift_by_channel
from tidemark.operators.lift import lift_confidence as lift_confidence_op
from tidemark.operators.lift import lift_curves as lift_curves_op
from tidemark.operators.lift import lift_summary as lift_summary_op
from tidemark.operators.offers import explode_experiment_tags, join_offer_history, scan_latest_snapshot, snapshot_overlap
from tidemark.operators.quality import contract_validation_report as contract_validation_op
from tidemark.operators.reporting import campaign_scorecard as campaign_scorecard_op
from tidemark.operators.reporting import curve_dimensions as curve_dimensions_op
from tidemark.operators.reporting import engagement_funnel as engagement_funnel_op
from tidemark.operators.reporting import final_day_summary as final_day_op
from tidemark.operators.reporting import label_groups, slice_curves
from tidemark.operators.reporting import latest_cohorts as latest_cohorts_op
from tidemark.operators.reporting import rollup_curves as rollup_op
from tidemark.operators.reporting import run_summary as run_summary_op
from tidemark.operators.reporting import top_values as top_values_op
from tidemark.operators.engagement import STANDARD_CODES, join_sent_to_targeted
from tidemark.operators.outcomes import (
    standard_metrics,
    card_acquisition,
    card_activation,
    card_usage,
    scope_outcomes_to_population,
    wallet_provisioning,
)
from tidemark.plans.analysis import ATTRIBUTION_COLUMNS, EMAIL_DATES, EMAIL_FLAGS, Analysis
from tidemark.plans.runs import read_stored_breakdown, read_stored_curves, run_all_campaigns, run_campaign_analysis
from tidemark.plans.workspace import cut_lineage, new_run_dir
from tidemark.schemas import CELL, CURVE_COLUMNS, POPULATION_COLUMNS
from tidemark.sources.files import (
    materialize_outcome,
    read_curves_csv,
    read_materialized_outcome,
    write_partitioned,
    write_results_csv,
    write_results_partitioned,
)
from tidemark.sources.tables import Tables

ENGAGEMENT_COLUMNS = [x for pair in zip(EMAIL_FLAGS, EMAIL_DATES) for x in pair]


def _analysis(spark: SparkSession, root: str, **kw) -> Analysis:
    return Analysis(Tables(spark, root), **kw)


# Population and its profiles ------------------------------------------------


def load_population(spark: SparkSession, root: str, campaigns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned, de-duplicated experiment population."""
    return _analysis(spark, root, campaigns=campaigns).population


def population_partition_years(spark: SparkSession, root: str, years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """Assignment history rows from load partitions of the chosen years."""
    return pop.scan_partition_years(Tables(spark, root)["tactic_history"], years)


def email_population(spark: SparkSession, root: str) -> DataFrame:
    """Population rows targeted by email."""
    return pop.filter_channel(_analysis(spark, root).population)


def distinct_tactics(spark: SparkSession, root: str) -> DataFrame:
    """Tactics per campaign, marking those with an email assignment."""
    return pop.distinct_tactics(_analysis(spark, root).population)


def population_profile(spark: SparkSession, root: str) -> DataFrame:
    """Population row counts by test group, report group, channel and email."""
    return pop.profile_population(_analysis(spark, root).population)


def pseudonymized_population(spark: SparkSession, root: str) -> DataFrame:
    """Population with MD5 client digests, for sharing."""
    return pop.pseudonymize_clients(_analysis(spark, root).population)


def label_test_control(spark: SparkSession, root: str) -> DataFrame:
    """Population with each assignment's arm (TEST or CONTROL)."""
    t = Tables(spark, root)
    return pop.label_test_control(Analysis(t).population, t["group_labels"])


def fulfillment_events(spark: SparkSession, root: str, campaigns: Sequence[str] | None = None) -> DataFrame:
    """Distinct fulfilment records of the chosen campaigns."""
    return pop.load_fulfillment(Tables(spark, root)["tactic_history"], campaigns)


def campaign_metric_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each population campaign with its catalog name and success metrics."""
    a = _analysis(spark, root)
    return resolve_campaign_metrics(a.population, a.catalog)


def cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Population rows and exact lower-median window per cell."""
    return exact_cell_totals(_analysis(spark, root).population)


def approx_median_window(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate median window per cell."""
    return approx_cell_windows(_analysis(spark, root).population)


def approx_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    """Row count and estimated distinct clients per cell."""
    return approx_unique_clients_op(_analysis(spark, root).population)


# Outcomes ---------------------------------------------------------------------


def outcome_card_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Card acquisition events: issued cards in active or approved status, dated by issue."""
    return card_acquisition().events(Tables(spark, root))


def outcome_card_activation(spark: SparkSession, root: str) -> DataFrame:
    """Card activation events: qualifying issued cards, dated by activation."""
    return card_activation().events(Tables(spark, root))


def outcome_card_usage(spark: SparkSession, root: str) -> DataFrame:
    """Card usage events: qualifying point-of-sale transactions, client taken from the card number."""
    return card_usage().events(Tables(spark, root))


def outcome_wallet_provisioning(spark: SparkSession, root: str) -> DataFrame:
    """Wallet provisioning events: zero-amount token checks on the debit card by a flagged wallet."""
    return wallet_provisioning().events(Tables(spark, root))


def population_outcome_scope(spark: SparkSession, root: str) -> DataFrame:
    """Card usage events of clients that hold an assignment."""
    t = Tables(spark, root)
    return scope_outcomes_to_population(card_usage().events(t), Analysis(t).population)


# Attribution and engagement ---------------------------------------------------


def outcomes_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Each measured assignment with every primary event inside its window."""
    a = _analysis(spark, root)
    primary = a.population_metrics.filter(F.col("metric_role") == "PRIMARY")
    pairs = join_outcomes_in_window(primary, a.events)
    return pairs.select(*POPULATION_COLUMNS, "success_date", "days_to_success")


def attributed_population(spark: SparkSession, root: str) -> DataFrame:
    """Per measured assignment: first primary success in window and hit count."""
    return _analysis(spark, root).attributed


def daily_first_success_counts(spark: SparkSession, root: str) -> DataFrame:
    """First primary successes per cell and day offset."""
    att = _analysis(spark, root).attributed
    return daily_event_counts(att, CELL, "days_to_first_success")


def feedback_with_clients(spark: SparkSession, root: str) -> DataFrame:
    """Email feedback events with client ids, for email tactics only."""
    return _analysis(spark, root).feedback


def email_engagement_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per client and tactic: sent, opened, clicked, unsubscribed flags and latest dates."""
    return _analysis(spark, root).engagement_pivot(STANDARD_CODES, "last")


def email_engagement_first_dates(spark: SparkSession, root: str) -> DataFrame:
    """As the engagement pivot, with the earliest date of each code."""
    return _analysis(spark, root).engagement_pivot(STANDARD_CODES, "first")


def assignment_engagement_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Attributed assignments with their own tactic's email engagement."""
    a = _analysis(spark, root)
    return a.enriched.select(*POPULATION_COLUMNS, *ATTRIBUTION_COLUMNS, *ENGAGEMENT_COLUMNS)


def enriched_client_only_parity(spark: SparkSession, root: str) -> DataFrame:
    """Legacy enrichment matching engagement on client alone (multiplies rows)."""
    a = _analysis(spark, root)
    eng = a.engagement_pivot(STANDARD_CODES).withColumn("pivot_tactic_id", F.col("tactic_id"))
    out = enrich_with_engagement(a.attributed, eng, on=("client_id",), keep=("pivot_tactic_id",))
    return out.select(*POPULATION_COLUMNS, *ATTRIBUTION_COLUMNS, "pivot_tactic_id", *ENGAGEMENT_COLUMNS)


def email_sent_targeted(spark: SparkSession, root: str) -> DataFrame:
    """Everyone targeted by email, with send flag, latest send date and days to send."""
    a = _analysis(spark, root)
    return join_sent_to_targeted(pop.filter_channel(a.population), a.engagement_pivot(STANDARD_CODES))


# Curves -----------------------------------------------------------------------


def _curves(spark: SparkSession, root: str, metrics: Sequence[str]) -> DataFrame:
    return _analysis(spark, root).curves(metrics).select(*CURVE_COLUMNS)


def primary_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative primary success curve of every cell of every measured campaign."""
    return _curves(spark, root, ["PRIMARY"])


def secondary_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative secondary success curve, where a campaign has a secondary metric."""
    return _curves(spark, root, ["SECONDARY"])


def email_sent_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of email-targeted assignments that were sent an email."""
    return _curves(spark, root, ["EMAIL_SENT"])


def email_open_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of sent assignments whose email was opened."""
    return _curves(spark, root, ["EMAIL_OPEN"])


def email_click_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of sent assignments whose email was clicked."""
    return _curves(spark, root, ["EMAIL_CLICK"])


def email_unsub_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of sent assignments that unsubscribed."""
    return _curves(spark, root, ["EMAIL_UNSUB"])


def email_bounce_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of sent assignments whose email bounced."""
    return _curves(spark, root, ["EMAIL_BOUNCE"])


def email_engagement_curves(spark: SparkSession, root: str) -> DataFrame:
    """The four email curves: sent, open, click and unsubscribe."""
    return _curves(spark, root, ["EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB"])


def channel_breakdown_all_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Clients, primary successes and rate per cell and channel, stored as a table by campaign."""
    path = new_run_dir(spark, "breakdown")
    write_partitioned(_analysis(spark, root).breakdown(), path, ("campaign",))
    return read_stored_breakdown(spark, path)


# Whole runs, stores and exports -----------------------------------------------


def curves_all_campaigns(spark: SparkSession, root: str, campaigns: Sequence[str] | None = None) -> DataFrame:
    """All curves of every measured campaign, stored by campaign and cohort, breakdown alongside."""
    out = new_run_dir(spark, "run")
    return run_all_campaigns(Tables(spark, root), campaigns, True, out_dir=out).curves


def campaign_curve_report(spark: SparkSession, root: str, campaign: str = "USE", include_engagement: bool = True) -> DataFrame:
    """One campaign end to end: its curves, with its channel breakdown stored alongside."""
    out = new_run_dir(spark, f"campaign-{campaign}")
    return run_campaign_analysis(Tables(spark, root), campaign, include_engagement, out_dir=out).curves


def results_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export curves and breakdown as headed CSV; returns the combined curves read back."""
    a = _analysis(spark, root).materialize()
    paths = write_results_csv(cut_lineage(a.curves()), a.breakdown(), new_run_dir(spark, "export"))
    return read_curves_csv(spark, paths["curves"])


def outcome_events_materialize(spark: SparkSession, root: str) -> DataFrame:
    """Curated table of every catalog metric's events, partitioned by metric."""
    a = _analysis(spark, root)
    path = new_run_dir(spark, "outcomes")
    materialize_outcome(a.events, path)
    return read_materialized_outcome(spark, path)


def results_partitioned_store(spark: SparkSession, root: str) -> DataFrame:
    """Curves stored by campaign and cohort with run date, engine version and parameters."""
    a = _analysis(spark, root)
    path = new_run_dir(spark, "store")
    params = {"campaigns": a.campaigns, "include_engagement": a.include_engagement, "metrics": a.metric_names}
    write_results_partitioned(a.curves(), path, __version__, params)
    # Declared types: folder names such as "012" are campaign codes, not numbers.
    return read_stored_curves(spark, path, StructType.fromDDL("run_date date, engine_version string, params string").fields)


# Other cell keys and horizons ---------------------------------------------------


def channel_curves(spark: SparkSession, root: str) -> DataFrame:
    """Primary curves by cohort and channel for treated arms only."""
    t = Tables(spark, root)
    att = Analysis(t, include_engagement=False).materialize().attributed
    controls = campaign_controls(att.select("campaign", "test_group").distinct(), t["group_labels"])
    treated = att.join(controls, "campaign", "inner").filter(F.col("test_group") != F.col("control"))
    cell = ("campaign", "cohort", "channel")
    rows = curve_input(
        treated.withColumn("channel", channel_label()), "PRIMARY", offset_when("success_flag", "first_success_date"), cell
    )
    return cumulative_curves(rows, cell)


def campaign_lift_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Primary lift of each treated channel against the campaign's whole holdout, day by day."""
    t = Tables(spark, root)
    att = Analysis(t, include_engagement=False).materialize().attributed.where("cohort IS NOT NULL AND test_group IS NOT NULL")
    controls = campaign_controls(att.select("campaign", "test_group").distinct(), t["group_labels"])
    return lift_by_channel(att, controls)


def segment_curves(spark: SparkSession, root: str) -> DataFrame:
    """Primary curves with each cell split by the client's region."""
    t = Tables(spark, root)
    att = Analysis(t).attributed
    profiles = t["client_profiles"].select(
        F.col("client_id").cast("string").alias("_p_client"), F.col("region").alias("_p_region")
    )
    joined = att.join(profiles, att["client_id"] == profiles["_p_client"], "left").withColumn(
        "region", F.coalesce(F.col("_p_region"), F.lit("UNKNOWN"))
    )
    cell = (*CELL, "region")
    rows = curve_input(joined, "PRIMARY", offset_when("success_flag", "first_success_date"), cell)
    return cumulative_curves(rows, cell).select(*CURVE_COLUMNS, "region")


def fixed_window_curves(spark: SparkSession, root: str, horizons: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Primary curves over fixed horizons from the treatment start instead of the window."""
    a = _analysis(spark, root)
    primary = a.population_metrics.filter(F.col("metric_role") == "PRIMARY")
    # The first success within the longest horizon tells whether it lies within the others too.
    longest = primary.withColumn("horizon_end", F.date_add("start_date", max(horizons)))
    att = detect_success(longest, a.events, end_col="horizon_end")
    cell = (*CELL, "horizon_days")
    per_horizon = att.withColumn("horizon_days", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    within = F.when(F.col("days_to_first_success") <= F.col("horizon_days"), F.col("days_to_first_success"))
    rows = curve_input(per_horizon, "PRIMARY", within, cell)
    return cumulative_curves(rows, cell, window_from="horizon_days").select(*CURVE_COLUMNS, "horizon_days")


# Labels, roll-ups and comparisons -------------------------------------------------


def _all_curves(spark: SparkSession, root: str) -> DataFrame:
    """All curves, checkpointed: the reports below read them several times."""
    return cut_lineage(_analysis(spark, root).curves())


def labeled_curves(spark: SparkSession, root: str) -> DataFrame:
    """Curves with campaign-specific group labels and treatment or control roles."""
    return label_groups(_all_curves(spark, root), Tables(spark, root)["group_labels"])


def rollup_curves(spark: SparkSession, root: str) -> DataFrame:
    """Curves rolled up to test groups and to report groups per day."""
    return rollup_op(_all_curves(spark, root))


def rollup_curves_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up in which ended cells keep their final counts."""
    return rollup_op(_all_curves(spark, root), carry_forward=True)


def final_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each rolled-up group's counts and rate on its last day."""
    return final_day_op(rollup_op(_all_curves(spark, root)))


def _lift(spark: SparkSession, root: str) -> DataFrame:
    # The roll-up feeds the control, arm and pooled branches of the lift.
    rolled = cut_lineage(rollup_op(_all_curves(spark, root), carry_forward=True))
    return lift_curves_op(rolled, Tables(spark, root)["group_labels"])


def lift_curves(spark: SparkSession, root: str) -> DataFrame:
    """Test minus control rate per arm and for pooled arms, per day."""
    return _lift(spark, root)


def lift_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Lift with 95% Wald interval and significance flag."""
    return lift_confidence_op(_lift(spark, root))


def lift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final-day lift and interval per campaign, cohort, metric and arm."""
    return lift_summary_op(lift_confidence_op(_lift(spark, root)))


def compare_report_groups(spark: SparkSession, root: str, a: str = "RG1", b: str = "RG2") -> DataFrame:
    """Report group a against report group b within each test arm, day by day."""
    return compare_groups(_all_curves(spark, root), "report_group", a, b)


def compare_test_arms(spark: SparkSession, root: str) -> DataFrame:
    """Which offer performs better: treatment arm against treatment arm within a report group, day by day."""
    curves = _all_curves(spark, root)
    labels = Tables(spark, root)["group_labels"]
    return compare_arms(curves, campaign_controls(curves.select("campaign", "test_group").distinct(), labels))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries that a run can't use, and the rule that each breaks."""
    return validate_catalog(Tables(spark, root)["campaign_catalog"], sorted(standard_metrics()))


def measurable_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns marked as measurable, by business line."""
    return measurable_campaigns_op(Tables(spark, root)["campaign_catalog"])


def curve_slice(
    spark: SparkSession,
    root: str,
    campaign: str = "USE",
    cohort: str = "2024-06",
    metric: str = "PRIMARY",
    test_groups: Sequence[str] | None = ("TG1", "TG4"),
    report_groups: Sequence[str] | None = None,
) -> DataFrame:
    """One campaign, cohort and metric with chosen test groups and all report groups."""
    curves = Analysis(Tables(spark, root), [campaign]).curves([metric])
    return slice_curves(curves, campaign, cohort, metric, test_groups, report_groups)


def curve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: its sorted cohorts, metrics, test groups and report groups."""
    return curve_dimensions_op(_all_curves(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: curve and breakdown row counts, metrics, groups and cohort count."""
    a = _analysis(spark, root).materialize()
    return run_summary_op(a.curves(), a.breakdown())


def latest_cohorts(spark: SparkSession, root: str, n: int | str = 3) -> DataFrame:
    """Curves of each campaign's newest cohorts."""
    return latest_cohorts_op(_all_curves(spark, root), n)


def top_values(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Most frequent values of key assignment columns."""
    cols = ("campaign", "channel", "test_group", "report_group", "treatment_code")
    return top_values_op(_analysis(spark, root).population, cols, k)


def _facts(a: Analysis) -> DataFrame:
    fulfil = pop.load_fulfillment(a.history).groupBy("client_id", "tactic_id").agg(
        F.sum("amount").alias("fulfillment_amount")
    )
    wide = join_population_facts(a.enriched, {"fulfillment": fulfil})
    return wide.select(
        *POPULATION_COLUMNS, "success_flag", "first_success_date", *EMAIL_FLAGS,
        F.col("has_fulfillment").cast("int").alias("fulfilled"),
        F.col("fulfillment_amount").cast("decimal(28,2)").alias("fulfillment_amount"),
    )


def population_facts_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per measured assignment: success, email engagement and fulfilment."""
    return _facts(_analysis(spark, root))


def engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: assignments, then sent, opened, clicked and fulfilled counts and rates."""
    return engagement_funnel_op(_facts(_analysis(spark, root)))


def campaign_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Final-day rate of every metric side by side per campaign, cohort and test group."""
    return campaign_scorecard_op(final_day_op(rollup_op(_all_curves(spark, root))))


# Catalog, quality and offers --------------------------------------------------------


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Catalog campaigns counted by business line, category and measurement category."""
    return catalog_summary_op(Tables(spark, root)["campaign_catalog"])


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns with data but no catalog entry, and catalog entries without data."""
    a = _analysis(spark, root)
    return catalog_coverage_op(a.population, a.catalog)


def contract_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the data rules at each boundary, one row per rule."""
    a = _analysis(spark, root)
    return contract_validation_op(a.population, a.catalog, a.tables["card_txns"], a.curves())


def offer_snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest daily snapshot of the offer store."""
    return scan_latest_snapshot(Tables(spark, root)["offer_snapshots"])


def offer_snapshot_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Offer keys shared by the two newest snapshots, and the store pattern they imply."""
    return snapshot_overlap(Tables(spark, root)["offer_snapshots"])


def experiment_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer row and experiment in its JSON detail, with five attributes."""
    return explode_experiment_tags(Tables(spark, root)["offer_snapshots"])


def offer_history_join(spark: SparkSession, root: str) -> DataFrame:
    """Population rows with channel and status of matching offers in the newest snapshot."""
    t = Tables(spark, root)
    return join_offer_history(Analysis(t).population, scan_latest_snapshot(t["offer_snapshots"]))


# History health ------------------------------------------------------------------


def cohort_maturity(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per campaign and cohort: how far its windows have run, and whether it is still open.

    ``as_of`` defaults to the newest load date in the history, so reruns on
    the same data give the same answer.
    """
    a = _analysis(spark, root)
    as_of = as_of or latest_load_date(a.history)
    return cohort_maturity_op(a.population, as_of)


def duplicate_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: rows, exact repeats and reloads of earlier assignments."""
    return duplicate_load_report_op(Tables(spark, root)["tactic_history"])

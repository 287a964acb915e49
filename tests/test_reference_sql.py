"""Every job whose result SQL can state is checked against its reference SQL.

Runs on the smallest scale and on the odd copy of the tables, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_views, scale_dir
from tidemark.operators import outcomes as o
from tidemark.operators import population as p
from tidemark.operators.catalog import CATALOG_SUMMARY_SQL
from tidemark.plans import jobs
from tidemark.plans import reference_sql as r

CASES = {
    "load_population": (jobs.load_population, p.LOAD_POPULATION_SQL),
    "population_partition_years": (jobs.population_partition_years, p.POPULATION_PARTITION_YEARS_SQL),
    "email_population": (jobs.email_population, p.EMAIL_POPULATION_SQL),
    "distinct_tactics": (jobs.distinct_tactics, p.DISTINCT_TACTICS_SQL),
    "population_profile": (jobs.population_profile, p.POPULATION_PROFILE_SQL),
    "pseudonymized_population": (jobs.pseudonymized_population, p.PSEUDONYMIZED_POPULATION_SQL),
    "label_test_control": (jobs.label_test_control, p.LABEL_TEST_CONTROL_SQL),
    "fulfillment_events": (jobs.fulfillment_events, p.FULFILLMENT_EVENTS_SQL),
    "outcome_card_acquisition": (jobs.outcome_card_acquisition, o.OUTCOME_CARD_ACQUISITION_SQL),
    "outcome_card_activation": (jobs.outcome_card_activation, o.OUTCOME_CARD_ACTIVATION_SQL),
    "outcome_card_usage": (jobs.outcome_card_usage, o.OUTCOME_CARD_USAGE_SQL),
    "outcome_wallet_provisioning": (jobs.outcome_wallet_provisioning, o.OUTCOME_WALLET_PROVISIONING_SQL),
    "population_outcome_scope": (jobs.population_outcome_scope, r.POPULATION_OUTCOME_SCOPE_SQL),
    "catalog_summary": (jobs.catalog_summary, CATALOG_SUMMARY_SQL),
    "catalog_coverage": (jobs.catalog_coverage, r.CATALOG_COVERAGE_SQL),
    "campaign_metric_resolution": (jobs.campaign_metric_resolution, r.CAMPAIGN_METRIC_RESOLUTION_SQL),
    "cell_totals": (jobs.cell_totals, r.CELL_TOTALS_SQL),
    "outcomes_in_window": (jobs.outcomes_in_window, r.OUTCOMES_IN_WINDOW_SQL),
    "attributed_population": (jobs.attributed_population, r.ATTRIBUTED_POPULATION_SQL),
    "daily_first_success_counts": (jobs.daily_first_success_counts, r.DAILY_FIRST_SUCCESS_COUNTS_SQL),
    "feedback_with_clients": (jobs.feedback_with_clients, r.FEEDBACK_WITH_CLIENTS_SQL),
    "email_engagement_pivot": (jobs.email_engagement_pivot, r.EMAIL_ENGAGEMENT_PIVOT_SQL),
    "email_engagement_first_dates": (jobs.email_engagement_first_dates, r.EMAIL_ENGAGEMENT_FIRST_DATES_SQL),
    "assignment_engagement_enriched": (jobs.assignment_engagement_enriched, r.ASSIGNMENT_ENGAGEMENT_ENRICHED_SQL),
    "enriched_client_only_parity": (jobs.enriched_client_only_parity, r.ENRICHED_CLIENT_ONLY_PARITY_SQL),
    "email_sent_targeted": (jobs.email_sent_targeted, r.EMAIL_SENT_TARGETED_SQL),
    "population_facts_wide": (jobs.population_facts_wide, r.POPULATION_FACTS_WIDE_SQL),
    "engagement_funnel": (jobs.engagement_funnel, r.ENGAGEMENT_FUNNEL_SQL),
    "primary_curves": (jobs.primary_curves, r.PRIMARY_CURVES_SQL),
    "secondary_curves": (jobs.secondary_curves, r.SECONDARY_CURVES_SQL),
    "email_sent_curve": (jobs.email_sent_curve, r.EMAIL_SENT_CURVE_SQL),
    "email_open_curve": (jobs.email_open_curve, r.EMAIL_OPEN_CURVE_SQL),
    "email_click_curve": (jobs.email_click_curve, r.EMAIL_CLICK_CURVE_SQL),
    "email_unsub_curve": (jobs.email_unsub_curve, r.EMAIL_UNSUB_CURVE_SQL),
    "email_bounce_curve": (jobs.email_bounce_curve, r.EMAIL_BOUNCE_CURVE_SQL),
    "email_engagement_curves": (jobs.email_engagement_curves, r.EMAIL_ENGAGEMENT_CURVES_SQL),
    "curves_all_campaigns": (jobs.curves_all_campaigns, r.CURVES_ALL_CAMPAIGNS_SQL),
    "campaign_curve_report": (jobs.campaign_curve_report, r.CAMPAIGN_CURVE_REPORT_SQL),
    "results_csv_export": (jobs.results_csv_export, r.CURVES_ALL_CAMPAIGNS_SQL),
    "channel_breakdown_all_campaigns": (jobs.channel_breakdown_all_campaigns, r.CHANNEL_BREAKDOWN_ALL_CAMPAIGNS_SQL),
    "channel_curves": (jobs.channel_curves, r.CHANNEL_CURVES_SQL),
    "segment_curves": (jobs.segment_curves, r.SEGMENT_CURVES_SQL),
    "fixed_window_curves": (jobs.fixed_window_curves, r.FIXED_WINDOW_CURVES_SQL),
    "labeled_curves": (jobs.labeled_curves, r.LABELED_CURVES_SQL),
    "rollup_curves": (jobs.rollup_curves, r.ROLLUP_CURVES_SQL),
    "rollup_curves_carry_forward": (jobs.rollup_curves_carry_forward, r.ROLLUP_CURVES_CARRY_FORWARD_SQL),
    "final_day_summary": (jobs.final_day_summary, r.FINAL_DAY_SUMMARY_SQL),
    "campaign_scorecard": (jobs.campaign_scorecard, r.CAMPAIGN_SCORECARD_SQL),
    "lift_curves": (jobs.lift_curves, r.LIFT_CURVES_SQL),
    "lift_confidence": (jobs.lift_confidence, r.LIFT_CONFIDENCE_SQL),
    "lift_summary": (jobs.lift_summary, r.LIFT_SUMMARY_SQL),
    "compare_report_groups": (jobs.compare_report_groups, r.COMPARE_REPORT_GROUPS_SQL),
    "curve_slice": (jobs.curve_slice, r.CURVE_SLICE_SQL),
    "curve_dimensions": (jobs.curve_dimensions, r.CURVE_DIMENSIONS_SQL),
    "run_summary": (jobs.run_summary, r.RUN_SUMMARY_SQL),
    "latest_cohorts": (jobs.latest_cohorts, r.LATEST_COHORTS_SQL),
    "top_values": (jobs.top_values, r.TOP_VALUES_SQL),
    "contract_validation_report": (jobs.contract_validation_report, r.CONTRACT_VALIDATION_REPORT_SQL),
    "outcome_events_materialize": (jobs.outcome_events_materialize, r.OUTCOME_EVENTS_MATERIALIZE_SQL),
    "offer_snapshot_latest": (jobs.offer_snapshot_latest, r.OFFER_SNAPSHOT_LATEST_SQL),
    "offer_snapshot_overlap": (jobs.offer_snapshot_overlap, r.OFFER_SNAPSHOT_OVERLAP_SQL),
    "experiment_tags": (jobs.experiment_tags, r.EXPERIMENT_TAGS_SQL),
    "offer_history_join": (jobs.offer_history_join, r.OFFER_HISTORY_JOIN_SQL),
    "cohort_maturity": (jobs.cohort_maturity, r.COHORT_MATURITY_SQL),
    "duplicate_load_report": (jobs.duplicate_load_report, r.DUPLICATE_LOAD_REPORT_SQL),
}

SCALES = [s for s in os.environ.get("TIDEMARK_TEST_SCALES", "sf0.001,odd").split(",") if s]
_CONNECTIONS: dict[str, object] = {}


def _con(scale: str):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck_views(scale_dir(scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), _con(scale), sql)

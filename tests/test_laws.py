"""Laws the jobs must keep, checked on the smallest tables: bounds of the
approximate answers, round trips through the sinks, invariants of curves and
roll-ups, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import re
import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.attribution import detect_success
from tidemark.operators.outcomes import card_usage, scope_outcomes_to_population
from tidemark.plans import jobs
from tidemark.plans.analysis import Analysis
from tidemark.plans.runs import read_stored_curves, store_curves
from tidemark.schemas import CELL
from tidemark.sources.tables import Tables


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _keyed(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_marked_part_equals_a_run_over_those_rows_and_reads_no_source_again(spark, sf0001):
    on_time = ~F.coalesce(F.col("event_date") > F.col("start_date"), F.lit(False))
    tables = Tables(spark, sf0001)
    part = Analysis(tables, mark=on_time).marked_part().curves()
    assert not re.search("card_txns|email_events|tactic_history", " ".join(part.inputFiles()))
    alone = Analysis(tables, history=tables["tactic_history"].where(on_time)).curves()
    _same(part, alone)
    assert not part.exceptAll(Analysis(tables).curves()).isEmpty()


def test_approx_median_rank_is_within_bound(spark, sf001):
    pop = jobs.load_population(spark, sf001)
    approx = _keyed(jobs.approx_median_window(spark, sf001), CELL)
    windows = pop.groupBy(*CELL).agg(
        F.sort_array(F.collect_list("window_days")).alias("w"), F.count(F.lit(1)).alias("rows")
    ).collect()
    for row in windows:
        key = tuple(row[k] for k in CELL)
        values = row.w
        assert approx[key].client_count == row.rows
        got = approx[key].window_days
        if not values:
            assert got is None
            continue
        n = len(values)
        target = math.ceil(n / 2)
        slack = max(1, n / 100)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, (key, got)
        assert min(abs(r - target) for r in ranks) <= slack, (key, got, values)


def test_approx_unique_clients_within_five_percent(spark, sf001):
    pop = jobs.load_population(spark, sf001)
    exact = _keyed(pop.groupBy(*CELL).agg(F.count_distinct("client_id").alias("n"), F.count(F.lit(1)).alias("rows")), CELL)
    for key, r in _keyed(jobs.approx_unique_clients(spark, sf001), CELL).items():
        assert r.client_count == exact[key].rows
        n = exact[key].n
        assert abs(r.unique_clients_estimate - n) <= 0.05 * max(n, 1) + 1e-9, (key, r.unique_clients_estimate, n)


def test_curve_laws(spark, sf001):
    curves = Analysis(Tables(spark, sf001)).curves()
    assert curves.filter("success_count > client_count OR rate < 0 OR rate > 100").count() == 0
    w = Window.partitionBy(*CELL, "metric").orderBy("day")
    falls = curves.withColumn("prev", F.lag("success_count").over(w)).filter("success_count < prev").count()
    assert falls == 0
    spans = curves.groupBy(*CELL, "metric").agg(
        F.min("day").alias("lo"), F.max("day").alias("hi"), F.count(F.lit(1)).alias("n"), F.max("window_days").alias("w")
    )
    assert spans.filter("lo <> 0 OR hi <> w OR n <> w + 1").count() == 0


def test_breakdown_clients_sum_to_the_population(spark, sf001):
    a = Analysis(Tables(spark, sf001))
    b = a.breakdown().groupBy(*CELL).agg(F.sum("client_count").alias("n"))
    p = a.attributed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"))
    _same(b, p)


def test_segment_curves_split_primary_clients(spark, sf001):
    """Region sub-cells add up to the cell, except sub-cells whose own median window is negative."""
    from tidemark.operators.curves import exact_cell_totals

    att = jobs.attributed_population(spark, sf001)
    profiles = Tables(spark, sf001)["client_profiles"].select(
        F.col("client_id").cast("string").alias("client_id"), F.col("region").alias("_r")
    )
    widened = att.join(profiles, "client_id", "left").withColumn("region", F.coalesce("_r", F.lit("UNKNOWN")))
    sub = exact_cell_totals(widened, (*CELL, "region"))
    kept = sub.filter(F.coalesce("window_days", F.lit(90)) >= 0).groupBy(*CELL).agg(F.sum("client_count").alias("n"))
    seg = jobs.segment_curves(spark, sf001).filter("day = 0").groupBy(*CELL).agg(F.sum("client_count").alias("n"))
    _same(seg, kept.filter(" AND ".join(f"{c} IS NOT NULL" for c in CELL)))
    prim = jobs.primary_curves(spark, sf001).filter("day = 0").select(*CELL, F.col("client_count").alias("n"))
    whole = sub.groupBy(*CELL).agg(F.sum("client_count").alias("n"))
    assert prim.join(whole, [*CELL, "n"], "left_anti").count() == 0


def test_carry_forward_keeps_denominators_whole(spark, sf001):
    rolled = jobs.rollup_curves_carry_forward(spark, sf001)
    keys = ["campaign", "cohort", "metric", "axis", "group_code"]
    assert rolled.groupBy(*keys).agg(F.count_distinct("client_count").alias("k")).filter("k > 1").count() == 0


def test_all_campaigns_equal_the_union_of_single_runs(spark, sf001):
    t = Tables(spark, sf001)
    full = Analysis(t).curves()
    codes = [r.campaign for r in full.select("campaign").distinct().collect()]
    singles = None
    for c in codes:
        one = Analysis(t, campaigns=[c]).curves()
        singles = one if singles is None else singles.unionByName(one)
    _same(full, singles)


def test_scoping_outcomes_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    a = Analysis(t)
    pm = a.population_metrics.filter(F.col("metric_name") == "card_usage")
    events = card_usage().events(t).withColumn("metric", F.lit("card_usage"))
    scoped = scope_outcomes_to_population(events, a.population)
    _same(detect_success(pm, events), detect_success(pm, scoped))


def test_store_rerun_replaces_its_partitions(spark, sf001):
    curves = jobs.primary_curves(spark, sf001)
    path = tempfile.mkdtemp(prefix="tidemark-store-") + "/curves"
    store_curves(curves, path)
    store_curves(curves, path)
    _same(read_stored_curves(spark, path), curves)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PLAN_JOBS = [
    "primary_curves", "email_engagement_curves", "channel_breakdown_all_campaigns", "outcomes_in_window",
    "rollup_curves_carry_forward", "lift_confidence", "segment_curves", "fixed_window_curves", "top_values",
    "experiment_tags", "offer_snapshot_overlap", "population_facts_wide",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_on_the_jvm_and_avoid_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["outcomes_in_window", "fixed_window_curves"])
def test_outcomes_are_read_once(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    scans = re.findall(r"^Location: .*card_txns\.parquet", plan, re.MULTILINE)
    assert len(scans) == 1


def test_a_whole_run_reads_the_history_once(spark, sf0001):
    plan = _plan(Analysis(Tables(spark, sf0001)).materialize().curves())
    assert "card_txns.parquet" not in plan and "tactic_history.parquet" not in plan


def test_a_campaigns_dates_limit_the_events_read(spark, sf0001):
    plan = _plan(Analysis(Tables(spark, sf0001), ["USE"]).attributed)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(txn_date,.*LessThanOrEqual\(txn_date,", plan)


def test_source_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.outcome_card_usage(spark, sf0001))
    assert "PushedFilters: [IsNotNull(service_code), IsNotNull(amount)" in plan or "EqualTo(service_code,36)" in plan
    assert "ReadSchema: struct<card_no:string,txn_date:date,service_code:int,txn_type:int,msg_type:string,amount:decimal(18,2)>" in plan

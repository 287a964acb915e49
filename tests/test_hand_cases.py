"""Hand-worked cases: small inputs whose curves were worked out by hand.

All ids, cards, hashes and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.attribution import enrich_with_engagement
from tidemark import __version__
from tidemark.operators.catalog import measurable_campaigns, validate_catalog
from tidemark.operators.curves import cumulative_curves, curve_input
from tidemark.operators.engagement import STANDARD_CODES, pivot_engagement
from tidemark.operators.lift import campaign_controls, compare_arms, lift_confidence, lift_curves
from tidemark.operators.offers import explode_experiment_tags
from tidemark.operators.outcomes import MetricDefinition
from tidemark.operators.reporting import rollup_curves
from tidemark.plans import jobs
from tidemark.plans.analysis import Analysis
from tidemark.plans.runs import read_stored_curves, refresh_active_cohorts, store_curves
from tidemark.schemas import CURVE_COLUMNS, CURVE_SCHEMA, INPUT_SCHEMAS
from tidemark.sources.tables import FrameSet, Tables

D = dt.date


def jan(day: int) -> dt.date:
    return D(2025, 1, day)


TACTIC = "2025001ACQ"
CATALOG = [("ACQ", "Acquisition test", "ACQUISITION", "card_usage", None, "Line", "Cat", "MEASURABLE")]


def _history_row(raw, tg, channel, start, end, tactic=TACTIC, rg="RG1"):
    return (raw, tactic, "T1", "S1", channel, tg, rg, start, end, None, None, None, None, None, None, None, D(2024, 12, 20))


CASE_A = [
    _history_row("000001 ", "TG4", "EM ", jan(1), jan(4)),
    _history_row("000001 ", "TG4", "EM ", jan(1), jan(4)),
    _history_row("000002", "TG4", "EM_IM", jan(1), jan(4)),
    _history_row("000003", "TG4", None, jan(1), jan(6)),
    _history_row("000000", "TG4", "IM", jan(1), jan(6)),
    _history_row("000005", "TG7", "XX", jan(1), jan(4)),
    _history_row("000006", None, "IM", jan(1), jan(4)),
    _history_row("000007", "TG1", "IM", jan(5), jan(3)),
]
# (client number, usage date)
CASE_A_USAGE = [(1, jan(1)), (1, jan(3)), (2, jan(4)), (3, jan(6)), (5, D(2024, 12, 31)), (5, jan(5)), (6, jan(2))]


def _card(client: int) -> str:
    return f"973210{client:09d}1"


def _tables(spark, history, usage, recipients=(), events=(), catalog=CATALOG, extra=None):
    txns = [(_card(c), d, 36, 10, "0210", decimal.Decimal("5.00"), d) for c, d in usage]
    frames = {
        "tactic_history": spark.createDataFrame(history, INPUT_SCHEMAS["tactic_history"]),
        "card_txns": spark.createDataFrame(txns, INPUT_SCHEMAS["card_txns"]),
        "campaign_catalog": spark.createDataFrame(catalog, INPUT_SCHEMAS["campaign_catalog"]),
        "email_recipients": spark.createDataFrame(list(recipients), INPUT_SCHEMAS["email_recipients"]),
        "email_events": spark.createDataFrame(list(events), INPUT_SCHEMAS["email_events"]),
        **(extra or {}),
    }
    return FrameSet(spark, frames)


def _curve(df, metric, test_group):
    rows = df.filter((F.col("metric") == metric) & (F.col("test_group") == test_group)).orderBy("day").collect()
    return rows


def test_case_a_attribution_and_curves(spark):
    a = Analysis(_tables(spark, CASE_A, CASE_A_USAGE))
    curves = a.curves(["PRIMARY"]).cache()
    assert curves.count() == 8
    tg4 = _curve(curves, "PRIMARY", "TG4")
    assert [r.client_count for r in tg4] == [4] * 4
    assert [r.window_days for r in tg4] == [3] * 4
    assert [r.success_count for r in tg4] == [1, 1, 1, 2]
    assert [r.rate for r in tg4] == [25.0, 25.0, 25.0, 50.0]
    tg7 = _curve(curves, "PRIMARY", "TG7")
    assert [(r.client_count, r.success_count) for r in tg7] == [(1, 0)] * 4
    breakdown = {(r.test_group, r.channel): (r.client_count, r.success_count) for r in a.breakdown().collect()}
    assert len(breakdown) == 7
    assert all(v[0] == 1 for v in breakdown.values())
    assert {k for k, v in breakdown.items() if v[1] == 1} == {
        ("TG4", "EM"), ("TG4", "EM_IM"), ("TG4", "UNKNOWN"), (None, "IM")
    }
    zero = a.population.filter(F.col("client_id") == "0").count()
    assert zero == 1


def _ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, 12, 0)


# Vendor feedback for case B: (client number, tactic, disposition, day).
CASE_B_FEEDBACK = [
    (1, TACTIC, 1, jan(1)), (1, TACTIC, 2, jan(2)), (1, TACTIC, 2, jan(3)), (1, TACTIC, 3, jan(3)),
    (2, TACTIC, 1, D(2024, 12, 31)), (2, TACTIC, 4, jan(2)),
]


def _feedback(rows):
    recipients = sorted({(f"h{c:04d}{t}", t, f"{c:012d}") for c, t, _, _ in rows})
    events = [(f"h{c:04d}{t}", t, code, _ts(d)) for c, t, code, d in rows]
    return recipients, events


def test_case_b_email_curves(spark):
    recipients, events = _feedback(CASE_B_FEEDBACK)
    a = Analysis(_tables(spark, CASE_A, CASE_A_USAGE, recipients, events))
    curves = a.curves(["EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB"]).cache()
    expected = {
        "EMAIL_SENT": [1, 1, 1, 1],
        "EMAIL_OPEN": [0, 0, 1, 1],
        "EMAIL_CLICK": [0, 0, 1, 1],
        "EMAIL_UNSUB": [0, 1, 1, 1],
    }
    for metric, successes in expected.items():
        rows = _curve(curves, metric, "TG4")
        assert [r.client_count for r in rows] == [2] * 4, metric
        assert [r.window_days for r in rows] == [3] * 4, metric
        assert [r.success_count for r in rows] == successes, metric


def test_case_c_join_fan_out(spark):
    history = CASE_A + [_history_row("000001", "TG4", "EM", jan(2), jan(5), tactic="2025002ACQ")]
    recipients, events = _feedback(CASE_B_FEEDBACK + [(1, "2025002ACQ", 1, jan(2))])
    a = Analysis(_tables(spark, history, CASE_A_USAGE, recipients, events))
    curves = a.curves(["PRIMARY", "EMAIL_SENT"])
    counts = {r.metric: r.client_count for r in curves.filter("test_group = 'TG4' AND day = 0").collect()}
    assert counts == {"PRIMARY": 5, "EMAIL_SENT": 3}
    eng = pivot_engagement(a.feedback, STANDARD_CODES)
    legacy = enrich_with_engagement(a.attributed, eng.withColumn("pivot_tactic_id", F.col("tactic_id")), on=("client_id",), keep=("pivot_tactic_id",))
    assert legacy.filter("test_group = 'TG4'").count() == 7
    assert a.enriched.filter("test_group = 'TG4'").count() == 5


LIFT_INPUT = [
    ("C", "2025-01", "PRIMARY", "test_group", "TG4", 90, 15_000, 900),
    ("C", "2025-01", "PRIMARY", "test_group", "TG1", 90, 15_000, 960),
    ("C", "2025-01", "PRIMARY", "test_group", "TG7", 90, 5_000, 175),
]


@pytest.mark.parametrize(
    "arm, lift, lower, upper, significant",
    [("TG4", 2.5, 1.8644, 3.1356, True), ("TG1", 2.9, 2.2574, 3.5426, True), ("POOLED", 2.7, 2.1221, 3.2779, True)],
)
def test_case_d_lift(spark, arm, lift, lower, upper, significant):
    rolled = spark.createDataFrame(
        LIFT_INPUT, "campaign string, cohort string, metric string, axis string, group_code string, day int, client_count bigint, success_count bigint"
    ).withColumn("rate", F.lit(0.0))
    labels = spark.createDataFrame([("C", "test_group", "TG7", "Holdout", "CONTROL")], INPUT_SCHEMAS["group_labels"])
    out = {r.arm: r for r in lift_confidence(lift_curves(rolled, labels)).collect()}
    r = out[arm]
    assert r.control == "TG7"
    assert round(r.lift, 4) == lift
    assert round(r.lower, 4) == lower and round(r.upper, 4) == upper
    assert r.significant is significant


def test_case_d_lift_between_arms(spark):
    rolled = spark.createDataFrame(
        LIFT_INPUT[:2], "campaign string, cohort string, metric string, axis string, group_code string, day int, client_count bigint, success_count bigint"
    ).withColumn("rate", F.lit(0.0))
    labels = spark.createDataFrame([("C", "test_group", "TG4", "Offer B", "CONTROL")], INPUT_SCHEMAS["group_labels"])
    r = [x for x in lift_confidence(lift_curves(rolled, labels)).collect() if x.arm == "TG1"][0]
    assert (round(r.lift, 4), round(r.lower, 4), round(r.upper, 4), r.significant) == (0.4, -0.1458, 0.9458, False)


def _kernel_rows(spark, rows):
    df = spark.createDataFrame(
        rows, "campaign string, cohort string, test_group string, report_group string, window_days int, offset int"
    )
    return curve_input(df, "PRIMARY", F.col("offset"))


def test_all_null_windows_give_ninety_one_days(spark):
    curves = cumulative_curves(_kernel_rows(spark, [("C", "2025-01", "TG1", "RG1", None, None)] * 3))
    rows = curves.orderBy("day").collect()
    assert len(rows) == 91 and rows[-1].day == 90 and {r.success_count for r in rows} == {0}


def test_rate_rounds_half_to_even_on_the_scaled_value(spark):
    rows = [("C", "2025-01", "TG1", "RG1", 0, 0)] + [("C", "2025-01", "TG1", "RG1", 0, None)] * 127
    r = cumulative_curves(_kernel_rows(spark, rows)).collect()[0]
    assert (r.client_count, r.success_count, r.rate) == (128, 1, 0.7812)


def test_lower_median_takes_the_smaller_middle_value(spark):
    rows = [("C", "2025-01", "TG1", "RG1", w, None) for w in (30, 30, 90, 90)]
    assert {r.window_days for r in cumulative_curves(_kernel_rows(spark, rows)).collect()} == {30}


def test_negative_offsets_stay_in_the_denominator_only(spark):
    rows = [("C", "2025-01", "TG1", "RG1", 2, -1), ("C", "2025-01", "TG1", "RG1", 2, 1)]
    got = [(r.day, r.client_count, r.success_count) for r in cumulative_curves(_kernel_rows(spark, rows)).orderBy("day").collect()]
    assert got == [(0, 2, 0), (1, 2, 1), (2, 2, 1)]


def test_timestamp_outcome_on_the_end_date_counts(spark):
    source = spark.createDataFrame([("1", dt.datetime(2025, 1, 4, 10, 0))], "client_id string, seen_at timestamp")
    metric = MetricDefinition(name="seen", source="seen_log", client_column="client_id", date_column="seen_at", rules={})
    history = [_history_row("000001", "TG4", "EM", jan(1), jan(4))]
    catalog = [("ACQ", "x", "y", "seen", None, None, None, None)]
    tables = _tables(spark, history, [], catalog=catalog, extra={"seen_log": source})
    a = Analysis(tables, metrics={"seen": metric})
    assert a.attributed.collect()[0].success_flag == 1


def test_rollup_denominator_drops_unless_carried_forward(spark):
    rows = [("C", "2025-01", "TG1", "RG1", 2, None), ("C", "2025-01", "TG1", "RG2", 4, 1)]
    curves = cumulative_curves(_kernel_rows(spark, rows)).select(*CURVE_COLUMNS)
    plain = {r.day: r.client_count for r in rollup_curves(curves).filter("axis = 'test_group'").collect()}
    carried = rollup_curves(curves, carry_forward=True).filter("axis = 'test_group'")
    assert plain == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1}
    assert {r.day: (r.client_count, r.success_count) for r in carried.collect()} == {
        0: (2, 0), 1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 1)
    }


def test_unknown_campaign_gives_empty_tables_with_full_schema(spark):
    a = Analysis(_tables(spark, CASE_A, CASE_A_USAGE), campaigns=["ZZZ"])
    curves, breakdown = a.curves(), a.breakdown()
    assert curves.count() == 0 and breakdown.count() == 0
    assert tuple(curves.columns) == CURVE_COLUMNS


def test_compare_runs_counts_rows_and_mismatches(spark):
    from tidemark.operators.quality import compare_runs

    cols = "campaign string, cohort string, test_group string, report_group string, metric string, day int, window_days int, client_count bigint, success_count bigint, rate double"
    expected = spark.createDataFrame(
        [("A", "2025-01", "TG1", None, "PRIMARY", 0, 3, 10, 1, 10.0),
         ("A", "2025-01", "TG1", None, "PRIMARY", 1, 3, 10, 2, 20.0),
         ("B", "2025-01", "TG1", "RG1", "PRIMARY", 0, 3, 5, 1, 20.0)], cols)
    actual = spark.createDataFrame(
        [("A", "2025-01", "TG1", None, "PRIMARY", 0, 3, 10, 1, 10.0),
         ("A", "2025-01", "TG1", None, "PRIMARY", 1, 3, 10, 3, 30.0),
         ("C", "2025-02", "TG4", "RG2", "PRIMARY", 0, 3, 4, 0, 0.0)], cols)
    got = {r.campaign: tuple(r)[1:] for r in compare_runs(expected, actual).collect()}
    assert got == {"A": (2, 2, 0, 0, 1), "B": (1, 0, 1, 0, 0), "C": (0, 1, 0, 1, 0)}


def test_lift_with_an_explicit_control_and_level(spark):
    rolled = spark.createDataFrame(
        LIFT_INPUT, "campaign string, cohort string, metric string, axis string, group_code string, day int, client_count bigint, success_count bigint"
    ).withColumn("rate", F.lit(0.0))
    labels = spark.createDataFrame([], INPUT_SCHEMAS["group_labels"])
    out = {r.arm: r for r in lift_confidence(lift_curves(rolled, labels, control_code="TG7"), level=0.95).collect()}
    assert round(out["TG4"].lift, 4) == 2.5 and round(out["TG4"].lower, 4) == 1.8644


def test_repeated_events_expand_back_into_rows_in_chunks(spark):
    from tidemark.operators.attribution import REPEAT_CHUNK, join_outcomes_in_window

    pop = spark.createDataFrame(
        [("C", "1", jan(1), jan(4), "m")], "campaign string, client_id string, start_date date, end_date date, metric_name string"
    )
    many = REPEAT_CHUNK * 2 + 5
    events = spark.createDataFrame([("m", "1", jan(2))] * many + [("m", "1", jan(3))], "metric string, client_id string, success_date date")
    pairs = join_outcomes_in_window(pop, events)
    counts = {r.success_date: r["count"] for r in pairs.groupBy("success_date").count().collect()}
    assert counts == {jan(2): many, jan(3): 1}


def test_experiment_tags_need_valid_json(spark):
    good = '{"Experiments": ["a"], "a": {"type": "x"}}'
    docs = [good, good.replace('"', "'"), '{"Experiments": "[\\"a\\"]", "a": {"type": "x"}}', good[:-3], None]
    docs += [good + " x", good + "}", good + "]", good + good, f"{good}, {good}", f"[{good}]", f" {good} "]
    offers = spark.createDataFrame([(str(i), i, None, doc) for i, doc in enumerate(docs)], "offer_id string, client_id long, snapshot_date date, detail_json string")
    assert [(r.offer_id, r.experiment, r.type) for r in explode_experiment_tags(offers).collect()] == [("0", "a", "x"), (str(len(docs) - 1), "a", "x")]


def test_stored_campaign_codes_stay_text(spark, tmp_path):
    row = ("012", "2024-06", "TG1", "RG1", "PRIMARY", 0, 30, 2, 1, 50.0)
    store_curves(spark.createDataFrame([row], CURVE_SCHEMA), str(tmp_path / "store"))
    assert [r.campaign for r in read_stored_curves(spark, str(tmp_path / "store")).collect()] == ["012"]


def test_whole_runs_leave_out_campaigns_with_only_a_secondary_metric(spark):
    catalog = [("ACQ", "Acquisition test", "ACQUISITION", None, "card_usage", "Line", "Cat", "MEASURABLE")]
    analysis = Analysis(_tables(spark, CASE_A, CASE_A_USAGE, catalog=catalog), include_engagement=False)
    assert analysis.curves().isEmpty()
    assert not analysis.curves(["SECONDARY"]).isEmpty()


def test_refresh_removes_curves_of_an_emptied_cohort(spark, tmp_path):
    path = str(tmp_path / "store")
    stored = [("ACQ", cohort, "TG1", "RG1", "PRIMARY", 0, 3, 1, 0, 0.0) for cohort in ("2024-06", "2025-01")]
    store_curves(spark.createDataFrame(stored, CURVE_SCHEMA), path, {"run_date": F.lit(jan(1))})
    # Its only window ends before it starts, so the cohort has no curve any more.
    tables = _tables(spark, [_history_row("000007", "TG1", "IM", jan(5), jan(3))], CASE_A_USAGE)
    left = refresh_active_cohorts(Analysis(tables, include_engagement=False), path, jan(2)).collect()
    assert [(r.cohort, r.cohort_status) for r in left] == [("2024-06", "CLOSED")]


def test_channels_are_compared_with_the_whole_holdout(spark):
    from tidemark.operators.lift import lift_by_channel

    rows = [
        ("A", "2025-01", "TG1", " IM ", jan(1), 3, 1, jan(2)),
        ("A", "2025-01", "TG1", "IM", jan(1), 3, 0, None),
        ("A", "2025-01", "TG2", None, jan(1), 1, 0, None),
        ("A", "2025-01", "TG7", "XX", jan(1), 9, 1, jan(1)),
        ("A", "2025-01", "TG7", None, jan(1), 9, 1, jan(3)),
        ("A", "2025-02", "TG1", "IM", jan(1), 3, 1, jan(1)),  # no holdout in this cohort
    ]
    columns = "campaign string, cohort string, test_group string, channel string, start_date date, window_days int, success_flag int, first_success_date date"
    controls = spark.createDataFrame([("A", "TG7")], "campaign string, control string")
    out = lift_by_channel(spark.createDataFrame(rows, columns), controls).collect()
    got = {(r.cohort, r.channel, r.day): (r.test_clients, r.test_successes, r.control_clients, r.control_successes, r.lift) for r in out}
    assert got == {
        ("2025-01", "IM", 0): (2, 0, 2, 1, -50.0), ("2025-01", "IM", 1): (2, 1, 2, 1, 0.0),
        ("2025-01", "IM", 2): (2, 1, 2, 2, -50.0), ("2025-01", "IM", 3): (2, 1, 2, 2, -50.0),
        ("2025-01", "UNKNOWN", 0): (1, 0, 2, 1, -50.0), ("2025-01", "UNKNOWN", 1): (1, 0, 2, 1, -50.0),
    }


def test_test_arms_are_compared_within_a_report_group(spark):
    """50 of 100 in TG1 against 30 of 100 in TG4; the holdout TG7 and the other report group stay out."""
    def row(arm, rg, clients, successes, day=3):
        return ("ACQ", "2025-01", arm, rg, "PRIMARY", day, 30, clients, successes, 100.0 * successes / clients)

    curves = spark.createDataFrame(
        [row("TG1", "RG1", 100, 50), row("TG4", "RG1", 100, 30), row("TG7", "RG1", 100, 10), row("TG4", "RG2", 50, 5), row("TG4", "RG1", 100, 31, 4)], CURVE_SCHEMA
    )
    (r,) = compare_arms(curves, spark.createDataFrame([("ACQ", "TG7")], "campaign string, control string")).collect()
    assert (r.report_group, r.arm_a, r.arm_b, r.day, r.clients_a, r.successes_b, r.difference) == ("RG1", "TG1", "TG4", 3, 100, 30, 20.0)
    # 1.959964 * 100 * sqrt(0.5 * 0.5 / 100 + 0.3 * 0.7 / 100) = 13.2931
    assert (round(r.lower, 3), round(r.upper, 3), r.significant) == (6.707, 33.293, True)


def test_catalog_entries_that_a_run_cannot_use(spark):
    rows = [
        ("AAA", "Fine ", "USAGE", "card_usage", None, "L2", "C", " measurable "), ("BBB", " ", "USAGE", "card_usage", "unheard_of", "L1", "C", "MEASURABLE"),
        ("CCC", None, "WISHES", None, None, "L1", "C", "PENDING"), ("DDD", "Named", None, "Card_Usage", None, None, "C", None),
    ]
    catalog = spark.createDataFrame(rows, INPUT_SCHEMAS["campaign_catalog"])
    assert {tuple(r) for r in validate_catalog(catalog, ["card_usage"]).collect()} == {
        ("BBB", "campaign_name", " "), ("BBB", "secondary_metric", "unheard_of"), ("CCC", "campaign_name", None), ("CCC", "success_type", "WISHES"),
        ("CCC", "primary_metric", None), ("DDD", "success_type", None), ("DDD", "primary_metric", "Card_Usage"),
    }
    assert [(r.business_line, r.campaign, r.campaign_name) for r in measurable_campaigns(catalog).collect()] == [("L1", "BBB", ""), ("L2", "AAA", "Fine")]


def test_stored_results_carry_their_run(spark, sf0001):
    stored, curves = jobs.results_partitioned_store(spark, sf0001), Analysis(Tables(spark, sf0001)).curves()
    runs = stored.select("run_date", "engine_version", "params").distinct().collect()
    assert len(runs) == 1 and runs[0].engine_version == __version__
    assert json.loads(runs[0].params)["metrics"] == ["card_acquisition", "card_activation", "card_usage", "wallet_provisioning"]
    assert Counter(map(tuple, stored.select(*CURVE_COLUMNS).collect())) == Counter(map(tuple, curves.select(*CURVE_COLUMNS).collect()))


def test_channels_leave_out_the_holdout_and_rows_without_a_test_group(spark):
    """Case A has three treated rows by email or without a channel, one by IM; its row without a test group is in no channel."""
    labels = spark.createDataFrame([("ACQ", "test_group", "TG7", "Holdout", "CONTROL")], INPUT_SCHEMAS["group_labels"])
    tables = _tables(spark, CASE_A, CASE_A_USAGE, extra={"group_labels": labels})
    att = Analysis(tables).attributed
    treated = att.join(campaign_controls(att.select("campaign", "test_group"), labels), "campaign").where("test_group != control")
    counts = {r.channel: r["count"] for r in treated.groupBy(F.trim("channel").alias("channel")).count().collect()}
    assert counts == {"EM": 1, "EM_IM": 1, None: 1, "IM": 2}

"""Reference SQL (DuckDB) of the jobs in ``jobs``, used by the tests as an oracle.

Each statement runs over views named like the input tables. They restate
the rules as plainly as SQL allows (range joins and brute-force counts in
place of the jobs' compaction and running sums) so that they check the Spark
plans rather than repeat them.
"""

from __future__ import annotations

from tidemark.operators.attribution import ATTRIBUTED_ALL_SQL, ATTRIBUTED_SQL, POPULATION_METRICS_SQL
from tidemark.operators.catalog import CATALOG_METRICS_SQL
from tidemark.operators.curves import curve_sql
from tidemark.operators.outcomes import OUTCOME_CARD_USAGE_SQL, OUTCOMES_SQL
from tidemark.operators.population import POPULATION_SQL

_EMAIL = "coalesce(contains(trim(channel), 'EM'), false)"

BASE = f"{POPULATION_SQL}, {CATALOG_METRICS_SQL}, {OUTCOMES_SQL}, {POPULATION_METRICS_SQL}, {ATTRIBUTED_ALL_SQL}, {ATTRIBUTED_SQL}"

FEEDBACK_SQL = f"""
feedback AS (
  SELECT regexp_replace(trim(r.raw_client_id), '^0+(.)', '\\1') AS client_id, e.tactic_id, e.disposition,
         CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM email_events e
  JOIN email_recipients r ON e.recipient_hash = r.recipient_hash AND e.tactic_id = r.tactic_id
  WHERE r.raw_client_id IS NOT NULL
    AND e.tactic_id IN (SELECT tactic_id FROM population WHERE {_EMAIL})
)"""


def _pivot(name: str, pick: str) -> str:
    parts = []
    for code, label in ((1, "sent"), (2, "opened"), (3, "clicked"), (4, "unsubscribed")):
        parts.append(f"CAST(max(CASE WHEN disposition = {code} THEN 1 ELSE 0 END) AS INTEGER) AS email_{label}")
        parts.append(f"{pick}(CASE WHEN disposition = {code} THEN event_date END) AS {label}_date")
    return f"""
{name} AS (
  SELECT client_id, tactic_id, {", ".join(parts)}
  FROM feedback GROUP BY client_id, tactic_id
)"""


PIVOT_SQL = _pivot("engagement", "max")
ENGAGE = f"{BASE}, {FEEDBACK_SQL}, {PIVOT_SQL}"

_FLAGS = """coalesce(g.email_sent, 0) AS email_sent, g.sent_date, coalesce(g.email_opened, 0) AS email_opened, g.opened_date,
         coalesce(g.email_clicked, 0) AS email_clicked, g.clicked_date,
         coalesce(g.email_unsubscribed, 0) AS email_unsubscribed, g.unsubscribed_date"""

ENRICHED_SQL = f"""
enriched AS (
  SELECT a.*, {_FLAGS}
  FROM attributed a LEFT JOIN engagement g ON a.client_id = g.client_id AND a.tactic_id = g.tactic_id
)"""

SENT_TARGETED_SQL = f"""
sent_targeted AS (
  SELECT p.*, coalesce(g.email_sent, 0) AS sent_flag, g.sent_date,
         CAST(date_diff('day', p.start_date, g.sent_date) AS INTEGER) AS days_to_send
  FROM population p LEFT JOIN engagement g ON p.client_id = g.client_id AND p.tactic_id = g.tactic_id
  WHERE {_EMAIL.replace('channel', 'p.channel')}
)"""

BOUNCES_SQL = """
bounces AS (
  SELECT client_id, tactic_id, max(event_date) AS bounced_date FROM feedback WHERE disposition = 5 GROUP BY ALL
)"""

_MEASURED = "trim(campaign) IN (SELECT campaign FROM catalog_metrics WHERE metric_role = 'PRIMARY')"
_CELL_COLS = "campaign, cohort, test_group, report_group"


def _offset(flag: str, date: str) -> str:
    return f"CASE WHEN {flag} = 1 THEN CAST(date_diff('day', start_date, {date}) AS INTEGER) END"


CURVE_ROWS = {
    "PRIMARY": f"SELECT {_CELL_COLS}, 'PRIMARY' AS metric, window_days, {_offset('success_flag', 'first_success_date')} AS offset_days FROM attributed_all WHERE metric_role = 'PRIMARY'",
    "SECONDARY": f"SELECT {_CELL_COLS}, 'SECONDARY' AS metric, window_days, {_offset('success_flag', 'first_success_date')} AS offset_days FROM attributed_all WHERE metric_role = 'SECONDARY'",
    "EMAIL_SENT": f"SELECT {_CELL_COLS}, 'EMAIL_SENT' AS metric, window_days, CASE WHEN sent_flag = 1 THEN days_to_send END AS offset_days FROM sent_targeted WHERE {_MEASURED}",
    "EMAIL_OPEN": f"SELECT {_CELL_COLS}, 'EMAIL_OPEN' AS metric, window_days, {_offset('email_opened', 'opened_date')} AS offset_days FROM enriched WHERE email_sent = 1",
    "EMAIL_CLICK": f"SELECT {_CELL_COLS}, 'EMAIL_CLICK' AS metric, window_days, {_offset('email_clicked', 'clicked_date')} AS offset_days FROM enriched WHERE email_sent = 1",
    "EMAIL_UNSUB": f"SELECT {_CELL_COLS}, 'EMAIL_UNSUB' AS metric, window_days, {_offset('email_unsubscribed', 'unsubscribed_date')} AS offset_days FROM enriched WHERE email_sent = 1",
    "EMAIL_BOUNCE": f"""SELECT e.campaign, e.cohort, e.test_group, e.report_group, 'EMAIL_BOUNCE' AS metric, e.window_days,
        CAST(date_diff('day', e.start_date, b.bounced_date) AS INTEGER) AS offset_days
        FROM enriched e LEFT JOIN bounces b ON e.client_id = b.client_id AND e.tactic_id = b.tactic_id
        WHERE e.email_sent = 1""",
}

ALL_METRICS = ("PRIMARY", "SECONDARY", "EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB")
EMAIL_METRICS = ("EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB")
CURVE_COLUMNS_SQL = "campaign, cohort, test_group, report_group, metric, day, window_days, client_count, success_count, rate"


def curves_ctes(metrics=ALL_METRICS) -> str:
    """CTEs ending in ``curves`` for the given metrics."""
    rows = " UNION ALL ".join(CURVE_ROWS[m] for m in metrics)
    return f"""{ENGAGE}, {ENRICHED_SQL}, {SENT_TARGETED_SQL}, {BOUNCES_SQL},
kernel_rows AS ({rows}),
{curve_sql('kernel_rows')},
curves AS (SELECT {CURVE_COLUMNS_SQL} FROM curve_out)"""


def _curves_statement(metrics) -> str:
    return f"WITH {curves_ctes(metrics)} SELECT * FROM curves"


CURVES = curves_ctes()

PRIMARY_CURVES_SQL = _curves_statement(("PRIMARY",))
SECONDARY_CURVES_SQL = _curves_statement(("SECONDARY",))
EMAIL_SENT_CURVE_SQL = _curves_statement(("EMAIL_SENT",))
EMAIL_OPEN_CURVE_SQL = _curves_statement(("EMAIL_OPEN",))
EMAIL_CLICK_CURVE_SQL = _curves_statement(("EMAIL_CLICK",))
EMAIL_UNSUB_CURVE_SQL = _curves_statement(("EMAIL_UNSUB",))
EMAIL_BOUNCE_CURVE_SQL = _curves_statement(("EMAIL_BOUNCE",))
EMAIL_ENGAGEMENT_CURVES_SQL = _curves_statement(EMAIL_METRICS)
CURVES_ALL_CAMPAIGNS_SQL = _curves_statement(ALL_METRICS)
CAMPAIGN_CURVE_REPORT_SQL = f"WITH {CURVES} SELECT * FROM curves WHERE campaign = 'USE'"

ATTRIBUTION_OUTPUT = "* EXCLUDE (metric_role, metric_name)"

OUTCOMES_IN_WINDOW_SQL = f"""WITH {BASE}
SELECT p.* EXCLUDE (metric_role, metric_name), o.success_date,
       CAST(date_diff('day', p.start_date, o.success_date) AS INTEGER) AS days_to_success
FROM population_metrics p
LEFT JOIN outcomes o ON o.metric = p.metric_name AND o.client_id = p.client_id
 AND o.success_date >= p.start_date AND o.success_date <= p.end_date
WHERE p.metric_role = 'PRIMARY'"""

ATTRIBUTED_POPULATION_SQL = f"WITH {BASE} SELECT * FROM attributed"

DAILY_FIRST_SUCCESS_COUNTS_SQL = f"""WITH {BASE}
SELECT {_CELL_COLS}, days_to_first_success AS day, count(*) AS first_successes
FROM attributed WHERE success_flag = 1 GROUP BY ALL"""

CELL_TOTALS_SQL = f"""WITH {POPULATION_SQL}
SELECT {_CELL_COLS}, count(*) AS client_count, CAST(quantile_disc(window_days, 0.5) AS INTEGER) AS window_days
FROM population GROUP BY ALL"""

CAMPAIGN_METRIC_RESOLUTION_SQL = f"""WITH {POPULATION_SQL}, {CATALOG_METRICS_SQL},
counts AS (SELECT trim(campaign) AS campaign, count(*) AS population_rows FROM population GROUP BY 1)
SELECT c.campaign, m.campaign_name, m.success_type, m.metric_role, m.metric_name, c.population_rows
FROM counts c JOIN catalog_metrics m ON c.campaign = m.campaign"""

CATALOG_COVERAGE_SQL = f"""WITH {POPULATION_SQL},
counts AS (SELECT trim(campaign) AS campaign, count(*) AS population_rows FROM population GROUP BY 1),
cat AS (SELECT DISTINCT trim(campaign) AS campaign FROM campaign_catalog)
SELECT campaign, 'DATA_ONLY' AS side, population_rows FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.campaign = c.campaign)
UNION ALL
SELECT campaign, 'CATALOG_ONLY', CAST(0 AS BIGINT) FROM cat k
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.campaign = k.campaign)"""

POPULATION_OUTCOME_SCOPE_SQL = f"""WITH {POPULATION_SQL}
SELECT * FROM ({OUTCOME_CARD_USAGE_SQL})
WHERE client_id IN (SELECT client_id FROM population WHERE client_id IS NOT NULL)"""

OUTCOME_EVENTS_MATERIALIZE_SQL = f"""WITH {CATALOG_METRICS_SQL}, {OUTCOMES_SQL}
SELECT metric, client_id, success_date FROM outcomes
WHERE metric IN (SELECT metric_name FROM catalog_metrics)"""

FEEDBACK_WITH_CLIENTS_SQL = f"WITH {POPULATION_SQL}, {FEEDBACK_SQL} SELECT * FROM feedback"
EMAIL_ENGAGEMENT_PIVOT_SQL = f"WITH {POPULATION_SQL}, {FEEDBACK_SQL}, {PIVOT_SQL} SELECT * FROM engagement"
STREAMING_ENGAGEMENT_FLAGS_SQL = EMAIL_ENGAGEMENT_PIVOT_SQL
EMAIL_ENGAGEMENT_FIRST_DATES_SQL = (
    f"WITH {POPULATION_SQL}, {FEEDBACK_SQL}, {_pivot('pivot_first', 'min')} SELECT * FROM pivot_first"
)
ASSIGNMENT_ENGAGEMENT_ENRICHED_SQL = f"WITH {ENGAGE}, {ENRICHED_SQL} SELECT * FROM enriched"
EMAIL_SENT_TARGETED_SQL = f"WITH {ENGAGE}, {SENT_TARGETED_SQL} SELECT * FROM sent_targeted"

ENRICHED_CLIENT_ONLY_PARITY_SQL = f"""WITH {ENGAGE}
SELECT a.*, g.tactic_id AS pivot_tactic_id, {_FLAGS}
FROM attributed a LEFT JOIN engagement g ON a.client_id = g.client_id"""

FACTS_SQL = f"""
fulfil AS (
  SELECT client_id, tactic_id, sum(amount) AS fulfillment_amount FROM (
    SELECT DISTINCT regexp_replace(trim(raw_client_id), '^0+(.)', '\\1') AS client_id, tactic_id,
           extra_date AS fulfillment_date, amount
    FROM tactic_history WHERE extra_date IS NOT NULL AND raw_client_id IS NOT NULL
  ) GROUP BY ALL
),
facts AS (
  SELECT e.* EXCLUDE (days_to_first_success, success_hits, sent_date, opened_date, clicked_date, unsubscribed_date),
         CASE WHEN f.client_id IS NULL THEN 0 ELSE 1 END AS fulfilled,
         CAST(f.fulfillment_amount AS DECIMAL(28, 2)) AS fulfillment_amount
  FROM enriched e LEFT JOIN fulfil f ON e.client_id = f.client_id AND e.tactic_id = f.tactic_id
)"""

POPULATION_FACTS_WIDE_SQL = f"WITH {ENGAGE}, {ENRICHED_SQL}, {FACTS_SQL} SELECT * FROM facts"


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE round_even({num} / {den} * 100, 2) END"


ENGAGEMENT_FUNNEL_SQL = f"""WITH {ENGAGE}, {ENRICHED_SQL}, {FACTS_SQL},
f AS (SELECT campaign, count(*) AS total, sum(email_sent) AS sent, sum(email_opened) AS opened,
             sum(email_clicked) AS clicked, sum(fulfilled) AS fulfilled FROM facts GROUP BY campaign)
SELECT campaign, total, CAST(sent AS BIGINT) AS sent, CAST(opened AS BIGINT) AS opened,
       CAST(clicked AS BIGINT) AS clicked, CAST(fulfilled AS BIGINT) AS fulfilled,
       {_pct('sent', 'total')} AS sent_rate, {_pct('opened', 'sent')} AS open_rate,
       {_pct('clicked', 'sent')} AS click_rate, {_pct('fulfilled', 'total')} AS fulfilled_rate
FROM f"""

CHANNEL_BREAKDOWN_ALL_CAMPAIGNS_SQL = f"""WITH {BASE}
SELECT {_CELL_COLS}, coalesce(trim(channel), 'UNKNOWN') AS channel, count(*) AS client_count,
       CAST(sum(success_flag) AS BIGINT) AS success_count,
       round_even(sum(success_flag) / count(*) * 100, 2) AS rate
FROM attributed GROUP BY ALL"""

CONTROLS_SQL = """
controls AS (
  SELECT d.campaign, coalesce(l.code, d.fallback) AS control
  FROM (SELECT campaign, max(test_group) AS fallback FROM attributed WHERE test_group IS NOT NULL GROUP BY 1) d
  LEFT JOIN (SELECT campaign, min(code) AS code FROM group_labels
             WHERE axis = 'test_group' AND role = 'CONTROL' GROUP BY 1) l ON d.campaign = l.campaign
)"""

CHANNEL_CURVES_SQL = f"""WITH {BASE}, {CONTROLS_SQL},
channel_rows AS (
  SELECT a.campaign, a.cohort, coalesce(trim(a.channel), 'UNKNOWN') AS channel, 'PRIMARY' AS metric, a.window_days,
         CASE WHEN a.success_flag = 1 THEN a.days_to_first_success END AS offset_days
  FROM attributed a JOIN controls c ON a.campaign = c.campaign WHERE a.test_group <> c.control
),
{curve_sql('channel_rows', ('campaign', 'cohort', 'channel'))}
SELECT * FROM curve_out"""

SEGMENT_CURVES_SQL = f"""WITH {BASE},
segment_rows AS (
  SELECT a.campaign, a.cohort, a.test_group, a.report_group, coalesce(cp.region, 'UNKNOWN') AS region,
         'PRIMARY' AS metric, a.window_days,
         CASE WHEN a.success_flag = 1 THEN a.days_to_first_success END AS offset_days
  FROM attributed a LEFT JOIN client_profiles cp ON CAST(cp.client_id AS VARCHAR) = a.client_id
),
{curve_sql('segment_rows', ('campaign', 'cohort', 'test_group', 'report_group', 'region'))}
SELECT {CURVE_COLUMNS_SQL}, region FROM curve_out"""

FIXED_WINDOW_CURVES_SQL = f"""WITH {BASE},
horizon_hits AS (
  SELECT p.*, h.horizon_days, min(o.success_date) AS first_date
  FROM population_metrics p CROSS JOIN (VALUES (30), (60), (90)) h(horizon_days)
  LEFT JOIN outcomes o ON o.metric = p.metric_name AND o.client_id = p.client_id
   AND o.success_date >= p.start_date AND o.success_date <= p.start_date + h.horizon_days
  WHERE p.metric_role = 'PRIMARY'
  GROUP BY ALL
),
horizon_rows AS (
  SELECT {_CELL_COLS}, horizon_days, 'PRIMARY' AS metric, window_days,
         CAST(date_diff('day', start_date, first_date) AS INTEGER) AS offset_days
  FROM horizon_hits
),
{curve_sql('horizon_rows', ('campaign', 'cohort', 'test_group', 'report_group', 'horizon_days'), 'max(horizon_days)')}
SELECT {CURVE_COLUMNS_SQL}, horizon_days FROM curve_out"""

LABELED_CURVES_SQL = f"""WITH {CURVES},
lab AS (SELECT DISTINCT campaign, axis, code, label, role FROM group_labels)
SELECT c.*, t.label AS test_group_label, t.role AS test_group_role, r.label AS report_group_label
FROM curves c
LEFT JOIN lab t ON t.axis = 'test_group' AND t.campaign = c.campaign AND t.code = c.test_group
LEFT JOIN lab r ON r.axis = 'report_group' AND r.campaign = c.campaign AND r.code = c.report_group"""

STACKED_SQL = """
stacked AS (
  SELECT campaign, cohort, metric, 'test_group' AS axis, test_group AS group_code, test_group, report_group,
         day, window_days, client_count, success_count FROM curves
  UNION ALL
  SELECT campaign, cohort, metric, 'report_group', report_group, test_group, report_group,
         day, window_days, client_count, success_count FROM curves
)"""

_ROLLUP_RATE = "CASE WHEN client_count = 0 THEN 0.0 ELSE round_even(success_count / client_count * 100, 4) END"

ROLLUP_SQL = f"""
rolled AS (
  SELECT *, {_ROLLUP_RATE} AS rate FROM (
    SELECT campaign, cohort, metric, axis, group_code, day,
           CAST(sum(client_count) AS BIGINT) AS client_count, CAST(sum(success_count) AS BIGINT) AS success_count
    FROM stacked GROUP BY ALL)
)"""

CARRY_SQL = f"""
group_days AS (SELECT DISTINCT campaign, cohort, metric, axis, group_code, day FROM stacked),
carried AS (
  SELECT *, {_ROLLUP_RATE} AS rate FROM (
    SELECT g.campaign, g.cohort, g.metric, g.axis, g.group_code, g.day,
           CAST(sum(s.client_count) AS BIGINT) AS client_count, CAST(sum(s.success_count) AS BIGINT) AS success_count
    FROM group_days g JOIN stacked s
      ON s.campaign = g.campaign AND s.cohort = g.cohort AND s.metric = g.metric AND s.axis = g.axis
     AND s.group_code = g.group_code AND s.day = least(g.day, s.window_days)
    GROUP BY ALL)
)"""

ROLLUP_CURVES_SQL = f"WITH {CURVES}, {STACKED_SQL}, {ROLLUP_SQL} SELECT * FROM rolled"
ROLLUP_CURVES_CARRY_FORWARD_SQL = f"WITH {CURVES}, {STACKED_SQL}, {CARRY_SQL} SELECT * FROM carried"

FINAL_DAY_SQL = """
final_day AS (
  SELECT campaign, cohort, metric, axis, group_code, max(day) AS day,
         arg_max(client_count, day) AS client_count, arg_max(success_count, day) AS success_count,
         arg_max(rate, day) AS rate
  FROM rolled GROUP BY ALL
)"""

FINAL_DAY_SUMMARY_SQL = f"WITH {CURVES}, {STACKED_SQL}, {ROLLUP_SQL}, {FINAL_DAY_SQL} SELECT * FROM final_day"

CAMPAIGN_SCORECARD_SQL = f"""WITH {CURVES}, {STACKED_SQL}, {ROLLUP_SQL}, {FINAL_DAY_SQL}
SELECT campaign, cohort, group_code AS test_group,
       max(CASE WHEN metric = 'PRIMARY' THEN rate END) AS primary_rate,
       max(CASE WHEN metric = 'SECONDARY' THEN rate END) AS secondary_rate,
       max(CASE WHEN metric = 'EMAIL_SENT' THEN rate END) AS email_sent_rate,
       max(CASE WHEN metric = 'EMAIL_OPEN' THEN rate END) AS email_open_rate,
       max(CASE WHEN metric = 'EMAIL_CLICK' THEN rate END) AS email_click_rate,
       max(CASE WHEN metric = 'EMAIL_UNSUB' THEN rate END) AS email_unsub_rate
FROM final_day WHERE axis = 'test_group' GROUP BY ALL"""

LIFT_SQL = f"""
tg AS (SELECT * FROM carried WHERE axis = 'test_group'),
lift_controls AS (
  SELECT d.campaign, coalesce(l.code, d.fallback) AS control
  FROM (SELECT campaign, max(group_code) AS fallback FROM tg GROUP BY 1) d
  LEFT JOIN (SELECT campaign, min(code) AS code FROM group_labels
             WHERE axis = 'test_group' AND role = 'CONTROL' GROUP BY 1) l ON d.campaign = l.campaign
),
arms AS (
  SELECT t.campaign, t.cohort, t.metric, t.day, t.group_code AS arm, c.control,
         t.client_count AS test_clients, t.success_count AS test_successes
  FROM tg t JOIN lift_controls c ON t.campaign = c.campaign WHERE t.group_code <> c.control
),
pooled AS (
  SELECT campaign, cohort, metric, day, 'POOLED' AS arm, control,
         CAST(sum(test_clients) AS BIGINT) AS test_clients, CAST(sum(test_successes) AS BIGINT) AS test_successes
  FROM arms GROUP BY campaign, cohort, metric, day, control
),
ctrl AS (
  SELECT t.campaign, t.cohort, t.metric, t.day, t.client_count AS control_clients, t.success_count AS control_successes
  FROM tg t JOIN lift_controls c ON t.campaign = c.campaign WHERE t.group_code = c.control
),
lift AS (
  SELECT *, test_rate - control_rate AS lift FROM (
    SELECT a.*, k.control_clients, k.control_successes,
           a.test_successes / a.test_clients * 100.0 AS test_rate,
           k.control_successes / k.control_clients * 100.0 AS control_rate
    FROM (SELECT * FROM arms UNION ALL SELECT * FROM pooled) a
    JOIN ctrl k ON a.campaign = k.campaign AND a.cohort = k.cohort AND a.metric = k.metric AND a.day = k.day
    WHERE a.test_clients > 0 AND k.control_clients > 0)
),
lift_ci AS (
  SELECT *, (lower > 0 OR upper < 0) AS significant FROM (
    SELECT *, lift - 1.959964 * 100 * se AS lower, lift + 1.959964 * 100 * se AS upper FROM (
      SELECT *, sqrt((test_successes / test_clients) * (1 - test_successes / test_clients) / test_clients
                   + (control_successes / control_clients) * (1 - control_successes / control_clients) / control_clients) AS se
      FROM lift))
)"""

_LIFT_COLS = (
    "campaign, cohort, metric, day, arm, control, test_clients, test_successes, control_clients, "
    "control_successes, test_rate, control_rate, lift"
)

LIFT_CURVES_SQL = f"WITH {CURVES}, {STACKED_SQL}, {CARRY_SQL}, {LIFT_SQL} SELECT {_LIFT_COLS} FROM lift"
LIFT_CONFIDENCE_SQL = (
    f"WITH {CURVES}, {STACKED_SQL}, {CARRY_SQL}, {LIFT_SQL} SELECT {_LIFT_COLS}, lower, upper, significant FROM lift_ci"
)
LIFT_SUMMARY_SQL = f"""WITH {CURVES}, {STACKED_SQL}, {CARRY_SQL}, {LIFT_SQL}
SELECT {_LIFT_COLS}, lower, upper, significant FROM lift_ci
QUALIFY row_number() OVER (PARTITION BY campaign, cohort, metric, arm ORDER BY day DESC) = 1"""

COMPARE_REPORT_GROUPS_SQL = f"""WITH {CURVES}
SELECT a.campaign, a.cohort, a.metric, a.test_group, a.day, a.client_count AS clients_a, b.client_count AS clients_b,
       a.rate AS rate_a, b.rate AS rate_b, a.rate - b.rate AS difference
FROM curves a JOIN curves b
  ON a.campaign = b.campaign AND a.cohort = b.cohort AND a.metric = b.metric AND a.test_group = b.test_group AND a.day = b.day
WHERE a.report_group = 'RG1' AND b.report_group = 'RG2'"""

CURVE_SLICE_SQL = f"""WITH {CURVES}
SELECT * FROM curves WHERE campaign = 'USE' AND cohort = '2024-06' AND metric = 'PRIMARY' AND test_group IN ('TG1', 'TG4')"""


def _sorted(c: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL))), [])"


CURVE_DIMENSIONS_SQL = f"""WITH {CURVES}
SELECT campaign, {_sorted('cohort')} AS cohorts, {_sorted('metric')} AS metrics,
       {_sorted('test_group')} AS test_groups, {_sorted('report_group')} AS report_groups
FROM curves GROUP BY campaign"""

RUN_SUMMARY_SQL = f"""WITH {CURVES},
breakdown AS (SELECT campaign, count(*) AS n FROM (
  SELECT {_CELL_COLS}, coalesce(trim(channel), 'UNKNOWN') AS channel FROM attributed GROUP BY ALL) GROUP BY campaign),
c AS (SELECT campaign, count(*) AS curve_rows, {_sorted('metric')} AS metrics, {_sorted('test_group')} AS test_groups,
             count(DISTINCT cohort) AS cohort_count FROM curves GROUP BY campaign)
SELECT coalesce(c.campaign, b.campaign) AS campaign, coalesce(c.curve_rows, 0) AS curve_rows,
       coalesce(b.n, 0) AS breakdown_rows, coalesce(c.metrics, []) AS metrics, coalesce(c.test_groups, []) AS test_groups,
       coalesce(c.cohort_count, 0) AS cohort_count
FROM c FULL OUTER JOIN breakdown b ON c.campaign IS NOT DISTINCT FROM b.campaign"""

LATEST_COHORTS_SQL = f"""WITH {CURVES},
ranked AS (SELECT campaign, cohort, dense_rank() OVER (PARTITION BY campaign ORDER BY cohort DESC) AS r
           FROM (SELECT DISTINCT campaign, cohort FROM curves WHERE cohort IS NOT NULL))
SELECT c.* FROM curves c JOIN ranked r ON c.campaign = r.campaign AND c.cohort = r.cohort WHERE r.r <= 3"""

TOP_VALUES_SQL = f"""WITH {POPULATION_SQL},
pairs AS (
  SELECT 'campaign' AS column_name, campaign AS value FROM population
  UNION ALL SELECT 'channel', channel FROM population
  UNION ALL SELECT 'test_group', test_group FROM population
  UNION ALL SELECT 'report_group', report_group FROM population
  UNION ALL SELECT 'treatment_code', treatment_code FROM population
),
counts AS (SELECT column_name, value, count(*) AS row_count FROM pairs GROUP BY ALL)
SELECT column_name, value, row_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 50"""

CONTRACT_VALIDATION_REPORT_SQL = f"""WITH {CURVES},
cat AS (SELECT DISTINCT trim(campaign) AS campaign FROM campaign_catalog)
SELECT 'population_null_key' AS rule,
       CAST(count(*) FILTER (WHERE client_id IS NULL OR tactic_id IS NULL OR start_date IS NULL) AS BIGINT) AS violations
FROM population
UNION ALL SELECT 'population_bad_window', count(*) FILTER (WHERE window_days IS NULL OR window_days <= 0) FROM population
UNION ALL SELECT 'population_null_group', count(*) FILTER (WHERE test_group IS NULL OR report_group IS NULL) FROM population
UNION ALL SELECT 'campaign_not_in_catalog', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.campaign = trim(p.campaign))) FROM population p
UNION ALL SELECT 'outcome_null_key', count(*) FILTER (WHERE card_no IS NULL OR txn_date IS NULL) FROM card_txns
UNION ALL SELECT 'curve_out_of_bounds', count(*) FILTER (WHERE success_count > client_count OR rate < 0 OR rate > 100) FROM curves"""

STREAMING_USAGE_ATTRIBUTION_SQL = f"WITH {BASE} SELECT * FROM attributed WHERE trim(campaign) IN (SELECT campaign FROM catalog_metrics WHERE metric_role = 'PRIMARY' AND metric_name = 'card_usage')"

OFFER_SNAPSHOT_LATEST_SQL = "SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots)"

OFFER_SNAPSHOT_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM offer_snapshots ORDER BY snapshot_date DESC LIMIT 2),
dates AS (SELECT min(snapshot_date) AS e, max(snapshot_date) AS l FROM d),
k AS (
  SELECT o.offer_id, max(CASE WHEN o.snapshot_date = dates.e THEN 1 ELSE 0 END) AS in_e,
         max(CASE WHEN o.snapshot_date = dates.l THEN 1 ELSE 0 END) AS in_l
  FROM offer_snapshots o, dates
  WHERE o.offer_id IS NOT NULL AND o.snapshot_date IN (dates.e, dates.l) GROUP BY o.offer_id
),
c AS (SELECT coalesce(sum(CASE WHEN in_e = 1 AND in_l = 1 THEN 1 ELSE 0 END), 0) AS shared_keys,
             coalesce(sum(CASE WHEN in_e = 1 AND in_l = 0 THEN 1 ELSE 0 END), 0) AS only_earlier,
             coalesce(sum(CASE WHEN in_e = 0 AND in_l = 1 THEN 1 ELSE 0 END), 0) AS only_later FROM k)
SELECT dates.e AS earlier_date, dates.l AS later_date, CAST(shared_keys AS BIGINT) AS shared_keys,
       CAST(only_earlier AS BIGINT) AS only_earlier, CAST(only_later AS BIGINT) AS only_later,
       CASE WHEN shared_keys = 0 THEN 'APPEND' WHEN only_later > 0 THEN 'SNAPSHOT' ELSE 'UNCLEAR' END AS pattern
FROM c, dates"""

EXPERIMENT_TAGS_SQL = """
WITH docs AS (
  SELECT offer_id, client_id, snapshot_date, detail_json FROM offer_snapshots
  WHERE detail_json IS NOT NULL AND json_valid(detail_json) AND json_type(detail_json) = 'OBJECT'
    AND json_type(detail_json, '$.Experiments') = 'ARRAY'
),
names AS (
  SELECT d.*, unnest(json_extract_string(detail_json, '$.Experiments[*]')) AS experiment FROM docs d
)
SELECT offer_id, client_id, snapshot_date, experiment,
       json_extract_string(detail_json, '$."' || experiment || '".type') AS type,
       json_extract_string(detail_json, '$."' || experiment || '".performance') AS performance,
       json_extract_string(detail_json, '$."' || experiment || '".level') AS level,
       json_extract_string(detail_json, '$."' || experiment || '".impact') AS impact,
       json_extract_string(detail_json, '$."' || experiment || '".method') AS method
FROM names"""

OFFER_HISTORY_JOIN_SQL = f"""WITH {POPULATION_SQL},
latest AS (SELECT * FROM offer_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots))
SELECT p.*, o.offer_id, o.channel_code, o.status_code
FROM population p LEFT JOIN latest o ON p.tactic_id = o.tactic_id AND p.client_id = CAST(o.client_id AS VARCHAR)"""

COHORT_MATURITY_SQL = f"""WITH {POPULATION_SQL},
load_day AS (SELECT max(event_date) AS d FROM tactic_history)
SELECT campaign, cohort, count(*) AS assignment_rows, max(start_date) AS last_start_date,
       max(end_date) AS last_end_date, CAST(quantile_disc(window_days, 0.5) AS INTEGER) AS median_window,
       CAST(date_diff('day', max(start_date), (SELECT d FROM load_day)) AS INTEGER) AS elapsed_days,
       CASE WHEN max(end_date) >= (SELECT d FROM load_day) THEN 'OPEN' ELSE 'CLOSED' END AS status
FROM population GROUP BY campaign, cohort"""

_ASSIGNMENT_KEYS = (
    "campaign, client_id, tactic_id, start_date, end_date, test_group, report_group, treatment_code, "
    "channel, strategy_code, extra1, extra2, extra3, cohort, window_days"
)

DUPLICATE_LOAD_REPORT_SQL = f"""
WITH per_row AS (SELECT *, count(*) AS copies FROM tactic_history GROUP BY ALL),
projected AS (
  SELECT event_date, copies, substr(tactic_id, 8, 3) AS campaign,
         regexp_replace(trim(raw_client_id), '^0+(.)', '\\1') AS client_id, tactic_id, start_date, end_date,
         trim(test_group) AS test_group, trim(report_group) AS report_group, treatment_code, channel,
         strategy_code, extra1, extra2, extra3, strftime(start_date, '%Y-%m') AS cohort,
         CAST(date_diff('day', start_date, end_date) AS INTEGER) AS window_days
  FROM per_row
),
marked AS (SELECT *, min(event_date) OVER (PARTITION BY {_ASSIGNMENT_KEYS}) AS first_load FROM projected)
SELECT event_date, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies - 1) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN event_date > first_load THEN copies ELSE 0 END) AS BIGINT) AS reloaded_rows,
       CAST(sum(CASE WHEN event_date = first_load THEN copies ELSE 0 END) AS BIGINT) AS first_load_rows
FROM marked GROUP BY event_date"""

"""Reference SQL (DuckDB) of the jobs in ``insights``, used by the tests as an oracle."""

from __future__ import annotations

from tidemark.operators.outcomes import OUTCOME_CARD_USAGE_SQL, OUTCOME_WALLET_PROVISIONING_SQL
from tidemark.operators.overlap import CAMPAIGN_OVERLAP_SQL as OVERLAP
from tidemark.operators.population import FULFILLMENT_EVENTS_SQL, POPULATION_SQL
from tidemark.plans.reference_sql import BASE, ENGAGE, ENRICHED_SQL, FEEDBACK_SQL, _pivot
from tidemark.schemas import POPULATION_COLUMNS

CAMPAIGN_OVERLAP_SQL = f"WITH {POPULATION_SQL}, {OVERLAP}"


def controls_sql(rows: str) -> str:
    """Each campaign's holdout, by label or else the last test group in ``rows``."""
    return f"""
controls AS (
  SELECT p.campaign, coalesce(l.code, max(p.test_group)) AS control
  FROM {rows} p LEFT JOIN (SELECT campaign, min(code) AS code FROM group_labels WHERE axis = 'test_group' AND role = 'CONTROL' GROUP BY 1) l
    ON l.campaign = p.campaign
  WHERE p.campaign IS NOT NULL AND p.test_group IS NOT NULL GROUP BY p.campaign, l.code
)"""


def lift_over_control_sql(counts: str, keys: str) -> str:
    """``counts`` with rate and lift over the control's row of the same keys."""
    same = " AND ".join(f"k.{c} = r.{c}" for c in keys.split(", "))
    return f"""
rated AS (SELECT *, successes / assignments * 100.0 AS rate FROM {counts})
SELECT r.*, CASE WHEN r.test_group <> c.control THEN r.rate - k.rate END AS lift
FROM rated r LEFT JOIN controls c ON c.campaign = r.campaign
LEFT JOIN rated k ON {same} AND k.test_group = c.control"""


SPEND_LIFT_SQL = f"""WITH {POPULATION_SQL}, {controls_sql('population')},
purchases AS (
  SELECT regexp_replace(trim(substr(card_no, 7, 9)), '^0+(.)', '\\1') AS client_id, txn_date, amount
  FROM (SELECT DISTINCT card_no, txn_date, service_code, txn_type, msg_type, amount FROM card_txns
        WHERE service_code = 36 AND amount > 0 AND card_no IS NOT NULL AND txn_date IS NOT NULL
          AND ((txn_type IN (10, 13) AND msg_type = '0210') OR (txn_type = 12 AND msg_type = '0220')))
),
numbered AS (SELECT *, row_number() OVER () AS id FROM population),
spending AS (
  SELECT p.id, p.campaign, p.cohort, p.test_group, count(b.amount) AS purchases, CAST(coalesce(sum(b.amount), 0) AS DOUBLE) AS spend
  FROM numbered p LEFT JOIN purchases b ON b.client_id = p.client_id AND b.txn_date BETWEEN p.start_date AND p.end_date GROUP BY ALL
),
arms AS (
  SELECT campaign, cohort, test_group, count(*) AS clients, CAST(sum(purchases) AS BIGINT) AS purchases, avg(spend) AS spend, var_samp(spend) AS v
  FROM spending WHERE cohort IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
compared AS (
  SELECT t.campaign, t.cohort, t.test_group AS arm, t.clients AS test_clients, t.purchases AS test_purchases, t.spend AS test_spend,
         k.clients AS control_clients, k.purchases AS control_purchases, k.spend AS control_spend, t.spend - k.spend AS lift,
         1.959964 * sqrt(t.v / t.clients + k.v / k.clients) AS half
  FROM arms t JOIN controls c ON c.campaign = t.campaign AND t.test_group <> c.control
  JOIN arms k ON k.campaign = t.campaign AND k.cohort = t.cohort AND k.test_group = c.control
)
SELECT * EXCLUDE (half), lift - half AS lower, lift + half AS upper, lift - half > 0 OR lift + half < 0 AS significant FROM compared"""

CLIENT_JOURNEY_PATHS_SQL = f"""WITH {BASE}, {FEEDBACK_SQL}, {_pivot('engagement', 'min')},
rewards AS (SELECT client_id, tactic_id, min(fulfillment_date) AS fulfilled_date FROM ({FULFILLMENT_EVENTS_SQL}) GROUP BY ALL),
steps AS (
  SELECT a.campaign, a.test_group, list_sort(list_filter([
    {{'d': g.sent_date, 'i': 1, 'name': 'SENT'}}, {{'d': g.opened_date, 'i': 2, 'name': 'OPENED'}},
    {{'d': g.clicked_date, 'i': 3, 'name': 'CLICKED'}}, {{'d': g.unsubscribed_date, 'i': 4, 'name': 'UNSUBSCRIBED'}},
    {{'d': a.first_success_date, 'i': 5, 'name': 'SUCCESS'}}, {{'d': f.fulfilled_date, 'i': 6, 'name': 'FULFILLED'}}], lambda x: x.d IS NOT NULL)) AS points
  FROM attributed a
  LEFT JOIN engagement g ON g.client_id = a.client_id AND g.tactic_id = a.tactic_id
  LEFT JOIN rewards f ON f.client_id = a.client_id AND f.tactic_id = a.tactic_id
),
paths AS (
  SELECT campaign, test_group, CASE WHEN len(points) = 0 THEN 'NONE' ELSE array_to_string(list_transform(points, lambda x: x.name), ' > ') END AS path, count(*) AS assignments
  FROM steps GROUP BY ALL
)
SELECT *, assignments / sum(assignments) OVER (PARTITION BY campaign, test_group) * 100.0 AS share FROM paths"""

EXPERIMENT_RESULTS_SQL = f"""WITH {BASE}, {controls_sql('attributed')},
members AS (
  SELECT DISTINCT CAST(client_id AS VARCHAR) AS client_id, tactic_id, unnest(from_json(detail_json -> 'Experiments', '["VARCHAR"]')) AS experiment
  FROM offer_snapshots WHERE json_valid(detail_json) AND json_type(detail_json, '$.Experiments') = 'ARRAY'
),
counts AS (
  SELECT m.experiment, a.campaign, a.test_group, count(*) AS assignments, CAST(sum(a.success_flag) AS BIGINT) AS successes
  FROM attributed a JOIN members m ON m.client_id = a.client_id AND m.tactic_id = a.tactic_id WHERE m.experiment IS NOT NULL GROUP BY ALL
),
{lift_over_control_sql('counts', 'experiment, campaign')}"""

CAMPAIGN_VALUE_REPORT_SQL = f"""WITH {BASE}, {controls_sql('attributed')},
sides AS (
  SELECT a.*, a.test_group = c.control AS is_control FROM attributed a JOIN controls c ON c.campaign = a.campaign
  WHERE a.cohort IS NOT NULL AND a.test_group IS NOT NULL
),
counts AS (
  SELECT campaign, cohort, count(*) FILTER (NOT is_control) AS treated_clients, CAST(coalesce(sum(success_flag) FILTER (NOT is_control), 0) AS BIGINT) AS treated_successes,
         count(*) FILTER (is_control) AS control_clients, CAST(coalesce(sum(success_flag) FILTER (is_control), 0) AS BIGINT) AS control_successes
  FROM sides GROUP BY ALL HAVING count(*) FILTER (is_control) > 0 AND count(*) FILTER (NOT is_control) > 0
),
rewards AS (
  SELECT s.campaign, s.cohort, sum(f.amount) AS fulfillment_amount
  FROM (SELECT DISTINCT campaign, cohort, client_id, tactic_id FROM sides WHERE NOT is_control) s
  JOIN ({FULFILLMENT_EVENTS_SQL}) f ON f.client_id = s.client_id AND f.tactic_id = s.tactic_id GROUP BY ALL
),
valued AS (
  SELECT n.campaign, n.cohort, trim(g.campaign_name) AS campaign_name, n.* EXCLUDE (campaign, cohort),
         treated_successes - treated_clients * control_successes / control_clients AS incremental_successes, fulfillment_amount
  FROM counts n LEFT JOIN rewards r ON r.campaign = n.campaign AND r.cohort = n.cohort LEFT JOIN campaign_catalog g ON trim(g.campaign) = trim(n.campaign)
)
SELECT *, CASE WHEN incremental_successes > 0 THEN fulfillment_amount / incremental_successes END AS cost_per_success FROM valued"""

ARM_BALANCE_SQL = f"""WITH {POPULATION_SQL}, {controls_sql('population')},
clients AS (
  SELECT p.campaign, p.test_group, c.control, f.tenure_months, coalesce(f.region, 'UNKNOWN') AS region,
         coalesce(f.age_band, 'UNKNOWN') AS age_band, coalesce(f.segment, 'UNKNOWN') AS segment
  FROM population p JOIN controls c ON c.campaign = p.campaign LEFT JOIN client_profiles f ON CAST(f.client_id AS VARCHAR) = p.client_id
  WHERE p.test_group IS NOT NULL
),
arms AS (SELECT DISTINCT campaign, control, test_group AS arm FROM clients WHERE test_group <> control),
sides AS (
  SELECT a.campaign, a.arm, c.* EXCLUDE (campaign), c.test_group = a.arm AS treated
  FROM arms a JOIN clients c ON c.campaign = a.campaign AND c.test_group IN (a.arm, a.control)
  WHERE EXISTS (SELECT 1 FROM clients k WHERE k.campaign = a.campaign AND k.test_group = k.control)
),
held AS (
  SELECT DISTINCT campaign, arm, unnest(['region', 'age_band', 'segment']) AS name, unnest([region, age_band, segment]) AS held FROM sides
),
points AS (
  SELECT campaign, arm, treated, 'tenure_months' AS variable, CAST(tenure_months AS DOUBLE) AS x FROM sides
  UNION ALL
  SELECT s.campaign, s.arm, s.treated, h.name || '=' || h.held,
         CAST(CASE h.name WHEN 'region' THEN s.region WHEN 'age_band' THEN s.age_band ELSE s.segment END = h.held AS DOUBLE)
  FROM sides s JOIN held h ON h.campaign = s.campaign AND h.arm = s.arm
),
means AS (
  SELECT campaign, arm, variable, avg(x) FILTER (treated) AS arm_mean, avg(x) FILTER (NOT treated) AS control_mean,
         var_pop(x) FILTER (treated) AS v1, var_pop(x) FILTER (NOT treated) AS v0
  FROM points GROUP BY ALL
)
SELECT * EXCLUDE (v1, v0), CASE WHEN v1 + v0 > 0 THEN (arm_mean - control_mean) / sqrt((v1 + v0) / 2) END AS std_difference FROM means"""

CUSTOM_METRIC_RESULTS_SQL = f"""WITH {POPULATION_SQL}, {controls_sql('population')},
usage_days AS (SELECT DISTINCT * FROM ({OUTCOME_CARD_USAGE_SQL})),
events AS (
  SELECT 'large_purchase' AS metric, * FROM ({OUTCOME_CARD_USAGE_SQL.replace('amount > 0', 'amount > 100')})
  UNION ALL SELECT 'wallet_provisioning', * FROM ({OUTCOME_WALLET_PROVISIONING_SQL})
  UNION ALL SELECT 'reactivation', client_id, success_date FROM usage_days
  QUALIFY success_date - lag(success_date) OVER (PARTITION BY client_id ORDER BY success_date) >= 90
),
measured AS (SELECT p.*, m.metric FROM population p CROSS JOIN (VALUES ('large_purchase'), ('wallet_provisioning'), ('reactivation')) m(metric) WHERE campaign IS NOT NULL),
counts AS (
  SELECT m.metric, m.campaign, m.test_group, count(*) AS assignments,
         count(*) FILTER (EXISTS (SELECT 1 FROM events e WHERE e.metric = m.metric AND e.client_id = m.client_id AND e.success_date BETWEEN m.start_date AND m.end_date)) AS successes
  FROM measured m GROUP BY ALL
),
{lift_over_control_sql('counts', 'metric, campaign')}"""

SUCCESS_FORECAST_SQL = f"""WITH {BASE},
seen AS (
  SELECT campaign, cohort, test_group, window_days, days_to_first_success AS day, least(window_days, date_diff('day', start_date, DATE '2025-07-31')) AS s, row_number() OVER () AS id
  FROM attributed WHERE cohort IS NOT NULL AND test_group IS NOT NULL AND window_days >= 0 AND start_date <= DATE '2025-07-31'
),
days AS (SELECT DISTINCT campaign, test_group, unnest(range(CAST(window_days AS BIGINT) + 1)) AS d FROM seen),
hazards AS (
  SELECT d.campaign, d.test_group, d.d, coalesce(count(*) FILTER (s.day = d.d) / nullif(count(s.s), 0), 0) AS h
  FROM days d LEFT JOIN seen s ON s.campaign = d.campaign AND s.test_group = d.test_group AND s.s >= d.d AND (s.day IS NULL OR s.day > s.s OR s.day >= d.d) GROUP BY ALL
),
open_rows AS (SELECT * FROM seen WHERE (day IS NULL OR day > s) AND s < window_days),
chances AS (
  SELECT o.id, 1 - product(1 - h.h) AS p FROM open_rows o
  JOIN hazards h ON h.campaign = o.campaign AND h.test_group = o.test_group AND h.d > o.s AND h.d <= o.window_days GROUP BY o.id
),
sums AS (
  SELECT campaign, cohort, test_group, count(*) AS assignments, count(c.id) AS open_assignments, count(*) FILTER (day <= s) AS successes, count(*) FILTER (day <= s) + coalesce(sum(c.p), 0) AS forecast_successes
  FROM seen LEFT JOIN chances c USING (id) GROUP BY ALL
)
SELECT *, forecast_successes / assignments * 100.0 AS forecast_rate FROM sums WHERE open_assignments > 0"""

DELIVERED_EMAIL_EFFECT_SQL = f"""WITH {ENGAGE}, {ENRICHED_SQL}, {controls_sql('attributed')},
sides AS (
  SELECT e.*, e.test_group = c.control AS held, coalesce(contains(trim(e.channel), 'EM'), false) AND e.test_group <> c.control AS targeted,
         e.email_sent = 1 AND NOT EXISTS (SELECT 1 FROM feedback f WHERE f.disposition = 5 AND f.client_id = e.client_id AND f.tactic_id = e.tactic_id) AS arrived
  FROM enriched e JOIN controls c ON c.campaign = e.campaign WHERE e.cohort IS NOT NULL AND e.test_group IS NOT NULL
),
counts AS (
  SELECT campaign, cohort, count(*) FILTER (targeted) AS targeted, count(*) FILTER (targeted AND arrived) AS delivered, count(*) FILTER (targeted AND success_flag = 1) AS targeted_successes,
         count(*) FILTER (held) AS control_clients, count(*) FILTER (held AND success_flag = 1) AS control_successes
  FROM sides GROUP BY ALL
),
rates AS (SELECT *, targeted_successes / targeted AS p1, control_successes / control_clients AS p0 FROM counts WHERE targeted > 0 AND control_clients > 0),
bounds AS (SELECT *, (p1 - p0) * 100 AS lift, 195.9964 * sqrt(p1 * (1 - p1) / targeted + p0 * (1 - p0) / control_clients) AS half FROM rates)
SELECT * EXCLUDE (p1, p0, half), lift * targeted / nullif(delivered, 0) AS effect, (lift - half) * targeted / nullif(delivered, 0) AS lower, (lift + half) * targeted / nullif(delivered, 0) AS upper
FROM bounds"""

EMAIL_PRESSURE_SQL = f"""WITH {POPULATION_SQL}, {FEEDBACK_SQL}, {_pivot('engagement', 'min')},
emails AS (SELECT * FROM engagement WHERE sent_date IS NOT NULL),
pressed AS (
  SELECT e.*, (SELECT count(*) FROM emails o WHERE o.client_id = e.client_id AND o.sent_date BETWEEN e.sent_date - 30 AND e.sent_date - 1) AS earlier_emails FROM emails e
)
SELECT earlier_emails, count(*) AS emails, count(DISTINCT client_id) AS clients, CAST(sum(email_opened) AS BIGINT) AS opened, CAST(sum(email_clicked) AS BIGINT) AS clicked,
       CAST(sum(email_unsubscribed) AS BIGINT) AS unsubscribed, sum(email_opened) / count(*) * 100.0 AS open_rate, sum(email_clicked) / count(*) * 100.0 AS click_rate,
       sum(email_unsubscribed) / count(*) * 100.0 AS unsubscribe_rate
FROM pressed GROUP BY ALL"""

_SCORES = (
    POPULATION_SQL.replace("population AS", "scores AS")
    .replace("SELECT DISTINCT", "SELECT max(model_score) AS model_score,")
    .replace("FROM tactic_history", "FROM tactic_history GROUP BY ALL")
)
_SAME_ASSIGNMENT = " AND ".join(f"a.{c} IS NOT DISTINCT FROM s.{c}" for c in POPULATION_COLUMNS)

MODEL_SCORE_DECILES_SQL = f"""WITH {BASE}, {_SCORES}, {controls_sql('attributed')},
scored AS (
  SELECT a.campaign, s.model_score, a.success_flag, a.test_group = c.control AS held FROM attributed a
  JOIN scores s ON {_SAME_ASSIGNMENT} JOIN controls c ON c.campaign = a.campaign
  WHERE s.model_score IS NOT NULL AND a.test_group IS NOT NULL
),
placed AS (
  SELECT r.*, (SELECT min(d) FROM range(1, 11) t(d) WHERE 10 * r.at_least <= d * r.total) AS decile
  FROM (SELECT *, count(*) OVER (PARTITION BY campaign ORDER BY model_score DESC) AS at_least, count(*) OVER (PARTITION BY campaign) AS total FROM scored) r
),
deciles AS (
  SELECT campaign, CAST(decile AS INTEGER) AS decile, min(model_score) AS min_score, max(model_score) AS max_score,
         count(*) FILTER (NOT held) AS treated_clients, count(*) FILTER (NOT held AND success_flag = 1) AS treated_successes,
         count(*) FILTER (held) AS control_clients, count(*) FILTER (held AND success_flag = 1) AS control_successes
  FROM placed GROUP BY ALL
)
SELECT *, treated_successes / nullif(treated_clients, 0) * 100.0 AS treated_rate, control_successes / nullif(control_clients, 0) * 100.0 AS control_rate,
       treated_successes / nullif(treated_clients, 0) * 100.0 - control_successes / nullif(control_clients, 0) * 100.0 AS lift
FROM deciles"""

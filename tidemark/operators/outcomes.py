"""Success metrics: rules that turn a source table into (client, date) events.

A metric is declared, not coded: a source table, the column holding the
client (directly or inside a card number), the event date column, and a set
of row rules. ``outcome_events`` stacks the events of many metrics into one
``(metric, client_id, success_date)`` table so that every campaign of a run
is attributed by the same single join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import CARD_CLIENT_LENGTH, CARD_CLIENT_START, client_id_from_card, normalize_client_id
from tidemark.sources.tables import check_columns

RULE_KINDS = ("in", "equals", "pairs", "not_null", "greater", "prefix", "first_char_after")


def apply_metric_filters(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """AND together declarative row rules.

    - ``in``: {column: [values]}; ``equals``: {column: value};
    - ``pairs``: {"columns": (a, b), "values": [(x, y), ...]}, true when any pair matches;
    - ``not_null``: [columns]; ``greater``: {column: value} (strictly greater);
    - ``prefix``: {column: text}; ``first_char_after``: {column: char}.
    A null compared by any rule fails the rule. Unknown rule kinds raise.
    """
    cond: Column = F.lit(True)
    used: list[str] = []
    for kind, spec in rules.items():
        if kind == "in":
            for c, values in spec.items():
                cond = cond & F.col(c).isin(list(values))
                used.append(c)
        elif kind == "equals":
            for c, v in spec.items():
                cond = cond & (F.col(c) == F.lit(v))
                used.append(c)
        elif kind == "pairs":
            a, b = spec["columns"]
            any_pair: Column = F.lit(False)
            for x, y in spec["values"]:
                any_pair = any_pair | ((F.col(a) == F.lit(x)) & (F.col(b) == F.lit(y)))
            cond = cond & any_pair
            used += [a, b]
        elif kind == "not_null":
            for c in spec:
                cond = cond & F.col(c).isNotNull()
                used.append(c)
        elif kind == "greater":
            for c, v in spec.items():
                cond = cond & (F.col(c) > F.lit(v))
                used.append(c)
        elif kind == "prefix":
            for c, p in spec.items():
                cond = cond & F.col(c).startswith(p)
                used.append(c)
        elif kind == "first_char_after":
            for c, ch in spec.items():
                cond = cond & (F.substring(F.col(c), 1, 1) > F.lit(ch))
                used.append(c)
        else:
            raise ValueError(f"unknown metric rule {kind!r}; expected one of {RULE_KINDS}")
    check_columns(df.columns, used, "metric rules")
    return df.filter(cond)


@dataclass(frozen=True)
class MetricDefinition:
    """A success metric read from one source table.

    ``client_from`` is ``"id"`` when ``client_column`` holds the client id and
    ``"card"`` when it holds a card number with the client id embedded.
    ``token_source`` names a second table (filtered by ``token_rules``) that
    must hold the row's token: ``token_key`` is the (token table column,
    source column) pair matched by a semi-join. ``distinct`` keeps one event
    per client and day.
    """

    name: str
    source: str
    client_column: str
    date_column: str
    rules: Mapping[str, object]
    client_from: str = "id"
    distinct: bool = False
    token_source: str | None = None
    token_rules: Mapping[str, object] = field(default_factory=dict)
    token_key: tuple[str, str] | None = None

    def events(self, tables) -> DataFrame:
        src = apply_metric_filters(tables[self.source], self.rules)
        if self.token_source is not None:
            tokens = apply_metric_filters(tables[self.token_source], self.token_rules)
            token_col, source_col = self.token_key
            tokens = tokens.select(F.col(token_col).alias("_token")).distinct()
            src = src.join(tokens, src[source_col] == tokens["_token"], "left_semi")
        client = (
            client_id_from_card(self.client_column)
            if self.client_from == "card"
            else normalize_client_id(self.client_column)
        )
        out = src.select(client.alias("client_id"), F.col(self.date_column).cast("date").alias("success_date"))
        out = out.filter(F.col("client_id").isNotNull() & F.col("success_date").isNotNull())
        return out.distinct() if self.distinct else out


def named_events(events: DataFrame, metric: str) -> DataFrame:
    """A user's events as (client_id, success_date), ready to join; fails, naming the metric, if a column is missing."""
    check_columns(events.columns, ("client_id", "success_date"), f"metric {metric!r}")
    out = events.select(normalize_client_id(F.col("client_id").cast("string")).alias("client_id"), F.col("success_date").cast("date").alias("success_date"))
    return out.where("client_id IS NOT NULL AND success_date IS NOT NULL")


@dataclass(frozen=True)
class SqlMetric:
    """A success metric given as SQL text that selects client_id and success_date.

    The text names the input tables it reads in braces, such as ``{pos_log}``;
    ``sources`` lists them.
    """

    name: str
    query: str
    sources: tuple[str, ...]

    def events(self, tables) -> DataFrame:
        return named_events(tables.spark.sql(self.query, **{s: tables[s] for s in self.sources}), self.name)


@dataclass(frozen=True)
class FunctionMetric:
    """A success metric given as a function from the input tables to a DataFrame with client_id and success_date."""

    name: str
    function: Callable[[Any], DataFrame]

    def events(self, tables) -> DataFrame:
        return named_events(self.function(tables), self.name)


Metric = MetricDefinition | SqlMetric | FunctionMetric


# Qualifying card statuses: 06 active, 08 approved; service 36 is the debit product.
CARD_STATUSES = ("06", "08")
DEBIT_SERVICE = 36
# Point-of-sale (transaction type, message type) pairs that count as card usage.
USAGE_TXN_PAIRS = ((10, "0210"), (13, "0210"), (12, "0220"))
# Card and debit-card number prefixes of the wallet product, and the provisioning entry mode.
WALLET_CARD_PREFIX, WALLET_DEBIT_PREFIX, WALLET_ENTRY_MODE = "97321", "97329", "000"


def card_acquisition() -> MetricDefinition:
    return MetricDefinition(
        name="card_acquisition",
        source="card_snapshots",
        client_column="client_id",
        date_column="issue_date",
        rules={"in": {"status_code": CARD_STATUSES}, "equals": {"service_id": DEBIT_SERVICE}, "not_null": ["issue_date"]},
    )


def card_activation() -> MetricDefinition:
    return MetricDefinition(
        name="card_activation",
        source="card_snapshots",
        client_column="client_id",
        date_column="activation_date",
        rules={
            "in": {"status_code": CARD_STATUSES},
            "equals": {"service_id": DEBIT_SERVICE},
            "not_null": ["issue_date", "activation_date"],
        },
    )


def card_usage() -> MetricDefinition:
    return MetricDefinition(
        name="card_usage",
        source="card_txns",
        client_column="card_no",
        client_from="card",
        date_column="txn_date",
        rules={
            "equals": {"service_code": DEBIT_SERVICE},
            "greater": {"amount": 0},
            "pairs": {"columns": ("txn_type", "msg_type"), "values": USAGE_TXN_PAIRS},
            "not_null": ["card_no", "txn_date", "amount"],
        },
    )


def wallet_provisioning(card_prefix: str = WALLET_CARD_PREFIX, debit_prefix: str = WALLET_DEBIT_PREFIX) -> MetricDefinition:
    return MetricDefinition(
        name="wallet_provisioning",
        source="pos_log",
        client_column="card_no",
        client_from="card",
        date_column="txn_date",
        rules={
            "equals": {"amount": 0, "entry_mode": WALLET_ENTRY_MODE, "service_code": DEBIT_SERVICE},
            "prefix": {"card_no": card_prefix, "debit_card_no": debit_prefix},
            "first_char_after": {"token_requestor_id": "0"},
        },
        token_source="wallet_tokens",
        token_rules={"equals": {"wallet_flag": "Y"}},
        token_key=("token_id", "token_requestor_id"),
        distinct=True,
    )


def standard_metrics() -> dict[str, MetricDefinition]:
    return {m.name: m for m in (card_acquisition(), card_activation(), card_usage(), wallet_provisioning())}


def large_purchase(above: int = 100) -> MetricDefinition:
    """Card usage of more than an amount, by rules."""
    usage = card_usage()
    return replace(usage, name="large_purchase", rules={**usage.rules, "greater": {"amount": above}})


def wallet_provisioning_query() -> SqlMetric:
    """Wallet provisioning as an analyst would write it."""
    query = f"""
        SELECT DISTINCT substring(card_no, {CARD_CLIENT_START}, {CARD_CLIENT_LENGTH}) AS client_id, txn_date AS success_date
        FROM {{pos_log}}
        WHERE amount = 0 AND entry_mode = '{WALLET_ENTRY_MODE}' AND service_code = {DEBIT_SERVICE}
          AND startswith(card_no, '{WALLET_CARD_PREFIX}') AND startswith(debit_card_no, '{WALLET_DEBIT_PREFIX}')
          AND substring(token_requestor_id, 1, 1) > '0'
          AND token_requestor_id IN (SELECT token_id FROM {{wallet_tokens}} WHERE wallet_flag = 'Y')"""
    return SqlMetric("wallet_provisioning", query, ("pos_log", "wallet_tokens"))


def reactivation(after_days: int = 90) -> FunctionMetric:
    """A client's first day of card usage after a pause, by a function."""

    def events(tables) -> DataFrame:
        days = card_usage().events(tables).distinct()
        before = F.lag("success_date").over(Window.partitionBy("client_id").orderBy("success_date"))
        return days.withColumn("before", before).where(F.datediff("success_date", "before") >= after_days)

    return FunctionMetric("reactivation", events)


def example_custom_metrics() -> dict[str, Metric]:
    """One metric of each kind that users can define."""
    return {m.name: m for m in (large_purchase(), wallet_provisioning_query(), reactivation())}


def load_outcome(tables, metric: Metric | str, metrics: Mapping[str, Metric] | None = None) -> DataFrame:
    """Events (client_id, success_date) of one metric."""
    if isinstance(metric, str):
        metric = (metrics or standard_metrics())[metric]
    return metric.events(tables)


def outcome_events(
    tables, names: Iterable[str], metrics: Mapping[str, Metric] | None = None
) -> DataFrame:
    """Stacked events (metric, client_id, success_date) of the named metrics."""
    metrics = metrics or standard_metrics()
    frames = [
        load_outcome(tables, metrics[n]).select(F.lit(n).alias("metric"), "client_id", "success_date")
        for n in sorted(set(names))
    ]
    if not frames:
        # No campaign of the run has a defined metric: an empty event table, full schema.
        return tables.spark.createDataFrame([], "metric string, client_id string, success_date date")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scope_outcomes_to_population(outcomes: DataFrame, population: DataFrame) -> DataFrame:
    """Events of clients that hold at least one assignment.

    A semi-join on the client id: it leaves attribution unchanged while
    shrinking the outcome side before the interval join.
    """
    clients = population.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    return outcomes.join(clients, "client_id", "left_semi")


_NORM = "regexp_replace(trim({c}), '^0+(.)', '\\1')"
_CARD_CLIENT = "regexp_replace(trim(substr(card_no, 7, 9)), '^0+(.)', '\\1')"

# Reference SQL (DuckDB) of each metric's events.
OUTCOME_CARD_ACQUISITION_SQL = f"""
SELECT {_NORM.format(c='client_id')} AS client_id, issue_date AS success_date FROM card_snapshots
WHERE status_code IN ('06', '08') AND service_id = 36 AND issue_date IS NOT NULL AND client_id IS NOT NULL"""

OUTCOME_CARD_ACTIVATION_SQL = f"""
SELECT {_NORM.format(c='client_id')} AS client_id, activation_date AS success_date FROM card_snapshots
WHERE status_code IN ('06', '08') AND service_id = 36 AND issue_date IS NOT NULL
  AND activation_date IS NOT NULL AND client_id IS NOT NULL"""

OUTCOME_CARD_USAGE_SQL = f"""
SELECT {_CARD_CLIENT} AS client_id, txn_date AS success_date FROM card_txns
WHERE service_code = 36 AND amount > 0 AND card_no IS NOT NULL AND txn_date IS NOT NULL
  AND ((txn_type = 10 AND msg_type = '0210') OR (txn_type = 13 AND msg_type = '0210')
       OR (txn_type = 12 AND msg_type = '0220'))"""

OUTCOME_WALLET_PROVISIONING_SQL = f"""
SELECT DISTINCT {_CARD_CLIENT} AS client_id, txn_date AS success_date FROM pos_log
WHERE amount = 0 AND starts_with(card_no, '97321') AND starts_with(debit_card_no, '97329')
  AND substr(token_requestor_id, 1, 1) > '0' AND entry_mode = '000' AND service_code = 36
  AND txn_date IS NOT NULL
  AND token_requestor_id IN (SELECT token_id FROM wallet_tokens WHERE wallet_flag = 'Y')"""

OUTCOMES_SQL = f"""
outcomes AS (
  SELECT 'card_acquisition' AS metric, * FROM ({OUTCOME_CARD_ACQUISITION_SQL})
  UNION ALL SELECT 'card_activation', * FROM ({OUTCOME_CARD_ACTIVATION_SQL})
  UNION ALL SELECT 'card_usage', * FROM ({OUTCOME_CARD_USAGE_SQL})
  UNION ALL SELECT 'wallet_provisioning', * FROM ({OUTCOME_WALLET_PROVISIONING_SQL})
)"""

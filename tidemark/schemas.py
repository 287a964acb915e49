"""Declared schemas of the input tables and of the job's result tables.

Inputs are read with these schemas instead of inferring them, so that a
source whose columns drift fails loudly (see ``sources.tables``) and every
reader of the same table sees the same types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L = StringType(), DateType(), IntegerType(), LongType()

INPUT_SCHEMAS: dict[str, StructType] = {
    "tactic_history": _struct(
        ("raw_client_id", S), ("tactic_id", S), ("treatment_code", S), ("strategy_code", S),
        ("channel", S), ("test_group", S), ("report_group", S), ("start_date", D), ("end_date", D),
        ("amount", DecimalType(18, 2)), ("model_score", DecimalType(15, 6)), ("decision_info", S),
        ("extra1", S), ("extra2", S), ("extra3", S), ("extra_date", D), ("event_date", D),
    ),
    "card_snapshots": _struct(
        ("client_id", S), ("card_no", S), ("status_code", S), ("service_id", I),
        ("issue_date", D), ("activation_date", D), ("capture_date", D),
    ),
    "card_txns": _struct(
        ("card_no", S), ("txn_date", D), ("service_code", I), ("txn_type", I),
        ("msg_type", S), ("amount", DecimalType(18, 2)), ("snapshot_date", D),
    ),
    "pos_log": _struct(
        ("card_no", S), ("debit_card_no", S), ("token_requestor_id", S), ("entry_mode", S),
        ("service_code", I), ("amount", DecimalType(18, 2)), ("txn_date", D),
    ),
    "wallet_tokens": _struct(("token_id", S), ("wallet_flag", S)),
    "email_recipients": _struct(("recipient_hash", S), ("tactic_id", S), ("raw_client_id", S)),
    "email_events": _struct(
        ("recipient_hash", S), ("tactic_id", S), ("disposition", I), ("event_ts", TimestampType()),
    ),
    "campaign_catalog": _struct(
        ("campaign", S), ("campaign_name", S), ("success_type", S), ("primary_metric", S),
        ("secondary_metric", S), ("business_line", S), ("category", S), ("measurement_category", S),
    ),
    "group_labels": _struct(("campaign", S), ("axis", S), ("code", S), ("label", S), ("role", S)),
    "offer_snapshots": _struct(
        ("offer_id", S), ("client_id", L), ("channel_code", I), ("account_no", S), ("tactic_id", S),
        ("language_code", S), ("product_code", S), ("offer_start", S), ("offer_end", S),
        ("status_code", I), ("reason_code", I), ("update_ts", S), ("detail_json", S),
        ("snapshot_date", D),
    ),
    "client_profiles": _struct(
        ("client_id", L), ("region", S), ("tenure_months", I), ("age_band", S), ("segment", S),
        ("open_date", D),
    ),
}

# Columns each job step cannot work without; a source missing one of them is rejected.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "tactic_history": (
        "raw_client_id", "tactic_id", "treatment_code", "strategy_code", "channel", "test_group",
        "report_group", "start_date", "end_date", "amount", "extra1", "extra2", "extra3", "extra_date", "event_date",
    ),
    "card_snapshots": ("client_id", "status_code", "service_id", "issue_date", "activation_date"),
    "card_txns": ("card_no", "txn_date", "service_code", "txn_type", "msg_type", "amount"),
    "pos_log": (
        "card_no", "debit_card_no", "token_requestor_id", "entry_mode", "service_code", "amount",
        "txn_date",
    ),
    "wallet_tokens": ("token_id", "wallet_flag"),
    "email_recipients": ("recipient_hash", "tactic_id", "raw_client_id"),
    "email_events": ("recipient_hash", "tactic_id", "disposition", "event_ts"),
    "campaign_catalog": (
        "campaign", "campaign_name", "success_type", "primary_metric", "secondary_metric",
        "business_line", "category", "measurement_category",
    ),
    "group_labels": ("campaign", "axis", "code", "label", "role"),
    "offer_snapshots": ("offer_id", "client_id", "tactic_id", "channel_code", "status_code", "detail_json", "snapshot_date"),
    "client_profiles": ("client_id", "region"),
}

# The cleaned experiment population, one row per distinct assignment.
POPULATION_COLUMNS = (
    "campaign", "client_id", "tactic_id", "start_date", "end_date", "test_group", "report_group",
    "treatment_code", "channel", "strategy_code", "extra1", "extra2", "extra3", "cohort",
    "window_days",
)

# A cell of the experiment: the grain every curve is computed on.
CELL = ("campaign", "cohort", "test_group", "report_group")

CURVE_SCHEMA = _struct(
    ("campaign", S), ("cohort", S), ("test_group", S), ("report_group", S), ("metric", S),
    ("day", I), ("window_days", I), ("client_count", L), ("success_count", L), ("rate", DoubleType()),
)
CURVE_COLUMNS = tuple(f.name for f in CURVE_SCHEMA.fields)

BREAKDOWN_SCHEMA = _struct(
    ("campaign", S), ("cohort", S), ("test_group", S), ("report_group", S), ("channel", S),
    ("client_count", L), ("success_count", L), ("rate", DoubleType()),
)
BREAKDOWN_COLUMNS = tuple(f.name for f in BREAKDOWN_SCHEMA.fields)

# Order of metric blocks in exported results: primary, secondary, then the email curves.
METRIC_ORDER = (
    "PRIMARY", "SECONDARY", "EMAIL_SENT", "EMAIL_OPEN", "EMAIL_CLICK", "EMAIL_UNSUB", "EMAIL_BOUNCE",
)

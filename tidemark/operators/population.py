"""The experiment population: cleaned, de-duplicated assignment history.

An assignment is one decision to treat a client under a tactic for a window
of days. The history repeats rows and reloads them into later load dates;
the population keeps one row per distinct assignment. A client may still
hold many assignments, and every curve counts assignment rows, not clients.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    campaign_code,
    cohort_of,
    contains_token,
    days_between,
    normalize_client_id,
    trimmed,
)
from tidemark.schemas import POPULATION_COLUMNS, REQUIRED_COLUMNS
from tidemark.sources.tables import require_columns

EMAIL_TOKEN = "EM"


def filter_campaigns(history: DataFrame, campaigns: Sequence[str] | None) -> DataFrame:
    """Keep history rows whose tactic id carries one of the campaign codes."""
    if campaigns is None:
        return history
    return history.filter(campaign_code("tactic_id").isin(list(campaigns)))


def assignment_projection() -> list[Column]:
    """The population's columns computed from a history row.

    Ids are normalised, group codes trimmed, and other codes kept as stored.
    """
    return [
        campaign_code("tactic_id").alias("campaign"),
        normalize_client_id("raw_client_id").alias("client_id"),
        F.col("tactic_id"),
        F.col("start_date"),
        F.col("end_date"),
        trimmed("test_group").alias("test_group"),
        trimmed("report_group").alias("report_group"),
        F.col("treatment_code"),
        F.col("channel"),
        F.col("strategy_code"),
        F.col("extra1"),
        F.col("extra2"),
        F.col("extra3"),
        cohort_of("start_date").alias("cohort"),
        days_between("end_date", "start_date").alias("window_days"),
    ]


def load_population(history: DataFrame, campaigns: Sequence[str] | None = None, mark: Column | None = None) -> DataFrame:
    """Clean, project and de-duplicate assignment history into the population.

    Rows that differ only in load date or in columns the job does not use
    collapse into one (``distinct`` treats nulls as equal). ``mark`` adds a
    column ``marked``: whether the condition holds for any of these rows.
    """
    require_columns(history, REQUIRED_COLUMNS["tactic_history"], "load_population")
    chosen = filter_campaigns(history, campaigns)
    if mark is None:
        return chosen.select(*assignment_projection()).distinct().select(*POPULATION_COLUMNS)
    marked = chosen.select(*assignment_projection(), F.coalesce(mark, F.lit(False)).alias("marked"))
    return marked.groupBy(*POPULATION_COLUMNS).agg(F.bool_or("marked").alias("marked"))


def is_email(channel: str | Column = "channel") -> Column:
    return contains_token(channel, EMAIL_TOKEN)


def filter_channel(population: DataFrame, token: str = EMAIL_TOKEN) -> DataFrame:
    """Rows whose trimmed channel contains the token; null channels never match."""
    return population.filter(contains_token("channel", token))


def distinct_tactics(population: DataFrame) -> DataFrame:
    """Distinct tactics per campaign, with ``is_email`` = 1 when any row is emailed."""
    return population.groupBy("campaign", "tactic_id").agg(
        F.max(is_email().cast("int")).alias("is_email")
    )


def email_tactics(population: DataFrame) -> DataFrame:
    """Distinct tactic ids that have at least one email assignment."""
    return filter_channel(population).select("tactic_id").distinct()


def profile_population(population: DataFrame) -> DataFrame:
    """Row counts by test group, report group and trimmed channel, plus the email total (0 for a campaign without email).

    One pass over the population: each row is expanded into its four
    (dimension, value) pairs and counted once, with partial aggregation
    before the shuffle.
    """
    def pair(dimension: str, value: Column, keep: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), keep.alias("keep"))

    pairs = F.array(
        pair("test_group", F.col("test_group"), F.lit(True)),
        pair("report_group", F.col("report_group"), F.lit(True)),
        pair("channel", trimmed("channel"), F.lit(True)),
        pair("email", F.lit(None).cast("string"), is_email()),
    )
    return (
        population.select("campaign", F.inline(pairs))
        .groupBy("campaign", "dimension", "value")
        .agg(F.count_if("keep").alias("row_count"))
    )


def pseudonymize_clients(df: DataFrame, column: str = "client_id") -> DataFrame:
    """Replace the client id with the hex MD5 of its UTF-8 text.

    Equal clients keep equal digests, so joins still work on shared data;
    short numeric ids stay guessable, so this is pseudonymisation only.
    """
    return df.withColumn(column, F.md5(F.col(column).cast("string")))


def label_test_control(population: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``arm`` = TEST or CONTROL from the campaign's test-group label roles."""
    roles = labels.filter(F.col("axis") == "test_group").select(
        F.col("campaign").alias("_l_campaign"),
        F.col("code").alias("_l_code"),
        F.col("role").alias("_l_role"),
    ).dropDuplicates(["_l_campaign", "_l_code"])
    joined = population.join(
        roles,
        (population["campaign"] == roles["_l_campaign"]) & (population["test_group"] == roles["_l_code"]),
        "left",
    )
    arm = (
        F.when(F.col("_l_role") == "TREATMENT", F.lit("TEST"))
        .when(F.col("_l_role") == "CONTROL", F.lit("CONTROL"))
    )
    return joined.select(*population.columns, arm.alias("arm"))


def load_fulfillment(history: DataFrame, campaigns: Sequence[str] | None = None) -> DataFrame:
    """Distinct fulfilment records (client, tactic, date, amount) of chosen campaigns."""
    return (
        filter_campaigns(history, campaigns)
        .filter(F.col("extra_date").isNotNull())
        .select(
            normalize_client_id("raw_client_id").alias("client_id"),
            "tactic_id",
            F.col("extra_date").alias("fulfillment_date"),
            "amount",
        )
        .filter(F.col("client_id").isNotNull())
        .distinct()
    )


def scan_partition_years(history: DataFrame, years: Iterable[int], partition_col: str = "event_date") -> DataFrame:
    """Rows whose load partition falls in one of the years.

    Expressed as date ranges on the partition column so that partition
    pruning and Parquet min/max statistics can skip the other years.
    """
    cond = F.lit(False)
    for y in sorted(set(int(y) for y in years)):
        cond = cond | (
            (F.col(partition_col) >= F.lit(f"{y:04d}-01-01").cast("date"))
            & (F.col(partition_col) < F.lit(f"{y + 1:04d}-01-01").cast("date"))
        )
    return history.filter(cond)


# Reference SQL (DuckDB) of the population, used by the tests as an independent oracle.
POPULATION_SQL = """
population AS (
  SELECT DISTINCT
    substr(tactic_id, 8, 3) AS campaign,
    regexp_replace(trim(raw_client_id), '^0+(.)', '\\1') AS client_id,
    tactic_id, start_date, end_date,
    trim(test_group) AS test_group, trim(report_group) AS report_group,
    treatment_code, channel, strategy_code, extra1, extra2, extra3,
    strftime(start_date, '%Y-%m') AS cohort,
    CAST(date_diff('day', start_date, end_date) AS INTEGER) AS window_days
  FROM tactic_history
)"""

LOAD_POPULATION_SQL = f"WITH {POPULATION_SQL} SELECT * FROM population"

EMAIL_POPULATION_SQL = (
    f"WITH {POPULATION_SQL} SELECT * FROM population "
    "WHERE coalesce(contains(trim(channel), 'EM'), false)"
)

DISTINCT_TACTICS_SQL = f"""WITH {POPULATION_SQL}
SELECT campaign, tactic_id,
       CAST(max(CASE WHEN coalesce(contains(trim(channel), 'EM'), false) THEN 1 ELSE 0 END) AS INTEGER) AS is_email
FROM population GROUP BY campaign, tactic_id"""

POPULATION_PROFILE_SQL = f"""WITH {POPULATION_SQL}
SELECT campaign, 'test_group' AS dimension, test_group AS value, count(*) AS row_count FROM population GROUP BY ALL
UNION ALL
SELECT campaign, 'report_group', report_group, count(*) FROM population GROUP BY ALL
UNION ALL
SELECT campaign, 'channel', trim(channel), count(*) FROM population GROUP BY ALL
UNION ALL
SELECT campaign, 'email', NULL, count(*) FILTER (contains(trim(channel), 'EM')) FROM population GROUP BY campaign"""

PSEUDONYMIZED_POPULATION_SQL = f"""WITH {POPULATION_SQL}
SELECT * REPLACE (md5(client_id) AS client_id) FROM population"""

LABEL_TEST_CONTROL_SQL = f"""WITH {POPULATION_SQL},
roles AS (SELECT DISTINCT campaign, code, role FROM group_labels WHERE axis = 'test_group')
SELECT p.*, CASE r.role WHEN 'TREATMENT' THEN 'TEST' WHEN 'CONTROL' THEN 'CONTROL' END AS arm
FROM population p LEFT JOIN roles r ON p.campaign = r.campaign AND p.test_group = r.code"""

FULFILLMENT_EVENTS_SQL = """
SELECT DISTINCT regexp_replace(trim(raw_client_id), '^0+(.)', '\\1') AS client_id, tactic_id,
       extra_date AS fulfillment_date, amount
FROM tactic_history
WHERE extra_date IS NOT NULL AND raw_client_id IS NOT NULL"""

POPULATION_PARTITION_YEARS_SQL = """
SELECT * FROM tactic_history WHERE year(event_date) IN (2024, 2025)"""

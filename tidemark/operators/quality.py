"""Data-quality checks at the job's boundaries and comparison of two runs.

Missing columns stop a job before it starts (``sources.tables``); row-level
rule breaks are counted, not raised, so a run reports its data problems and
still finishes. Each boundary is checked with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import trimmed
from tidemark.schemas import CELL


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _as_rule_rows(one_row: DataFrame, rules: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])
    return one_row.select(F.inline(pairs)).select("rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def population_violations(population: DataFrame, catalog: DataFrame) -> DataFrame:
    codes = catalog.select(trimmed("campaign").alias("_c_campaign")).distinct()
    joined = population.join(codes, trimmed(population["campaign"]) == codes["_c_campaign"], "left")
    c = F.col
    agg = joined.agg(
        _count_if(c("client_id").isNull() | c("tactic_id").isNull() | c("start_date").isNull()).alias("population_null_key"),
        _count_if(c("window_days").isNull() | (c("window_days") <= 0)).alias("population_bad_window"),
        _count_if(c("test_group").isNull() | c("report_group").isNull()).alias("population_null_group"),
        _count_if(c("_c_campaign").isNull()).alias("campaign_not_in_catalog"),
    )
    return _as_rule_rows(
        agg, ["population_null_key", "population_bad_window", "population_null_group", "campaign_not_in_catalog"]
    )


def outcome_violations(transactions: DataFrame) -> DataFrame:
    agg = transactions.agg(
        _count_if(F.col("card_no").isNull() | F.col("txn_date").isNull()).alias("outcome_null_key")
    )
    return _as_rule_rows(agg, ["outcome_null_key"])


def curve_violations(curves: DataFrame) -> DataFrame:
    c = F.col
    agg = curves.agg(
        _count_if((c("success_count") > c("client_count")) | (c("rate") < 0) | (c("rate") > 100)).alias(
            "curve_out_of_bounds"
        )
    )
    return _as_rule_rows(agg, ["curve_out_of_bounds"])


def contract_validation_report(population: DataFrame, catalog: DataFrame, transactions: DataFrame, curves: DataFrame) -> DataFrame:
    """One (rule, violations) row per rule, zero when the rule holds."""
    return population_violations(population, catalog).unionByName(outcome_violations(transactions)).unionByName(
        curve_violations(curves)
    )


RESULT_KEYS = (*CELL, "metric", "day")
RESULT_VALUES = ("window_days", "client_count", "success_count", "rate")


def compare_runs(expected: DataFrame, actual: DataFrame, keys: Sequence[str] = RESULT_KEYS, values: Sequence[str] = RESULT_VALUES) -> DataFrame:
    """Per campaign: row counts of both runs, rows only in one, and mismatched rows.

    Rows match on ``keys`` with nulls equal (a null-safe full outer join);
    matched rows mismatch when any of ``values`` differs, nulls equal.
    """
    e = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys], *[F.col(v).alias(f"_ev_{v}") for v in values], F.lit(1).alias("_in_e"))
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], *[F.col(v).alias(f"_av_{v}") for v in values], F.lit(1).alias("_in_a"))
    cond = None
    for k in keys:
        term = e[f"_e_{k}"].eqNullSafe(a[f"_a_{k}"])
        cond = term if cond is None else cond & term
    j = e.join(a, cond, "full")
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"_ev_{v}").eqNullSafe(F.col(f"_av_{v}"))
    in_e, in_a = F.col("_in_e").isNotNull(), F.col("_in_a").isNotNull()
    return j.groupBy(F.coalesce(F.col("_e_campaign"), F.col("_a_campaign")).alias("campaign")).agg(
        _count_if(in_e).alias("expected_rows"),
        _count_if(in_a).alias("actual_rows"),
        _count_if(in_e & ~in_a).alias("only_expected"),
        _count_if(in_a & ~in_e).alias("only_actual"),
        _count_if(in_e & in_a & differs).alias("mismatched"),
    )

"""Whole runs: compute, store and refresh results for many campaigns at once.

All campaigns are computed in one plan with the campaign as a key, and
results are stored as Parquet tables partitioned by campaign and cohort.
Stored partitions are replaced only where a run recomputes them, so an
interrupted run can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.plans.analysis import Analysis, RunResult
from tidemark.schemas import BREAKDOWN_COLUMNS, BREAKDOWN_SCHEMA, CURVE_COLUMNS, CURVE_SCHEMA
from tidemark.sources.files import write_partitioned
from tidemark.plans.workspace import cut_lineage
from tidemark.sources.tables import Tables


def run_all_campaigns(
    tables: Tables,
    campaigns: Sequence[str] | None = None,
    include_engagement: bool = True,
    out_dir: str | None = None,
) -> RunResult:
    """Curves and channel breakdown of every measured campaign (or of ``campaigns``).

    A campaign without rows, or absent from the catalog, contributes no rows
    and does not affect the others. With ``out_dir`` both outputs are stored
    (curves by campaign and cohort, breakdown by campaign) and the stored
    tables are returned.
    """
    analysis = Analysis(tables, campaigns=campaigns, include_engagement=include_engagement)
    if out_dir is None:
        return analysis.result()
    result = analysis.materialize().result()
    store_curves(result.curves, f"{out_dir}/curves")
    write_partitioned(result.breakdown, f"{out_dir}/breakdown", ("campaign",))
    spark = tables.spark
    return RunResult(read_stored_curves(spark, f"{out_dir}/curves"), read_stored_breakdown(spark, f"{out_dir}/breakdown"))


def run_campaign_analysis(
    tables: Tables, campaign: str, include_engagement: bool = True, out_dir: str | None = None
) -> RunResult:
    """One campaign end to end; an unknown or empty campaign gives empty outputs."""
    return run_all_campaigns(tables, [campaign], include_engagement, out_dir)


def store_curves(curves: DataFrame, path: str, extra: dict[str, F.Column] | None = None) -> None:
    df = curves.withColumns(extra) if extra else curves
    write_partitioned(df, path, ("campaign", "cohort"))


def read_stored_curves(spark, path: str, extra_fields: Sequence[StructField] = ()) -> DataFrame:
    schema = StructType([*CURVE_SCHEMA.fields, *extra_fields])
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col("day").isNotNull()).select(*CURVE_COLUMNS, *[f.name for f in extra_fields])


def read_stored_breakdown(spark, path: str) -> DataFrame:
    return spark.read.schema(BREAKDOWN_SCHEMA).parquet(path).select(*BREAKDOWN_COLUMNS)


def open_cohorts(population: DataFrame, as_of: dt.date) -> DataFrame:
    """(campaign, cohort) pairs with an assignment whose window ends on or after ``as_of``."""
    return (
        population.filter(F.col("end_date") >= F.lit(as_of).cast("date"))
        .select("campaign", "cohort")
        .distinct()
    )


def refresh_active_cohorts(analysis: Analysis, store_path: str, as_of: dt.date, run_date: dt.date | None = None) -> DataFrame:
    """Recompute the still-open cohorts (and cohorts new to the store) in place.

    A cohort is open while any of its assignments' windows ends on or after
    ``as_of``. Its curves are recomputed from all rows and its partitions
    replaced; closed cohorts already stored are kept as they are. Returns the
    refreshed table with each row's ``cohort_status``.
    """
    spark = analysis.spark
    run_date = run_date or dt.date.today()
    stored_cohorts = read_stored_curves(spark, store_path).select("campaign", "cohort").distinct()
    opened = open_cohorts(analysis.population, as_of)
    present = analysis.population.select("campaign", "cohort").distinct()
    new = present.join(stored_cohorts, ["campaign", "cohort"], "left_anti")
    # Resolve the cohorts to replace before writing, so the write does not read the store it replaces.
    targets = cut_lineage(opened.unionByName(new).distinct())
    recomputed = cut_lineage(analysis.limited_to(targets).curves())
    # A cohort without any curve left gets a marker row without a day, which replaces its old rows and is not read.
    emptied = targets.join(recomputed.select("campaign", "cohort").distinct(), ["campaign", "cohort"], "left_anti")
    recomputed = recomputed.unionByName(emptied, allowMissingColumns=True)
    store_curves(recomputed, store_path, {"run_date": F.lit(run_date).cast("date")})
    refreshed = read_stored_curves(spark, store_path)
    status = opened.withColumn("cohort_status", F.lit("OPEN"))
    return refreshed.join(status, ["campaign", "cohort"], "left").select(
        *CURVE_COLUMNS, F.coalesce("cohort_status", F.lit("CLOSED")).alias("cohort_status")
    )


"""Cumulative success curves: one kernel for every metric and cell key.

Input to the kernel is one row per denominator member:
``(cell..., metric, window_days, offset)``, where ``offset`` is the day of
the member's first success counted from its treatment start, or null. The
kernel

1. compacts the rows to counts per (cell, metric, window, offset): the only
   pass over the big input, aggregated partially before its one shuffle;
2. takes per cell the row count and the lower median window (the smallest
   window w with at least half of the cell's known windows <= w; 90 days when
   none is known); a negative median gives the cell no rows;
3. lays out days 0..W and counts, for each day, the members whose offset is
   at most that day. Everything after step 1 works on one row per cell.

Cells with a null key part get no rows. Offsets below 0 or above W never
count, but their rows stay in the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    BREAKDOWN_RATE_DECIMALS,
    CURVE_RATE_DECIMALS,
    DEFAULT_WINDOW_DAYS,
    days_between,
    rate_percent,
    trimmed,
)
from tidemark.schemas import CELL
from tidemark.sources.tables import require_columns


def curve_input(df: DataFrame, metric: str | Column, offset: Column, cell: Sequence[str] = CELL) -> DataFrame:
    """Shape rows for the kernel: cell, metric, window_days, offset."""
    m = F.lit(metric) if isinstance(metric, str) else metric
    return df.select(*cell, m.alias("metric"), F.col("window_days").cast("int").alias("window_days"), offset.cast("int").alias("offset"))


def _lower_median(hist: Column, known: Column) -> Column:
    """Smallest window whose cumulative count reaches half of the known windows.

    ``hist`` is the cell's sorted array of (window_days, n); its length is
    bounded by the number of distinct window lengths, not by the cell's rows.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("int").alias("ans"))

    def step(acc, x):
        cum = acc["cum"] + x["n"]
        ans = F.coalesce(acc["ans"], F.when(cum * 2 >= known, x["window_days"]))
        return F.struct(cum.alias("cum"), ans.alias("ans"))

    return F.aggregate(hist, start, step, lambda acc: acc["ans"])


def cell_totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: row count (``client_count``) and lower median window (``median_window``)."""
    by_window = rows.groupBy(*keys, "window_days").agg(F.sum("n").alias("n"))
    known = F.sum(F.when(F.col("window_days").isNotNull(), F.col("n")))
    hist = F.sort_array(
        F.collect_list(F.when(F.col("window_days").isNotNull(), F.struct("window_days", "n")))
    )
    cells = by_window.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("client_count"), known.alias("_known"), hist.alias("_hist")
    )
    return cells.select(*keys, "client_count", _lower_median(F.col("_hist"), F.col("_known")).alias("median_window"))


def compact_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "window_days", "offset").agg(F.count(F.lit(1)).alias("n"))


def cumulative_curves(
    rows: DataFrame,
    cell: Sequence[str] = CELL,
    window_from: str | None = None,
    default_window: int = DEFAULT_WINDOW_DAYS,
    decimals: int = CURVE_RATE_DECIMALS,
) -> DataFrame:
    """Dense cumulative curves from kernel rows.

    Returns ``cell..., metric, day, window_days, client_count, success_count,
    rate``. ``window_from`` names a key column whose value replaces the median
    window (fixed horizons).

    After the compaction, one more aggregation gathers each cell's window and
    offset histograms (bounded by the number of distinct window lengths and
    day offsets, never by rows); the median, the dense days and each day's
    cumulative count are then array expressions on that one row per cell, so
    the plan has no self-join and the input is computed once.
    """
    keys = [*cell, "metric"]
    require_columns(rows, (*keys, "window_days", "offset"), "curve rows")
    not_null = F.lit(True)
    for c in cell:
        not_null = not_null & F.col(c).isNotNull()
    compact = compact_rows(rows.filter(not_null), keys)
    known = F.sum(F.when(F.col("window_days").isNotNull(), F.col("n")))
    windows = F.sort_array(F.collect_list(F.when(F.col("window_days").isNotNull(), F.struct("window_days", "n"))))
    offsets = F.collect_list(F.when(F.col("offset") >= 0, F.struct("offset", "n")))
    cells = compact.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("client_count"),
        known.alias("_known"),
        windows.alias("_windows"),
        offsets.alias("_offsets"),
    )
    if window_from is None:
        width = F.coalesce(_lower_median(F.col("_windows"), F.col("_known")), F.lit(default_window))
    else:
        width = F.col(window_from).cast("int")
    cells = cells.withColumn("window_days", width.cast("int")).filter(F.col("window_days") >= 0)
    # Offsets beyond the window never count; drop them before the per-day sums.
    cells = cells.withColumn("_offsets", F.filter("_offsets", lambda x: x["offset"] <= F.col("window_days")))
    days = cells.select(*keys, "window_days", "client_count", "_offsets", F.explode(F.sequence(F.lit(0), F.col("window_days"))).alias("day"))
    success = F.aggregate(
        "_offsets", F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["offset"] <= F.col("day"), x["n"]).otherwise(F.lit(0))
    )
    return days.select(
        *cell,
        "metric",
        F.col("day").cast("int").alias("day"),
        "window_days",
        "client_count",
        success.cast("bigint").alias("success_count"),
    ).withColumn("rate", rate_percent("success_count", "client_count", decimals))


def daily_event_counts(df: DataFrame, cell: Sequence[str], day_col: str, flag_col: str = "success_flag") -> DataFrame:
    """Flagged rows per cell and day offset; days without events have no row."""
    return (
        df.filter(F.col(flag_col) == 1)
        .groupBy(*cell, F.col(day_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("first_successes"))
    )


def exact_cell_totals(population: DataFrame, cell: Sequence[str] = CELL) -> DataFrame:
    """Population rows and exact lower median window per cell, null keys grouped."""
    rows = population.select(*cell, F.col("window_days").cast("int").alias("window_days"))
    compact = rows.groupBy(*cell, "window_days").agg(F.count(F.lit(1)).alias("n"))
    return cell_totals(compact, list(cell)).withColumnRenamed("median_window", "window_days")


def approx_cell_windows(population: DataFrame, cell: Sequence[str] = CELL, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median window per cell, in one sketch-based pass.

    ``percentile_approx`` keeps a bounded summary per cell, so the relative rank
    error is at most 1 / ``accuracy`` regardless of cell size.
    """
    return population.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("client_count"),
        F.percentile_approx(F.col("window_days"), 0.5, accuracy).cast("int").alias("window_days"),
    )


def approx_unique_clients(population: DataFrame, cell: Sequence[str] = CELL, lg_config_k: int = 14) -> DataFrame:
    """Row count and a HyperLogLog sketch estimate of distinct clients per cell.

    Each cell keeps one sketch of at most 2^lg_config_k bytes whatever its
    size (relative error about 0.8% at the default); small cells stay in the
    sketch's exact list mode, so their estimate is their true count. Sketches
    merge map-side, so no (cell, client) pairs are shuffled.
    """
    return population.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("client_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_config_k)), F.lit(0))
        .cast("double")
        .alias("unique_clients_estimate"),
    )


def channel_label(channel: str | Column = "channel") -> Column:
    """Trimmed channel, with 'UNKNOWN' for a missing one."""
    return F.coalesce(trimmed(channel), F.lit("UNKNOWN"))


def channel_breakdown(attributed: DataFrame, cell: Sequence[str] = CELL) -> DataFrame:
    """Clients, successes and rate (2 decimals) per cell and channel.

    Successes after the cell's median window count here though not on the
    curve; null key parts form their own groups.
    """
    require_columns(attributed, (*cell, "channel", "success_flag"), "channel breakdown")
    return (
        attributed.groupBy(*cell, channel_label().alias("channel"))
        .agg(F.count(F.lit(1)).alias("client_count"), F.sum("success_flag").cast("bigint").alias("success_count"))
        .withColumn("rate", rate_percent("success_count", "client_count", BREAKDOWN_RATE_DECIMALS))
    )


def offset_when(flag: str, date_col: str, start: str = "start_date") -> Column:
    """Days from treatment start to the event where the flag is set, else null."""
    return F.when(F.col(flag) == 1, days_between(date_col, start))


def curve_sql(rows: str, cell: Sequence[str] = CELL, fixed_window: str | None = None) -> str:
    """Reference SQL (DuckDB) of the curve kernel over a CTE of kernel rows.

    A direct reading of the rules: the lower median by ``quantile_disc``, the
    days by ``range`` and each day's count by a range join, with no running
    sums, so that it checks the Spark kernel independently.
    """
    keys = [*cell, "metric"]
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cell)
    width = fixed_window or "coalesce(quantile_disc(window_days, 0.5), 90)"
    on = " AND ".join(f"r.{k} = d.{k}" for k in keys)
    return f"""
kernel_cells AS (
  SELECT {key_list}, count(*) AS client_count, CAST({width} AS BIGINT) AS w
  FROM {rows} WHERE {not_null} GROUP BY {key_list}
),
dense AS (
  SELECT *, unnest(range(0, w + 1)) AS day FROM kernel_cells WHERE w >= 0
),
curve_counts AS (
  SELECT {", ".join(f"d.{k}" for k in keys)}, d.day, d.w, d.client_count, count(r.offset_days) AS success_count
  FROM dense d LEFT JOIN {rows} r ON {on} AND r.offset_days >= 0 AND r.offset_days <= d.day
  GROUP BY ALL
),
curve_out AS (
  SELECT {key_list}, CAST(day AS INTEGER) AS day, CAST(w AS INTEGER) AS window_days, client_count, success_count,
         round_even(success_count / client_count * 100, 4) AS rate
  FROM curve_counts
)"""

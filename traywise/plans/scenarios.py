"""Tray policy comparison: how tray sizing rules translate projected sales into breads.

A tray value is the projected sales one tray is meant to cover. Each day's
AM and PM trays are sized from that day's projected shift sales, summed into
the analysis weeks per store and compared with reported usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.functions import sql_text as S
from traywise.functions.calendar import ANCHOR, WEEKS
from traywise.operators import inventory as inv
from traywise.plans.table_reports import first_rows

SWEEP_TRAY_VALUES = tuple(range(200, 401, 25))
"""Tray values compared by the sweep: 200 to 400 in steps of 25."""

PREVIEW_COLUMNS = [
    "week", "projected_breads_275", "projected_breads_300", "difference_300_minus_275",
    "actual_usage", "theoretical_usage", "usage_variance", "usage_variance_usd",
]


def daily_tray_sizing(shift_sales: DataFrame, tray_values=inv.TRAY_VALUES) -> DataFrame:
    """Every shift-sales row sized under each tray value (no filter, no deduplication).

    Returns ``store_id, date, tray_value, am_trays, pm_trays, breads``.
    """
    return inv.tray_sizing(
        shift_sales.select("store_id", "date", "am_projected_sales", "pm_projected_sales"), tray_values
    ).select("store_id", "date", "tray_value", "am_trays", "pm_trays", "breads")


def compare_tray_values(shift_sales: DataFrame, weekly_usage: DataFrame,
                        tray_values=inv.TRAY_VALUES, baseline: int = inv.BASELINE_TRAY_VALUE,
                        anchor: str = ANCHOR, weeks: int = WEEKS,
                        item: str | None = BREAD_ITEM, year: int | None = None) -> DataFrame:
    """Weekly what-if comparison of tray policies against reported usage.

    Columns: ``store_id, week``, ``projected_breads_{v}`` per tray value, each
    alternative minus the baseline, the carried usage columns, then
    ``projected_vs_actual_{v}`` and ``projected_vs_theoretical_{v}`` per tray
    value and the two waste columns.
    """
    long = inv.weekly_scenario_breads(shift_sales, tray_values, baseline, anchor, weeks)
    wide = inv.scenario_delta(long, tray_values, baseline)
    joined = inv.join_weekly_usage(wide, inv.bread_usage(weekly_usage, item, year))
    derived = {}
    for v in tray_values:
        b = F.col(f"projected_breads_{v}")
        derived[f"projected_vs_actual_{v}"] = b - F.col("actual_usage")
        derived[f"projected_vs_theoretical_{v}"] = b - F.col("theoretical_usage")
    derived["unused_breads_from_usage_variance"] = F.lit(0.0) - F.col("usage_variance")
    derived["unused_breads_$"] = F.lit(0.0) - F.col("usage_variance_usd")
    out = joined.withColumns(derived)
    head = ["store_id", "week"] + [f"projected_breads_{v}" for v in tray_values] + [
        f"difference_{v}_minus_{baseline}" for v in tray_values if v != baseline]
    return out.select(*head, *inv.WEEKLY_CARRIED, *derived.keys())


def scenario_summary(scenarios: DataFrame) -> DataFrame:
    """Per store: weeks compared, six means and the total cost of unused bread."""
    means = [
        "projected_breads_275", "projected_breads_300", "difference_300_minus_275",
        "projected_vs_theoretical_275", "projected_vs_theoretical_300",
        "unused_breads_from_usage_variance",
    ]
    return scenarios.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        *[F.avg(c).cast("double").alias(f"avg_{c}") for c in means],
        inv.sum_or_zero("unused_breads_$").alias("total_unused_cost"),
    )


def scenario_first_periods(scenarios: DataFrame, n: int = 10, cols=PREVIEW_COLUMNS) -> DataFrame:
    """Each store's first ``n`` compared weeks (by week, year nulls last, file).

    Rows tied on week, year and file are ordered by their shown figures, so
    the preview is the same on every run. The limit is the feature: a
    fixed-size preview per store. The window only sees the store's weekly
    comparison rows, a few dozen per store.
    """
    ties = ["actual_usage", "theoretical_usage", "usage_variance", "usage_variance_usd",
            "projected_breads_275", "projected_breads_300"]
    return first_rows(scenarios, ["week", "year", "file", *ties], n).select("store_id", "position", *cols)


def tray_value_sweep(shift_sales: DataFrame, weekly_usage: DataFrame,
                     tray_values=SWEEP_TRAY_VALUES, anchor: str = ANCHOR, weeks: int = WEEKS,
                     item: str | None = BREAD_ITEM) -> DataFrame:
    """Per store and tray value, how far weekly projected breads fall from theoretical usage.

    Returns ``store_id, tray_value, weeks, mean_gap, mean_abs_gap``; the means
    skip rows with null theoretical usage.
    """
    long = inv.weekly_scenario_breads(shift_sales, tray_values, tray_values[0], anchor, weeks)
    usage = inv.bread_usage(weekly_usage, item).select("store_id", "week", "theoretical_usage")
    gap = F.col("projected_breads") - F.col("theoretical_usage")
    return long.join(usage, ["store_id", "week"]).groupBy("store_id", "tray_value").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
    )


def best_tray_value(sweep: DataFrame) -> DataFrame:
    """Per store, the tray value with the smallest mean absolute gap (ties: smaller value).

    Stores without any defined gap are absent.
    """
    picked = F.min_by(F.struct("tray_value", "weeks", "mean_gap", "mean_abs_gap"),
                      F.struct("mean_abs_gap", "tray_value"))
    return (
        sweep.filter(F.col("mean_abs_gap").isNotNull())
        .groupBy("store_id").agg(picked.alias("b"))
        .select("store_id", "b.tray_value", "b.weeks", "b.mean_gap", "b.mean_abs_gap")
    )


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the queries above return, over tables registered as
# views under their names; used to test the Spark plans.

def _sized_sql(tray_values) -> str:
    values = ", ".join(f"({v})" for v in tray_values)
    return f"""
    SELECT s.store_id, s.date, v.tray_value,
           CAST(ceil((s.am_projected_sales / v.tray_value) * 1.0) AS BIGINT) AS am_trays,
           CAST(ceil((s.pm_projected_sales / v.tray_value) * 0.5) AS BIGINT) AS pm_trays
    FROM shift_sales s, (VALUES {values}) AS v(tray_value)
    """


def _weekly_long_sql(tray_values, baseline) -> str:
    return f"""
    WITH sized AS ({_sized_sql(tray_values)}),
    weekly AS (
        SELECT store_id, {S.week_index()} AS week, tray_value,
               CAST(coalesce(sum(12 * (am_trays + pm_trays)), 0) AS BIGINT) AS projected_breads
        FROM sized WHERE {S.in_horizon()} GROUP BY 1, 2, 3
    )
    SELECT store_id, week, CAST(tray_value AS INTEGER) AS tray_value, projected_breads,
           projected_breads - max(CASE WHEN tray_value = {baseline} THEN projected_breads END)
               OVER (PARTITION BY store_id, week) AS minus_baseline
    FROM weekly
    """


DAILY_TRAY_SIZING_SQL = f"""
WITH sized AS ({_sized_sql((275, 300))})
SELECT store_id, date, CAST(tray_value AS INTEGER) AS tray_value, am_trays, pm_trays,
       12 * (am_trays + pm_trays) AS breads
FROM sized
"""

WEEKLY_SCENARIO_BREADS_SQL = _weekly_long_sql((275, 300), 275)

_COMPARE_BASE = f"""
WITH long AS ({_weekly_long_sql((275, 300), 275)}),
wide AS (
    SELECT store_id, week,
           max(CASE WHEN tray_value = 275 THEN projected_breads END) AS projected_breads_275,
           max(CASE WHEN tray_value = 300 THEN projected_breads END) AS projected_breads_300
    FROM long GROUP BY 1, 2
),
cmp AS (
    SELECT w.store_id, w.week, w.projected_breads_275, w.projected_breads_300,
           w.projected_breads_300 - w.projected_breads_275 AS difference_300_minus_275,
           u.actual_usage, u.theoretical_usage, u.adjusted_sales, u.usage_variance,
           u.usage_variance_usd, u.actual_upk, u.avg_upk, u.upk_variance, u.actual_cogs_pct,
           u.theoretical_cogs_pct, u.cogs_pct_variance, u.year, u.file,
           w.projected_breads_275 - u.actual_usage AS projected_vs_actual_275,
           w.projected_breads_275 - u.theoretical_usage AS projected_vs_theoretical_275,
           w.projected_breads_300 - u.actual_usage AS projected_vs_actual_300,
           w.projected_breads_300 - u.theoretical_usage AS projected_vs_theoretical_300,
           0.0 - u.usage_variance AS unused_breads_from_usage_variance,
           0.0 - u.usage_variance_usd AS "unused_breads_$"
    FROM wide w JOIN weekly_usage u ON w.store_id = u.store_id AND w.week = u.week
    WHERE u.item = 'French Bread 32 ct'
)
"""

COMPARE_TRAY_VALUES_SQL = _COMPARE_BASE + "SELECT * FROM cmp"

SCENARIO_SUMMARY_SQL = _COMPARE_BASE + """
SELECT store_id, count(*) AS weeks,
       avg(projected_breads_275) AS avg_projected_breads_275,
       avg(projected_breads_300) AS avg_projected_breads_300,
       avg(difference_300_minus_275) AS avg_difference_300_minus_275,
       avg(projected_vs_theoretical_275) AS avg_projected_vs_theoretical_275,
       avg(projected_vs_theoretical_300) AS avg_projected_vs_theoretical_300,
       avg(unused_breads_from_usage_variance) AS avg_unused_breads_from_usage_variance,
       coalesce(sum("unused_breads_$"), 0) AS total_unused_cost
FROM cmp GROUP BY store_id
"""

SCENARIO_FIRST_PERIODS_SQL = _COMPARE_BASE + """
SELECT * FROM (
    SELECT store_id,
           CAST(row_number() OVER (PARTITION BY store_id
                ORDER BY week NULLS LAST, year NULLS LAST, file NULLS LAST, actual_usage NULLS LAST,
                         theoretical_usage NULLS LAST, usage_variance NULLS LAST,
                         usage_variance_usd NULLS LAST, projected_breads_275 NULLS LAST,
                         projected_breads_300 NULLS LAST) AS INTEGER) AS position,
           week, projected_breads_275, projected_breads_300, difference_300_minus_275,
           actual_usage, theoretical_usage, usage_variance, usage_variance_usd
    FROM cmp
) WHERE position <= 10
"""

_SWEEP_BASE = f"""
WITH long AS ({_weekly_long_sql(SWEEP_TRAY_VALUES, SWEEP_TRAY_VALUES[0])}),
sweep AS (
    SELECT l.store_id, l.tray_value, count(*) AS weeks,
           avg(l.projected_breads - u.theoretical_usage) AS mean_gap,
           avg(abs(l.projected_breads - u.theoretical_usage)) AS mean_abs_gap
    FROM long l JOIN weekly_usage u ON l.store_id = u.store_id AND l.week = u.week
    WHERE u.item = 'French Bread 32 ct'
    GROUP BY 1, 2
)
"""

TRAY_VALUE_SWEEP_SQL = _SWEEP_BASE + "SELECT * FROM sweep"

BEST_TRAY_VALUE_SQL = _SWEEP_BASE + """
SELECT store_id, tray_value, weeks, mean_gap, mean_abs_gap FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY mean_abs_gap, tray_value) AS rn
    FROM sweep WHERE mean_abs_gap IS NOT NULL
) WHERE rn = 1
"""

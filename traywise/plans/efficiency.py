"""Projection efficiency: each store's weekly tray plan against reported bread usage.

``projection_efficiency`` is the flagship comparison: for every store and
analysis week, how far the written tray plan was from actual and theoretical
usage, what the gap cost, and how a per-store calibration of trays to usage
performs. The report functions summarise its rows per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.functions import sql_text as S
from traywise.functions.calendar import ANCHOR, WEEKS
from traywise.operators import inventory as inv

EFFICIENCY_COLUMNS = (
    ["store_id", "week", "projected_am", "projected_pm", "projected_total", "total_sales"]
    + inv.WEEKLY_CARRIED
    + [
        "projected_breads",
        "projected_vs_actual_usage",
        "projected_vs_theoretical_usage",
        "projected_vs_actual_usage_$",
        "unused_breads_from_usage_variance",
        "unused_breads_$",
        "projected_unused_breads_vs_theoretical",
        "projected_unused_gap",
        "actual_per_projected_unit",
        "theoretical_per_projected_unit",
        "usage_variance_per_projected_unit",
        "projected_as_theoretical_usage",
        "projected_vs_theoretical_error",
        "projected_vs_actual_error",
    ]
)

# The eight columns whose pairwise correlations are reported.
CORRELATION_COLUMNS = [
    "projected_total",
    "projected_breads",
    "actual_usage",
    "theoretical_usage",
    "usage_variance",
    "usage_variance_usd",
    "unused_breads_from_usage_variance",
    "unused_breads_$",
]


def projection_efficiency(daily_sales: DataFrame, weekly_usage: DataFrame, anchor: str = ANCHOR,
                          weeks: int = WEEKS, item: str | None = BREAD_ITEM,
                          year: int | None = None) -> DataFrame:
    """Weekly plan against usage, one row per store-week and matching usage record.

    Daily rows inside the horizon are summed per store and week first, then
    inner-joined on store and week with the item's usage records (the year is
    ignored unless ``year`` is given, so repeated reports fan out). Then the
    gap, cost, waste, per-tray and calibration columns are derived.
    """
    rollup = inv.plan_rollup(daily_sales, anchor, weeks)
    joined = inv.join_weekly_usage(rollup, inv.bread_usage(weekly_usage, item, year))
    out = inv.calibrate_projection(inv.per_tray_ratios(inv.unused_stock(inv.gap_cost(inv.usage_gaps(joined)))))
    return out.select(*EFFICIENCY_COLUMNS)


def store_projection_scale(efficiency: DataFrame) -> DataFrame:
    """Per store, the mean weekly theoretical-usage-per-tray ratio and the weeks behind it.

    Returns ``store_id, weeks, scale``.
    """
    return efficiency.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.try_divide(F.col("theoretical_usage"), F.col("projected_total"))).alias("scale"))


def store_waste_cost(efficiency: DataFrame) -> DataFrame:
    """Per store, waste in breads and dollars and the cost of the plan's gap to actual usage.

    Returns ``store_id, weeks, unused_breads, unused_cost, gap_cost``.
    """
    return efficiency.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        inv.sum_or_zero("unused_breads_from_usage_variance").alias("unused_breads"),
        inv.sum_or_zero("unused_breads_$").alias("unused_cost"),
        inv.sum_or_zero("projected_vs_actual_usage_$").alias("gap_cost"),
    )


def efficiency_summary(efficiency: DataFrame) -> DataFrame:
    """Per store, the weeks compared and eight headline means (nulls skipped)."""
    means = [
        "projected_breads", "actual_usage", "unused_breads_from_usage_variance", "unused_breads_$",
        "projected_vs_actual_usage", "projected_vs_theoretical_usage", "actual_per_projected_unit",
        "theoretical_per_projected_unit",
    ]
    return efficiency.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("weeks"), *[F.avg(c).alias(f"avg_{c}") for c in means])


def correlation_matrix(df: DataFrame, cols: list[str] = CORRELATION_COLUMNS,
                       keys: list[str] | tuple = ("store_id",)) -> DataFrame:
    """Per key, Pearson correlation of every ordered pair of ``cols``.

    Each pair uses the rows where both are non-null; the result is null with
    fewer than two such rows or when either side is constant there. Every row
    becomes one row per unordered pair, so three of Spark's numerically stable
    moments serve all pairs; both orders of a pair share one value, so the matrix
    is exactly symmetric.

    Returns ``*keys, col_a, col_b, corr``.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(a).cast("double").alias("_x"), F.col(b).cast("double").alias("_y"))
                      for i, a in enumerate(cols) for b in cols[i:]])
    moments = df.select(*keys, F.inline(pairs)).groupBy(*keys, "col_a", "col_b").agg(
        F.regr_sxx("_y", "_x").alias("xx"), F.regr_syy("_y", "_x").alias("yy"), F.regr_sxy("_y", "_x").alias("xy"))
    same = F.col("col_a") == F.col("col_b")
    ratio = F.when(same, F.lit(1.0)).otherwise(F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy"))))
    # Rounding can push |r| a hair past 1; greatest/least skip nulls, so clamp only values.
    value = F.when((F.col("xx") > 0) & (F.col("yy") > 0) & ratio.isNotNull(),
                   F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0)))
    order = F.struct("col_a", "col_b")
    swapped = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))
    both = F.when(same, F.array(order)).otherwise(F.array(order, swapped))
    return moments.select(*keys, value.alias("corr"), F.inline(both)).select(*keys, "col_a", "col_b", "corr")


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the queries above return, over tables registered as
# views under their names; used to test the Spark plans.

_EFF_BASE = f"""
WITH rollup AS (
    SELECT store_id, {S.week_index()} AS week,
           coalesce(sum(bread_am_projection), 0) AS projected_am,
           coalesce(sum(bread_pm_projection), 0) AS projected_pm,
           coalesce(sum(bread_total_projection), 0) AS projected_total,
           coalesce(sum(total_sales), 0) AS total_sales
    FROM daily_sales WHERE {S.in_horizon()}
    GROUP BY 1, 2
), joined AS (
    SELECT r.*, w.actual_usage, w.theoretical_usage, w.adjusted_sales, w.usage_variance,
           w.usage_variance_usd, w.actual_upk, w.avg_upk, w.upk_variance, w.actual_cogs_pct,
           w.theoretical_cogs_pct, w.cogs_pct_variance, w.year, w.file,
           r.projected_total * 12 AS projected_breads
    FROM rollup r JOIN weekly_usage w ON r.store_id = w.store_id AND r.week = w.week
    WHERE w.item = 'French Bread 32 ct'
), derived AS (
    SELECT *,
           projected_breads - actual_usage AS projected_vs_actual_usage,
           projected_breads - theoretical_usage AS projected_vs_theoretical_usage,
           (projected_breads - actual_usage) * usage_variance_usd / nullif(usage_variance, 0)
               AS "projected_vs_actual_usage_$",
           0.0 - usage_variance AS unused_breads_from_usage_variance,
           0.0 - usage_variance_usd AS "unused_breads_$",
           projected_breads - theoretical_usage AS projected_unused_breads_vs_theoretical,
           (projected_breads - theoretical_usage) - (0.0 - usage_variance) AS projected_unused_gap,
           actual_usage / nullif(projected_total, 0) AS actual_per_projected_unit,
           theoretical_usage / nullif(projected_total, 0) AS theoretical_per_projected_unit,
           usage_variance / nullif(projected_total, 0) AS usage_variance_per_projected_unit,
           projected_total * avg(theoretical_usage / nullif(projected_total, 0))
               OVER (PARTITION BY store_id) AS projected_as_theoretical_usage
    FROM joined
)
"""

PROJECTION_EFFICIENCY_SQL = _EFF_BASE + """
SELECT store_id, week, projected_am, projected_pm, projected_total, total_sales,
       actual_usage, theoretical_usage, adjusted_sales, usage_variance, usage_variance_usd,
       actual_upk, avg_upk, upk_variance, actual_cogs_pct, theoretical_cogs_pct, cogs_pct_variance,
       year, file, projected_breads, projected_vs_actual_usage, projected_vs_theoretical_usage,
       "projected_vs_actual_usage_$", unused_breads_from_usage_variance, "unused_breads_$",
       projected_unused_breads_vs_theoretical, projected_unused_gap, actual_per_projected_unit,
       theoretical_per_projected_unit, usage_variance_per_projected_unit,
       projected_as_theoretical_usage,
       projected_as_theoretical_usage - theoretical_usage AS projected_vs_theoretical_error,
       projected_as_theoretical_usage - actual_usage AS projected_vs_actual_error
FROM derived
"""

STORE_PROJECTION_SCALE_SQL = _EFF_BASE + """
SELECT store_id, count(*) AS weeks, avg(theoretical_usage / nullif(projected_total, 0)) AS scale
FROM derived GROUP BY store_id
"""

STORE_WASTE_COST_SQL = _EFF_BASE + """
SELECT store_id, count(*) AS weeks,
       coalesce(sum(unused_breads_from_usage_variance), 0) AS unused_breads,
       coalesce(sum("unused_breads_$"), 0) AS unused_cost,
       coalesce(sum("projected_vs_actual_usage_$"), 0) AS gap_cost
FROM derived GROUP BY store_id
"""

_CORR_VALUES = ", ".join(f"('{c}', \"{c}\")" for c in CORRELATION_COLUMNS)

CORRELATION_MATRIX_SQL = _EFF_BASE + f"""
, numbered AS (SELECT row_number() OVER () AS rid, * FROM derived),
long AS (
    SELECT n.store_id, n.rid, v.name, v.value
    FROM numbered n, LATERAL (VALUES {_CORR_VALUES}) AS v(name, value)
)
SELECT a.store_id, a.name AS col_a, b.name AS col_b,
       CASE WHEN count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) < 2 THEN NULL
            WHEN var_pop(a.value) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) = 0 THEN NULL
            WHEN var_pop(b.value) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) = 0 THEN NULL
            ELSE corr(a.value, b.value) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL)
       END AS corr
FROM long a JOIN long b ON a.store_id = b.store_id AND a.rid = b.rid
GROUP BY 1, 2, 3
"""


def estimate_daily_usage(daily_sales: DataFrame, weekly_usage: DataFrame, anchor: str = ANCHOR,
                         weeks: int = WEEKS, item: str | None = BREAD_ITEM,
                         year: int | None = None) -> DataFrame:
    """Daily bread use estimated from weekly reports, as training input for the demand model.

    Exact repeated daily rows are dropped. Each store-week's reported actual
    usage (the mean over its usage records, when a week was reported twice) is
    spread over the week's daily rows in proportion to their sales; a week
    without sales is spread evenly. Reports of other years than the anchor's (or
    ``year``) do not count. Weeks without a usage record give no rows.
    The label is a function of sales, so errors measured on it flatter a model.

    Two aggregates (week sales per store, usage per store-week) are joined
    back to the daily rows on store and week.

    Returns ``store_id, date, total_sales, bread_used_est``.
    """
    daily = inv.bucket_weeks(daily_sales.select("store_id", "date", "total_sales").distinct(), anchor, weeks)
    usage = inv.bread_usage(weekly_usage, item, year or int(anchor[:4])).groupBy("store_id", "week").agg(
        F.avg("actual_usage").alias("week_usage"))
    totals = daily.groupBy("store_id", "week").agg(
        F.sum("total_sales").alias("week_sales"), F.count(F.lit(1)).alias("days"))
    joined = daily.join(totals, ["store_id", "week"]).join(usage, ["store_id", "week"])
    share = F.coalesce(F.try_divide(F.col("total_sales"), F.col("week_sales")), F.lit(1.0) / F.col("days"))
    return joined.select("store_id", "date", "total_sales",
                         (F.col("week_usage") * share).alias("bread_used_est"))


ESTIMATE_DAILY_USAGE_SQL = f"""
WITH daily AS (
    SELECT DISTINCT store_id, date, total_sales FROM daily_sales WHERE {S.in_horizon()}
), weekly AS (
    SELECT store_id, {S.week_index()} AS week, date, total_sales FROM daily
), totals AS (
    SELECT store_id, week, sum(total_sales) AS week_sales, count(*) AS days FROM weekly GROUP BY 1, 2
), usage AS (
    SELECT store_id, week, avg(actual_usage) AS week_usage FROM weekly_usage
    WHERE item = 'French Bread 32 ct' AND year = 2025 GROUP BY 1, 2
)
SELECT d.store_id, d.date, d.total_sales,
       u.week_usage * coalesce(d.total_sales / nullif(t.week_sales, 0), 1.0 / t.days) AS bread_used_est
FROM weekly d JOIN totals t ON t.store_id = d.store_id AND t.week = d.week
JOIN usage u ON u.store_id = d.store_id AND u.week = d.week
"""

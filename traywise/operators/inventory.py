"""Plan against usage: weekly rollups, the weekly join, gap and waste metrics, tray sizing.

Daily rows are reduced to one row per store and week *before* any join
(hash aggregation with map-side partial sums), so the joins and windows below
only see the small weekly tables. Divisions use ``try_divide``: a zero
divisor gives null, which means skip, instead of an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.functions.calendar import ANCHOR, WEEKS, horizon_filter, week_index
from traywise.schemas import METRIC_COLUMNS

BREADS_PER_TRAY = 12
TRAY_VALUES = (275, 300)
BASELINE_TRAY_VALUE = 275
AM_SHARE = 1.0
PM_SHARE = 0.5

# weekly_usage columns carried into the comparison tables, after store_id and week.
WEEKLY_CARRIED = METRIC_COLUMNS + ["year", "file"]


def bucket_weeks(df: DataFrame, anchor: str = ANCHOR, weeks: int = WEEKS,
                 date_col: str = "date") -> DataFrame:
    """Keep the analysis horizon and add its 1-based ``week``."""
    return horizon_filter(df, anchor, weeks, date_col).withColumn("week", week_index(date_col, anchor))


def sum_or_zero(c: str, zero: float | int = 0.0) -> Column:
    """Sum with nulls skipped; ``zero`` when every value is null."""
    return F.coalesce(F.sum(c), F.lit(zero))


def weekly_rollup(daily: DataFrame, sums: dict[str, str], keys: list[str] | tuple = ("store_id",)) -> DataFrame:
    """Per key and week, sums of daily columns (``{output: input}``).

    Nulls are skipped and an all-null week sums to 0. Every row counts, exact
    repeats included, and partial weeks stay.
    """
    return daily.groupBy(*keys, "week").agg(*[sum_or_zero(src).alias(out) for out, src in sums.items()])


def plan_rollup(daily_sales: DataFrame, anchor: str = ANCHOR, weeks: int = WEEKS) -> DataFrame:
    """Each store's daily tray plan and sales summed into the analysis weeks.

    ``projected_total`` is summed by itself and can differ from AM + PM.

    Returns ``store_id, week, projected_am, projected_pm, projected_total, total_sales``.
    """
    daily = bucket_weeks(daily_sales.select(
        "store_id", "date", "bread_am_projection", "bread_pm_projection",
        "bread_total_projection", "total_sales"), anchor, weeks)
    return weekly_rollup(daily, {
        "projected_am": "bread_am_projection",
        "projected_pm": "bread_pm_projection",
        "projected_total": "bread_total_projection",
        "total_sales": "total_sales",
    })


def bread_usage(weekly_usage: DataFrame, item: str | None = BREAD_ITEM,
                year: int | None = None) -> DataFrame:
    """Weekly usage records of one item (all items when ``None``), optionally one year."""
    df = weekly_usage
    if item is not None:
        df = df.filter(F.col("item") == F.lit(item))
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    return df


def join_weekly_usage(rollup: DataFrame, weekly: DataFrame) -> DataFrame:
    """Inner join on store and week; the year is ignored unless filtered before.

    Two reports for one week (or the same week of another year) give two rows:
    that fan-out is kept on purpose, as reported data.
    """
    return rollup.join(weekly.select("store_id", "week", *WEEKLY_CARRIED), ["store_id", "week"], "inner")


def usage_gaps(df: DataFrame, breads_per_tray: int = BREADS_PER_TRAY) -> DataFrame:
    """Projected trays in breads, and their gaps to actual and theoretical usage."""
    breads = F.col("projected_total") * F.lit(breads_per_tray)
    return df.withColumns({
        "projected_breads": breads,
        "projected_vs_actual_usage": breads - F.col("actual_usage"),
        "projected_vs_theoretical_usage": breads - F.col("theoretical_usage"),
    })


def gap_cost(df: DataFrame) -> DataFrame:
    """Price the gap to actual usage at the unit cost implied by the variance columns."""
    return df.withColumn(
        "projected_vs_actual_usage_$",
        F.try_divide(F.col("projected_vs_actual_usage") * F.col("usage_variance_usd"), F.col("usage_variance")))


def unused_stock(df: DataFrame) -> DataFrame:
    """Waste is the negated usage variance (breads and dollars), never clamped at zero."""
    unused = F.lit(0.0) - F.col("usage_variance")
    return df.withColumns({
        "unused_breads_from_usage_variance": unused,
        "unused_breads_$": F.lit(0.0) - F.col("usage_variance_usd"),
        "projected_unused_breads_vs_theoretical": F.col("projected_breads") - F.col("theoretical_usage"),
    }).withColumn(
        "projected_unused_gap",
        F.col("projected_unused_breads_vs_theoretical") - F.col("unused_breads_from_usage_variance"))


def per_tray_ratios(df: DataFrame) -> DataFrame:
    """Actual usage, theoretical usage and variance per projected tray (null for 0 trays)."""
    t = F.col("projected_total")
    return df.withColumns({
        "actual_per_projected_unit": F.try_divide(F.col("actual_usage"), t),
        "theoretical_per_projected_unit": F.try_divide(F.col("theoretical_usage"), t),
        "usage_variance_per_projected_unit": F.try_divide(F.col("usage_variance"), t),
    })


def calibrate_projection(df: DataFrame, keys: list[str] | tuple = ("store_id",)) -> DataFrame:
    """Rescale trays to theoretical usage with each store's mean weekly ratio.

    The scale is the mean of the weekly theoretical-per-tray ratios (not total
    usage over total trays); undefined ratios are skipped. A window over the
    store is enough: the table is already one row per store-week report.
    """
    scale = F.avg("theoretical_per_projected_unit").over(Window.partitionBy(*keys))
    projected = F.col("projected_total") * scale
    return df.withColumn("projected_as_theoretical_usage", projected).withColumns({
        "projected_vs_theoretical_error": F.col("projected_as_theoretical_usage") - F.col("theoretical_usage"),
        "projected_vs_actual_error": F.col("projected_as_theoretical_usage") - F.col("actual_usage"),
    })


def trays_needed(sales: Column, tray_value: Column, share: float) -> Column:
    """Trays for one shift: ``ceil((sales / tray_value) * share)``, null for null sales."""
    return F.ceil((sales / tray_value) * F.lit(float(share)))


def tray_sizing(shift_sales: DataFrame, tray_values=TRAY_VALUES, am_share: float = AM_SHARE,
                pm_share: float = PM_SHARE, breads_per_tray: int = BREADS_PER_TRAY) -> DataFrame:
    """Each day's AM and PM trays under every tray value, in long form.

    Trays are rounded up per shift and day; breads are (AM + PM trays) x 12,
    null if either shift is null. The tray values are a short literal array
    exploded per row, so no join is needed to expand the scenarios.

    Returns the input columns plus ``tray_value, am_trays, pm_trays, breads``.
    """
    values = F.array(*[F.lit(int(v)) for v in tray_values])
    expanded = shift_sales.withColumn("tray_value", F.explode(values))
    v = F.col("tray_value").cast("double")
    return expanded.withColumns({
        "am_trays": trays_needed(F.col("am_projected_sales"), v, am_share),
        "pm_trays": trays_needed(F.col("pm_projected_sales"), v, pm_share),
    }).withColumn("breads", (F.col("am_trays") + F.col("pm_trays")) * F.lit(breads_per_tray))


def weekly_scenario_breads(shift_sales: DataFrame, tray_values=TRAY_VALUES,
                           baseline: int = BASELINE_TRAY_VALUE, anchor: str = ANCHOR,
                           weeks: int = WEEKS) -> DataFrame:
    """Weekly projected breads per store and tray value, with the change against the baseline.

    Returns ``store_id, week, tray_value, projected_breads, minus_baseline``.
    """
    daily = bucket_weeks(shift_sales.select("store_id", "date", "am_projected_sales", "pm_projected_sales"),
                         anchor, weeks)
    sized = tray_sizing(daily, tray_values)
    weekly = sized.groupBy("store_id", "week", "tray_value").agg(
        sum_or_zero("breads", 0).alias("projected_breads"))
    base = F.max(F.when(F.col("tray_value") == F.lit(baseline), F.col("projected_breads"))).over(
        Window.partitionBy("store_id", "week"))
    return weekly.withColumn("minus_baseline", F.col("projected_breads") - base).select(
        "store_id", "week", "tray_value", "projected_breads", "minus_baseline")


def scenario_delta(weekly_long: DataFrame, tray_values=TRAY_VALUES,
                   baseline: int = BASELINE_TRAY_VALUE) -> DataFrame:
    """Wide form: one ``projected_breads_{v}`` column per tray value and each
    alternative minus the baseline as ``difference_{v}_minus_{baseline}``."""
    wide = weekly_long.groupBy("store_id", "week").pivot("tray_value", list(tray_values)).agg(
        F.first("projected_breads"))
    for v in tray_values:
        wide = wide.withColumnRenamed(str(v), f"projected_breads_{v}")
    for v in tray_values:
        if v != baseline:
            wide = wide.withColumn(f"difference_{v}_minus_{baseline}",
                                   F.col(f"projected_breads_{v}") - F.col(f"projected_breads_{baseline}"))
    return wide

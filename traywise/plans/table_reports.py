"""Profiles of the exported daily sales and weekly usage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.functions import sql_text as S
from traywise.operators.inventory import plan_rollup
from traywise.schemas import METRIC_COLUMNS, PLAN_COLUMNS


def daily_coverage_profile(daily_sales: DataFrame) -> DataFrame:
    """Per store: rows (repeats included), first and last date, and rows with a tray plan."""
    return daily_sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count("bread_total_projection").alias("days_with_plan"))


def duplicate_weekly_reports(weekly_usage: DataFrame, item: str = BREAD_ITEM) -> DataFrame:
    """Store weeks carried by more than one usage record of the item, whatever the year.

    These are the weeks where the joins on store and week fan out.

    Returns ``store_id, week, n_records, n_files, years`` (distinct non-null years, ascending).
    """
    weekly = weekly_usage.filter((F.col("item") == F.lit(item)) & F.col("week").isNotNull())
    return (
        weekly.groupBy("store_id", "week")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("file").alias("n_files"),
             F.array_sort(F.collect_set("year")).alias("years"))
        .filter(F.col("n_records") > 1)
    )


weekly_plan_rollup = plan_rollup


def first_rows(table: DataFrame, order: list[str], n: int = 10, keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """The first ``n`` rows of each key in ascending ``order``, nulls last, numbered by ``position`` from 1.

    Spark keeps only the first ``n`` rows of a key in every task before it shuffles, so a key with
    most of the rows costs no more than others. The limit is the feature: a preview of fixed size.
    """
    by = Window.partitionBy(*keys).orderBy(*(F.col(c).asc_nulls_last() for c in order))
    return table.withColumn("position", F.row_number().over(by)).filter(F.col("position") <= n)


def daily_sales_first_days(daily_sales: DataFrame, n: int = 10) -> DataFrame:
    """Each store's first rows of the daily sales table by date; repeated rows each take a position."""
    columns = ["date", "total_sales", "sheet", *PLAN_COLUMNS]
    return first_rows(daily_sales, columns, n).select("store_id", "position", *columns)


def weekly_usage_first_reports(weekly_usage: DataFrame, n: int = 10, item: str = BREAD_ITEM) -> DataFrame:
    """Each store's first usage records of an item by report year and week; records without a year come last."""
    records = weekly_usage.filter(F.col("item") == F.lit(item))
    return first_rows(records, ["year", "week", "file", *METRIC_COLUMNS], n).select(
        "store_id", "position", *METRIC_COLUMNS, "week", "year", "file")


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the queries above return, over tables registered as
# views under their names; used to test the Spark plans.

DAILY_COVERAGE_PROFILE_SQL = """
SELECT store_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(bread_total_projection) AS days_with_plan
FROM daily_sales GROUP BY store_id
"""

DUPLICATE_WEEKLY_REPORTS_SQL = """
SELECT store_id, week, count(*) AS n_records, count(DISTINCT file) AS n_files,
       list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))) AS years
FROM weekly_usage WHERE item = 'French Bread 32 ct' AND week IS NOT NULL
GROUP BY store_id, week HAVING count(*) > 1
"""

WEEKLY_PLAN_ROLLUP_SQL = f"""
SELECT store_id, {S.week_index()} AS week,
       coalesce(sum(bread_am_projection), 0) AS projected_am,
       coalesce(sum(bread_pm_projection), 0) AS projected_pm,
       coalesce(sum(bread_total_projection), 0) AS projected_total,
       coalesce(sum(total_sales), 0) AS total_sales
FROM daily_sales WHERE {S.in_horizon()}
GROUP BY 1, 2
"""

CSV_ROUND_TRIP_WEEKLY_USAGE_SQL = """
SELECT store_id, item, actual_usage, theoretical_usage, adjusted_sales, usage_variance,
       usage_variance_usd, actual_upk, avg_upk, upk_variance, actual_cogs_pct,
       theoretical_cogs_pct, cogs_pct_variance, week, year, file
FROM weekly_usage
"""

_FIRST_ROWS = "SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY {order}) AS position, {columns} FROM {table}"
_SALES = ["date", "total_sales", "sheet", *PLAN_COLUMNS]

DAILY_SALES_FIRST_DAYS_SQL = _FIRST_ROWS.format(
    order=", ".join(f"{c} NULLS LAST" for c in _SALES), columns=", ".join(_SALES), table="daily_sales") + " QUALIFY position <= 10"

WEEKLY_USAGE_FIRST_REPORTS_SQL = _FIRST_ROWS.format(
    order=", ".join(f"{c} NULLS LAST" for c in ["year", "week", "file", *METRIC_COLUMNS]),
    columns=", ".join([*METRIC_COLUMNS, "week", "year", "file"]),
    table="weekly_usage WHERE item = 'French Bread 32 ct'") + " QUALIFY position <= 10"

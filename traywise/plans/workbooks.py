"""Workbook pipelines: cells to daily sales and weekly usage tables, audit and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.functions import parsing as P
from traywise.functions import sql_text as S
from traywise.operators import projection_layout as PL
from traywise.operators import usage_layout as UL
from traywise.schemas import METRIC_COLUMNS, PLAN_COLUMNS

DAILY_SALES_COLUMNS = ["store_id", "date", "total_sales", "sheet"] + PLAN_COLUMNS
WEEKLY_USAGE_COLUMNS = ["store_id", "file"] + METRIC_COLUMNS + ["week", "year"]
QUARANTINE = {"keys": ["path"], "order": ["modification_time"]}
"""How usage records without a readable week are merged: once per report file."""
WORKBOOK_GLOB = r"^.*\.xls.*$"
"""File names the workbook scan picks up: the glob ``*.xls*`` (case-sensitive)."""


def extract_daily_sales(cells: DataFrame, sheet: str = PL.PROJECTION_SHEET,
                        year: int = P.TEXT_DATE_YEAR) -> DataFrame:
    """One daily sales row per store and date, with that day's bread tray plan.

    Every workbook's records are found on its projection sheet; per store and
    date the first record by path, row and column is kept, and the tray plan
    comes from that record's own sheet (nulls when it has none).
    """
    candidates = PL.daily_sales_with_plans(cells, sheet, year)
    return PL.first_by_position(
        candidates, ["store_id", "date"], ["path", "row", "col"],
        ["total_sales", "sheet"] + PLAN_COLUMNS,
    ).select(*DAILY_SALES_COLUMNS)


def extract_item_usage(cells: DataFrame, items=BREAD_ITEM) -> DataFrame:
    """One usage record per report file and item, week and year from the file name.

    Returns ``store_id, file``, the eleven metrics, ``week, year, item``.
    """
    records = UL.metric_pivot(UL.labelled_record_cells(cells, items))
    return records.select(
        "store_id", "file", *METRIC_COLUMNS,
        P.report_week("file").alias("week"), P.report_year("file").alias("year"), "item")


def extract_weekly_usage(cells: DataFrame, item: str = BREAD_ITEM) -> DataFrame:
    """One bread usage record per report file (see :func:`extract_item_usage`)."""
    return extract_item_usage(cells, [item]).select(*WEEKLY_USAGE_COLUMNS)


def sort_by_period(df: DataFrame) -> DataFrame:
    """Rows by year, then week, nulls last; ties by file."""
    return df.orderBy(F.col("year").asc_nulls_last(), F.col("week").asc_nulls_last(),
                      F.col("store_id").asc_nulls_last(), F.col("file").asc_nulls_last())


def report_periods(files: DataFrame, folder: str = "weekly") -> DataFrame:
    """Report week and year of every file of a folder of the listing."""
    return files.filter(F.col("folder") == F.lit(folder)).select(
        "path", "file", "store_id", P.report_week("file").alias("week"), P.report_year("file").alias("year"))


def parse_cell_numbers(cells: DataFrame) -> DataFrame:
    """Every numeric or text cell read as money (null where it is not a number)."""
    return cells.filter(F.col("text").isNotNull() | F.col("num").isNotNull()).select(
        "path", "sheet_index", "row", "col", P.currency_value("text", "num").alias("value"))


def parse_metric_numbers(cells: DataFrame) -> DataFrame:
    """Every numeric or text cell read as a report metric (``%`` dropped, not rescaled)."""
    return cells.filter(F.col("text").isNotNull() | F.col("num").isNotNull()).select(
        "path", "sheet_index", "row", "col", P.metric_value("text", "num").alias("value"))


def parse_cell_dates(cells: DataFrame, year: int = P.TEXT_DATE_YEAR) -> DataFrame:
    """Every date or text cell read as a calendar date under the sheet's date rule."""
    return cells.filter(F.col("ts").isNotNull() | F.col("text").isNotNull()).select(
        "path", "sheet_index", "row", "col", P.cell_date("text", "ts", year).alias("date"))


def workbook_ingest_audit(files: DataFrame, projection_cells: DataFrame,
                          usage_cells: DataFrame, glob_regex: str = WORKBOOK_GLOB) -> DataFrame:
    """Every workbook of both raw folders as ``extracted``, ``not_found`` or ``unreadable``.

    ``unreadable``: no decoded cells at all. ``extracted``: a daily workbook
    with at least one sales record, or a weekly report with a bread record.
    ``not_found``: readable, but nothing extracted.

    Returns ``path, store_id, folder, status``.
    """
    workbooks = files.filter(F.col("file").rlike(glob_regex)).select("path", "store_id", "folder")
    readable = projection_cells.select("path").union(usage_cells.select("path")).distinct()
    daily_found = PL.daily_sales_records(projection_cells).select("path").distinct()
    weekly_found = UL.usage_sheet_layout(usage_cells).filter(F.col("chosen")).select("path").distinct()
    found = daily_found.union(weekly_found).distinct()
    flagged = (
        workbooks.join(readable.withColumn("_readable", F.lit(True)), "path", "left")
        .join(found.withColumn("_found", F.lit(True)), "path", "left")
    )
    status = (F.when(F.col("_readable").isNull(), F.lit("unreadable"))
              .when(F.col("_found").isNotNull(), F.lit("extracted"))
              .otherwise(F.lit("not_found")))
    return flagged.select("path", "store_id", "folder", status.alias("status"))


def weekly_file_status(files: DataFrame, usage_cells: DataFrame, glob_regex: str = WORKBOOK_GLOB) -> DataFrame:
    """Each weekly report workbook as ``extracted``, ``not_found`` or ``unreadable``."""
    reports = files.filter((F.col("folder") == "weekly") & F.col("file").rlike(glob_regex)).select(
        "path", "store_id", "folder")
    readable = usage_cells.select("path").distinct().withColumn("_readable", F.lit(True))
    found = UL.usage_sheet_layout(usage_cells).filter(F.col("chosen")).select("path").distinct() \
        .withColumn("_found", F.lit(True))
    status = (F.when(F.col("_readable").isNull(), F.lit("unreadable"))
              .when(F.col("_found").isNotNull(), F.lit("extracted"))
              .otherwise(F.lit("not_found")))
    return reports.join(readable, "path", "left").join(found, "path", "left").select(
        "path", "store_id", "folder", status.alias("status"))


def check_audit(audit: DataFrame, folders=("daily", "weekly")) -> None:
    """Fail when a folder holds no workbook, or none of its workbooks yields a record.

    One small aggregate (a few rows per folder) is collected to the driver.
    """
    counts = {
        r["folder"]: (r["n"], r["extracted"])
        for r in audit.groupBy("folder").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("status") == "extracted", 1)).alias("extracted")).collect()
    }
    for folder in folders:
        n, extracted = counts.get(folder, (0, 0))
        if n == 0:
            raise RuntimeError(f"no workbook found in the {folder} folder")
        if extracted == 0:
            raise RuntimeError(f"no record extracted from the {folder} folder")


def latest_saved(records: DataFrame, files: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per ``keys``, the record whose workbook was saved last (ties: the greater path).

    Merging is ``max_by`` over ``(modification_time, path)``: associative,
    commutative and idempotent, so batches can be merged in any order and a
    record merged twice changes nothing.
    """
    stamped = records.join(files.select("path", "modification_time"), "path", "left")
    return PL.last_by_position(stamped, keys, ["modification_time", "path"],
                               values + ["path", "modification_time"])


def daily_sales_merge_candidates(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per workbook and date, the first sales record with its sheet's tray plan and save time."""
    cand = PL.daily_sales_with_plans(cells)
    return cand.join(files.select("path", "modification_time"), "path", "left").select(
        "store_id", "date", "total_sales", "sheet", *PLAN_COLUMNS, "path", "modification_time")


def weekly_usage_merge_candidates(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Bread usage records with their file's path and save time, for merging by period."""
    records = UL.metric_pivot(UL.labelled_record_cells(cells, [BREAD_ITEM])).select(
        "store_id", "path", "file", *METRIC_COLUMNS,
        P.report_week("file").alias("week"), P.report_year("file").alias("year"))
    return records.join(files.select("path", "modification_time"), "path", "left")


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the pipelines above return, over tables registered as
# views under their names; used to test the Spark plans.

_RECORD_COLUMNS = ", ".join(METRIC_COLUMNS)

EXTRACT_DAILY_SALES_SQL = PL.PROJECTION_LAYOUT_SQL + "SELECT * FROM daily"

EXTRACT_ITEM_USAGE_SQL = UL.usage_layout_sql(("French Bread 32 ct", "Wheat Loaf 16 ct", "Turkey Breast 5 lb")) + f"""
SELECT store_id, file, {_RECORD_COLUMNS}, {S.report_week()} AS week, {S.report_year()} AS year, item
FROM records
"""

EXTRACT_WEEKLY_USAGE_SQL = UL.usage_layout_sql() + f"""
SELECT store_id, file, {_RECORD_COLUMNS}, {S.report_week()} AS week, {S.report_year()} AS year
FROM records
"""

PLAN_VS_POLICY_TRAYS_SQL = PL.PROJECTION_LAYOUT_SQL + """
, joined AS (
    SELECT d.store_id, d.date, d.bread_am_projection AS plan_am, d.bread_pm_projection AS plan_pm,
           CAST(ceil((s.am_projected_sales / 275.0) * 1.0) AS BIGINT) AS policy_am,
           CAST(ceil((s.pm_projected_sales / 275.0) * 0.5) AS BIGINT) AS policy_pm
    FROM daily d JOIN shifts s ON s.store_id = d.store_id AND s.date = d.date
)
SELECT *, plan_am - policy_am AS am_diff, plan_pm - policy_pm AS pm_diff FROM joined
"""

DAILY_SALES_UPSERT_SQL = PL.PROJECTION_LAYOUT_SQL + """
, stamped AS (
    SELECT c.*, f.modification_time FROM candidates c LEFT JOIN workbook_files f ON f.path = c.path
)
SELECT store_id, date, total_sales, sheet, bread_am_projection, bread_in_process_by_11,
       bread_pm_projection, bread_total_projection, path
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, date
                                   ORDER BY modification_time DESC NULLS LAST, path DESC) AS rn
      FROM stamped) WHERE rn = 1
"""

WEEKLY_USAGE_UPSERT_SQL = UL.usage_layout_sql() + f"""
, dated AS (
    SELECT r.*, {S.report_week('r.file')} AS week, {S.report_year('r.file')} AS year, f.modification_time
    FROM records r LEFT JOIN workbook_files f ON f.path = r.path
)
SELECT store_id, year, week, file, {_RECORD_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, year, week
                                   ORDER BY modification_time DESC NULLS LAST, path DESC) AS rn
      FROM dated WHERE week IS NOT NULL AND year IS NOT NULL) WHERE rn = 1
"""

REPORT_PERIODS_SQL = f"""
SELECT path, file, store_id, {S.report_week()} AS week, {S.report_year()} AS year
FROM workbook_files WHERE folder = 'weekly'
"""

PARSE_CELL_NUMBERS_SQL = f"""
SELECT path, sheet_index, row, col, {S.currency()} AS value
FROM projection_cells WHERE text IS NOT NULL OR num IS NOT NULL
"""

PARSE_METRIC_NUMBERS_SQL = f"""
SELECT path, sheet_index, row, col, {S.metric()} AS value
FROM usage_report_cells WHERE text IS NOT NULL OR num IS NOT NULL
"""

PARSE_CELL_DATES_SQL = f"""
SELECT path, sheet_index, row, col, {S.cell_date()} AS date
FROM projection_cells WHERE ts IS NOT NULL OR text IS NOT NULL
"""

_WEEKLY_FOUND = UL.usage_layout_sql(prefix="u_").replace("WITH ", "", 1)

WORKBOOK_INGEST_AUDIT_SQL = PL.PROJECTION_LAYOUT_SQL + f"""
, {_WEEKLY_FOUND},
readable AS (SELECT path FROM projection_cells UNION SELECT path FROM usage_report_cells),
found AS (SELECT path FROM rec UNION SELECT path FROM u_layout WHERE chosen)
SELECT f.path, f.store_id, f.folder,
       CASE WHEN f.path NOT IN (SELECT path FROM readable) THEN 'unreadable'
            WHEN f.path IN (SELECT path FROM found) THEN 'extracted'
            ELSE 'not_found' END AS status
FROM workbook_files f WHERE regexp_full_match(f.file, '.*\\.xls.*')
"""

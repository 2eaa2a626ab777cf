"""Job entry points: each takes a Spark session and a folder of Parquet tables.

Each job reads the tables it needs from ``{tables_dir}/{name}.parquet``,
runs one pipeline and returns the result as a DataFrame (lazy unless the job
must write, check or train). Jobs that write put their output under the
session's shared checkpoint folder (``spark.checkpoint.dir``) in a fresh
sub-folder per run.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traywise.config import persist, release_persisted, work_path
from traywise.operators import forecast as FC
from traywise.operators import projection_layout as PL
from traywise.operators import usage_layout as UL
from traywise.plans import efficiency as EF
from traywise.plans import forecasting as FP
from traywise.plans import from_workbooks as FW
from traywise.plans import item_loss as IL
from traywise.plans import plan_quality as PQ
from traywise.plans import sales_history as SH
from traywise.plans import scenarios as SC
from traywise.plans import table_reports as TR
from traywise.plans import tray_planning as TP
from traywise.plans import workbooks as WB
from traywise.schemas import METRIC_COLUMNS, PLAN_COLUMNS, WEEKLY_USAGE
from traywise.sources import keyed_table as KT
from traywise.sources.tables import read_table, scan_csv, sink_csv

log = logging.getLogger(__name__)

ITEM_LIST = ["French Bread 32 ct", "Wheat Loaf 16 ct", "Turkey Breast 5 lb"]
"""Items read by the multi-item usage extraction job."""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def job(fn):
    """Mark a job entry point: it first releases what earlier jobs persisted."""
    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
        release_persisted()
        return fn(spark, tables_dir, **options)
    return run


# ---------------------------------------------------------------- plan vs usage

@job
def projection_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly tray plan against reported bread usage per store (the flagship comparison)."""
    return EF.projection_efficiency(_t(spark, tables_dir, "daily_sales"), _t(spark, tables_dir, "weekly_usage"))


@job
def estimate_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bread use estimated by spreading weekly reported usage over days by sales."""
    return EF.estimate_daily_usage(_t(spark, tables_dir, "daily_sales"), _t(spark, tables_dir, "weekly_usage"))


@job
def weekly_plan_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily tray plan and sales summed into the 40 analysis weeks."""
    from traywise.operators.inventory import plan_rollup
    return plan_rollup(_t(spark, tables_dir, "daily_sales"))


@job
def store_projection_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the mean weekly theoretical-usage-per-tray ratio."""
    return EF.store_projection_scale(projection_efficiency(spark, tables_dir))


@job
def store_waste_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the cost of bread waste over the analysis horizon."""
    return EF.store_waste_cost(projection_efficiency(spark, tables_dir))


@job
def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store Pearson correlations of eight plan, usage and waste columns."""
    return EF.correlation_matrix(projection_efficiency(spark, tables_dir))


@job
def efficiency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store weeks compared and eight headline means of the efficiency table."""
    return EF.efficiency_summary(projection_efficiency(spark, tables_dir))


@job
def daily_coverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store row count, first and last date and days with a plan in daily sales."""
    return TR.daily_coverage_profile(_t(spark, tables_dir, "daily_sales"))


@job
def duplicate_weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store weeks carried by more than one bread usage record (they make joins fan out)."""
    return TR.duplicate_weekly_reports(_t(spark, tables_dir, "weekly_usage"))


@job
def csv_round_trip_weekly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export weekly usage as a header CSV folder and read it back under the declared schema."""
    path = work_path(spark, "csv_round_trip_weekly_usage")
    sink_csv(_t(spark, tables_dir, "weekly_usage").select(*WEEKLY_USAGE.fieldNames()), path)
    return scan_csv(spark, path, WEEKLY_USAGE)


@job
def uncompared_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store weeks and usage reports that the weekly comparison leaves out, and why."""
    return PQ.uncompared_weeks(_t(spark, tables_dir, "daily_sales"), _t(spark, tables_dir, "weekly_usage"))


@job
def plan_bias_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and weekday, how many breads the tray plan was above or below use."""
    return PQ.plan_bias_by_weekday(_t(spark, tables_dir, "daily_sales"), _t(spark, tables_dir, "daily_usage"))


@job
def daily_sales_first_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's first ten rows of the daily sales table in date order."""
    return TR.daily_sales_first_days(_t(spark, tables_dir, "daily_sales"))


@job
def weekly_usage_first_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's first ten bread usage records in order of report year and week."""
    return TR.weekly_usage_first_reports(_t(spark, tables_dir, "weekly_usage"))


# ---------------------------------------------------------------- tray policies

@job
def daily_tray_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's AM and PM trays under tray values 275 and 300."""
    return SC.daily_tray_sizing(_t(spark, tables_dir, "shift_sales"))


@job
def weekly_scenario_breads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly projected breads per store and tray value, with the change against 275."""
    from traywise.operators.inventory import weekly_scenario_breads as wsb
    return wsb(_t(spark, tables_dir, "shift_sales"))


@job
def compare_tray_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly comparison of the 275 and 300 tray policies against reported usage."""
    return SC.compare_tray_values(_t(spark, tables_dir, "shift_sales"), _t(spark, tables_dir, "weekly_usage"))


@job
def scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store headline figures of the tray policy comparison."""
    return SC.scenario_summary(compare_tray_values(spark, tables_dir))


@job
def scenario_first_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's first ten compared weeks of the tray policy comparison."""
    return SC.scenario_first_periods(compare_tray_values(spark, tables_dir))


@job
def tray_value_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and tray value (200 to 400), mean gap of weekly breads to theoretical usage."""
    return SC.tray_value_sweep(_t(spark, tables_dir, "shift_sales"), _t(spark, tables_dir, "weekly_usage"))


@job
def best_tray_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the tray value whose weekly breads track theoretical usage best."""
    return SC.best_tray_value(tray_value_sweep(spark, tables_dir))


@job
def plan_vs_policy_trays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tray plan each store wrote against the trays the 275 rule gives for the same day."""
    from traywise.operators.inventory import AM_SHARE, PM_SHARE, trays_needed
    cells = _t(spark, tables_dir, "projection_cells")
    daily = WB.extract_daily_sales(cells)
    shifts = PL.extract_shift_sales(cells)
    v = F.lit(275.0)
    joined = daily.join(shifts, ["store_id", "date"]).select(
        "store_id", "date",
        F.col("bread_am_projection").alias("plan_am"), F.col("bread_pm_projection").alias("plan_pm"),
        trays_needed(F.col("am_projected_sales"), v, AM_SHARE).alias("policy_am"),
        trays_needed(F.col("pm_projected_sales"), v, PM_SHARE).alias("policy_pm"))
    return joined.withColumns({
        "am_diff": F.col("plan_am") - F.col("policy_am"),
        "pm_diff": F.col("plan_pm") - F.col("policy_pm"),
    })


# ---------------------------------------------------------------- workbooks

def _written(table: DataFrame, out: str | None, name: str) -> DataFrame:
    """Write a result to the new folder ``out``, or to one in the work folder, log where it is, and read it back."""
    spark = table.sparkSession
    path = out or work_path(spark, name)
    table.write.mode("errorifexists" if out else "append").parquet(path)
    log.info("%s is in %s", name, path)
    return spark.read.parquet(path)


@job
def extract_daily_sales(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily sales with tray plan per store and date from every projection workbook.

    Writes the table in date order to the new folder ``out`` (default: one in the
    work folder), fails when nothing is extracted, and logs the row count and date range.
    """
    daily = WB.extract_daily_sales(_t(spark, tables_dir, "projection_cells"))
    table = _written(daily.orderBy("date", "store_id"), out, "daily_sales")
    profile = table.agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first"),
                        F.max("date").alias("last")).first()
    if profile["rows"] == 0:
        raise RuntimeError("no daily sales rows extracted: no sales block with a total row was found")
    log.info("daily sales: rows=%s first=%s last=%s", profile["rows"], profile["first"], profile["last"])
    return table


@job
def extract_weekly_usage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One bread usage record per weekly report file.

    Writes the table by year then week (nulls last) to the new folder ``out`` (default: one in the
    work folder) and, to ``out`` with ``_files`` added, a table that names each workbook with its
    status, extracted or not. Fails when no file yields a record.
    """
    cells = _t(spark, tables_dir, "usage_report_cells")
    weekly = WB.extract_weekly_usage(cells)
    table = _written(WB.sort_by_period(weekly), out, "weekly_usage")
    n = table.count()
    if n == 0:
        raise RuntimeError("no weekly usage record extracted: check the report layout and item name")
    audit = _written(WB.weekly_file_status(_t(spark, tables_dir, "workbook_files"), cells),
                     out and f"{out}_files", "weekly_usage_files")
    for row in audit.groupBy("status").count().collect():
        log.info("weekly reports %s: %s", row["status"], row["count"])
    return table


@job
def extract_item_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records for several inventory items at once, one per report file and item."""
    return WB.extract_item_usage(_t(spark, tables_dir, "usage_report_cells"), ITEM_LIST)


@job
def extract_shift_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AM and PM projected sales per store and day from the projection workbooks."""
    return PL.extract_shift_sales(_t(spark, tables_dir, "projection_cells"))


@job
def workbook_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook in both raw folders as extracted, not found or unreadable.

    Fails when a folder holds no workbook or yields no record.
    """
    audit = WB.workbook_ingest_audit(
        _t(spark, tables_dir, "workbook_files"), _t(spark, tables_dir, "projection_cells"),
        _t(spark, tables_dir, "usage_report_cells"))
    WB.check_audit(audit)
    return audit


@job
def sales_block_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date header rows of every projection sheet and the total row each one uses."""
    return PL.sales_block_layout(_t(spark, tables_dir, "projection_cells"), sheet=None)


@job
def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per workbook and date, before any cross-workbook choice."""
    return PL.daily_sales_totals(_t(spark, tables_dir, "projection_cells"))


@job
def daily_tray_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bread tray plan per workbook and date."""
    return PL.daily_tray_plans(_t(spark, tables_dir, "projection_cells")).drop("sheet_index")


@job
def usage_sheet_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the bread item, header and record row are on every usage sheet naming the item."""
    return UL.usage_sheet_layout(_t(spark, tables_dir, "usage_report_cells")).select(
        "store_id", "path", "sheet_index", "sheet", "anchor_row", "header_row", "item_col",
        "record_row", "chosen")


@job
def usage_record_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bread record row of each usage report, cell by cell, with its column header."""
    return UL.usage_record_cells(_t(spark, tables_dir, "usage_report_cells")).select(
        "store_id", "path", "sheet_index", "col", "label", "text", "num")


@job
def parse_cell_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every projection workbook cell read as money."""
    return WB.parse_cell_numbers(_t(spark, tables_dir, "projection_cells"))


@job
def parse_metric_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage report cell read as a metric number."""
    return WB.parse_metric_numbers(_t(spark, tables_dir, "usage_report_cells"))


@job
def parse_cell_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every projection workbook date or text cell read as a calendar date."""
    return WB.parse_cell_dates(_t(spark, tables_dir, "projection_cells"))


@job
def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report week and year of every weekly report file in the listing."""
    return WB.report_periods(_t(spark, tables_dir, "workbook_files"))


@job
def daily_sales_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge daily sales from all workbook revisions; the most recently saved workbook wins.

    Merges into the table that earlier runs left in ``target``; without it, into a new one in the work folder.
    """
    root = target or work_path(spark, "daily_sales_upsert")
    candidates = WB.daily_sales_merge_candidates(
        _t(spark, tables_dir, "projection_cells"), _t(spark, tables_dir, "workbook_files"))
    rule = {"keys": ["store_id", "date"], "order": ["modification_time", "path"]}
    KT.merge_keyed(root, candidates, **rule)
    return KT.read_merged(spark, root, **rule).select(
        "store_id", "date", "total_sales", "sheet", *PLAN_COLUMNS, "path")


@job
def daily_sales_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every figure a store's day ever had across workbook revisions, with the time it was current.

    Merges into the revisions that earlier runs left in ``target``; without it, into new ones in the work folder.
    """
    root = target or work_path(spark, "daily_sales_history")
    SH.merge_revisions(root, WB.daily_sales_merge_candidates(
        _t(spark, tables_dir, "projection_cells"), _t(spark, tables_dir, "workbook_files")))
    return SH.read_history(spark, root)


@job
def item_loss_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and inventory item, the units and cost used beyond theory in all weekly reports."""
    return IL.item_loss(_t(spark, tables_dir, "usage_report_cells"), _t(spark, tables_dir, "workbook_files"))


@job
def weekly_usage_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge bread usage records by store, year and week; the most recently saved report wins.

    Merges into the table that earlier runs left in ``target``; without it, into a new one in the
    work folder. Records with no readable week or year are merged by path into ``{target}/quarantine`` instead.
    """
    root = target or work_path(spark, "weekly_usage_upsert")
    records = persist(WB.weekly_usage_merge_candidates(
        _t(spark, tables_dir, "usage_report_cells"), _t(spark, tables_dir, "workbook_files")))
    dated = F.col("week").isNotNull() & F.col("year").isNotNull()
    KT.merge_keyed(f"{root}/quarantine", records.filter(~dated), **WB.QUARANTINE)
    rule = {"keys": ["store_id", "year", "week"], "order": ["modification_time", "path"]}
    KT.merge_keyed(f"{root}/table", records.filter(dated), **rule)
    return KT.read_merged(spark, f"{root}/table", **rule).select(
        "store_id", "year", "week", "file", *METRIC_COLUMNS)


@job
def stale_sales_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store days on which the exported daily sales table no longer matches the workbooks."""
    extracted = WB.extract_daily_sales(_t(spark, tables_dir, "projection_cells"))
    # Both aggregations read the extracted rows, so they are written once.
    return PQ.stale_sales_export(_t(spark, tables_dir, "daily_sales"), _written(extracted, None, "stale_sales_export"))


@job
def weekly_report_from_workbooks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """From cells to each store's plan and the 275 and 300 policies beside its reported weekly bread usage.

    Leaves the table of every stage in ``out`` (default: a new folder in the work folder); run again with the same
    folder after a stop, the job goes on where it ended.
    """
    return FW.weekly_report_from_workbooks(
        _t(spark, tables_dir, "projection_cells"), _t(spark, tables_dir, "usage_report_cells"), out or work_path(spark, "weekly_report"))


# ---------------------------------------------------------------- forecasting

@job
def train_from_workbooks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """From cells to a saved demand model: extract, estimate daily use, backtest and fit; scores per fold.

    Leaves the table of every stage and the model in ``out`` (default: a new folder in the work folder); run again
    with the same folder after a stop, the job goes on where it ended.
    """
    return FW.train_from_workbooks(
        _t(spark, tables_dir, "projection_cells"), _t(spark, tables_dir, "usage_report_cells"), out or work_path(spark, "train_from_workbooks"))


@job
def forecast_vs_plan_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, the errors of the demand model and of the stores' own tray plans on the same held-out days."""
    feats = _features(spark, tables_dir)
    predictions, _ = FP.backtest_predictions(feats, FC.fold_calendar(feats))
    return PQ.forecast_vs_plan(predictions, _t(spark, tables_dir, "daily_sales"))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand features, persisted: fold boundaries and scoring both read them."""
    return persist(FC.demand_features(_t(spark, tables_dir, "daily_usage")))


@job
def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand features per store: weekday, lag and seven-row rolling means."""
    return FC.demand_features(_t(spark, tables_dir, "daily_usage")).select(*FC.FEATURE_TABLE_COLUMNS)


@job
def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five expanding time folds over the pooled feature dates."""
    return FC.fold_calendar(_features(spark, tables_dir))


@job
def lag_baseline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold error of the "same as yesterday" forecast, the floor a model must beat."""
    feats = _features(spark, tables_dir)
    return FP.lag_baseline_backtest(feats, FC.fold_calendar(feats))


@job
def predict_demand_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-time predictions for every held-out row of the five folds."""
    feats = _features(spark, tables_dir)
    predictions, _ = FP.backtest_predictions(feats, FC.fold_calendar(feats))
    return predictions


@job
def train_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the pooled demand model per fold, refit on all rows and save it."""
    scores, mean_mae = FP.train_demand_forecast(_features(spark, tables_dir),
                                                work_path(spark, "demand_model"))
    log.info("demand model: mean fold MAE %.2f", mean_mae)
    return scores


@job
def fit_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the final demand model on all feature rows, save it and score those rows."""
    return FP.fit_and_score(_features(spark, tables_dir), work_path(spark, "demand_model"))


@job
def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted demand model, load it back and show both predict alike."""
    return FP.save_and_reload(_features(spark, tables_dir), work_path(spark, "demand_model"))


@job
def forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's bread use forecast for the day after its last recorded day."""
    return FP.forecast_next_day(_t(spark, tables_dir, "daily_usage"))


@job
def plan_trays_ahead(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Trays for each held-out day from what is known the evening before; saves the model fitted on all days.

    The model goes to ``model_path`` (default: a new folder in the work folder).
    """
    days = persist(TP.evening_features(_t(spark, tables_dir, "daily_usage"), _t(spark, tables_dir, "shift_sales")))
    return TP.planned_trays(days, model_path or work_path(spark, "tray_model"))

"""Whole runs from decoded workbook cells: to a saved demand model, and to the weekly comparison of plans and policies.

Both runs keep a table of every stage in a folder of the caller's choice and go on from there after a stop
(see :class:`traywise.sources.stage_tables.StageTables`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traywise import BREAD_ITEM
from traywise.operators import forecast as FC
from traywise.operators import inventory as inv
from traywise.operators import projection_layout as PL
from traywise.plans import efficiency as EF
from traywise.plans import forecasting as FP
from traywise.plans import scenarios as SC
from traywise.plans import workbooks as WB
from traywise.sources.stage_tables import StageTables

log = logging.getLogger(__name__)


def _extracted(projection_cells: DataFrame, usage_cells: DataFrame, stages: StageTables) -> tuple[DataFrame, DataFrame]:
    """The stage tables of daily sales and of weekly usage records."""
    daily = stages.table("daily_sales", lambda _: WB.extract_daily_sales(projection_cells))
    weekly = stages.table("weekly_usage", lambda _: WB.extract_weekly_usage(usage_cells).withColumn("item", F.lit(BREAD_ITEM)))
    return daily, weekly


def train_from_workbooks(projection_cells: DataFrame, usage_cells: DataFrame, folder: str, **params) -> DataFrame:
    """Extract sales and usage, estimate each day's bread use, backtest the demand model and fit it on all days.

    ``folder`` then holds the tables ``daily_sales``, ``weekly_usage``, ``daily_usage``, ``features`` and ``fold_scores``
    and the model, which :func:`trained_model` finds. The mean of the fold errors is logged.

    Returns ``fold, train_rows, test_rows, mae``.
    """
    stages = StageTables(projection_cells.sparkSession, folder)
    daily, weekly = _extracted(projection_cells, usage_cells, stages)
    usage = stages.table("daily_usage", lambda _: EF.estimate_daily_usage(daily, weekly))
    features = stages.table("features", lambda _: FC.demand_features(usage))

    def trained(version: str) -> DataFrame:
        # The scores are written last, so a complete table of scores means that the model of its version is complete.
        return FP.train_demand_forecast(features, f"{stages.folder}/demand_model/{version}", **params)[0]

    scores = stages.table("fold_scores", trained)
    log.info("demand model: mean fold MAE %.2f", scores.agg(F.avg("mae")).first()[0])
    return scores


def trained_model(spark, folder: str):
    """The model that :func:`train_from_workbooks` left in ``folder``."""
    stages = StageTables(spark, folder)
    version = stages.version("fold_scores")
    if version is None:
        raise FileNotFoundError(f"no finished training in {folder}")
    return FC.load_model(f"{stages.folder}/demand_model/{version}")


def weekly_report(daily_sales: DataFrame, shift_sales: DataFrame, weekly_usage: DataFrame) -> DataFrame:
    """Each usage record beside its week's written plan and the 275 and 300 tray policies, all in breads.

    The plan and the policies come from different sheets, so a week may have only one of them; the other is null. Records of
    weeks with neither are left out, and the year of a record does not matter.

    Returns ``store_id, week, year, file, plan_breads, breads_275, breads_300`` and four usage figures.
    """
    plan = inv.plan_rollup(daily_sales).select("store_id", "week", (F.col("projected_total") * inv.BREADS_PER_TRAY).alias("plan_breads"))
    policies = inv.scenario_delta(inv.weekly_scenario_breads(shift_sales)).select(
        "store_id", "week", *(F.col(f"projected_breads_{v}").alias(f"breads_{v}") for v in inv.TRAY_VALUES))
    weeks = plan.join(policies, ["store_id", "week"], "full_outer")
    return weekly_usage.join(weeks, ["store_id", "week"]).select(
        "store_id", "week", "year", "file", "plan_breads", "breads_275", "breads_300",
        "actual_usage", "theoretical_usage", "usage_variance", "usage_variance_usd")


def weekly_report_from_workbooks(projection_cells: DataFrame, usage_cells: DataFrame, folder: str) -> DataFrame:
    """Extract all three tables and set plans and policies beside reported usage (see :func:`weekly_report`).

    ``folder`` then holds ``daily_sales``, ``shift_sales``, ``weekly_usage``, the full comparisons ``projection_efficiency``
    and ``tray_value_comparison``, and this report as ``weekly_report``.
    """
    stages = StageTables(projection_cells.sparkSession, folder)
    daily, weekly = _extracted(projection_cells, usage_cells, stages)
    shifts = stages.table("shift_sales", lambda _: PL.extract_shift_sales(projection_cells))
    stages.table("projection_efficiency", lambda _: EF.projection_efficiency(daily, weekly))
    stages.table("tray_value_comparison", lambda _: SC.compare_tray_values(shifts, weekly))
    return stages.table("weekly_report", lambda _: weekly_report(daily, shifts, weekly))

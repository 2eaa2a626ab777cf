"""DuckDB SQL that states what each query returns, by query name.

Each statement sits beside its query's code as a module constant; this
module only gathers them. Tables are expected as views under their names.
Queries whose result is a model's output (fits, forecasts) or a decoded file
have no statement here.
"""

from __future__ import annotations
from traywise.plans import efficiency as EF
from traywise.plans import item_loss as IL
from traywise.plans import sales_history as SH
from traywise.plans import scenarios as SC
from traywise.plans import table_reports as TR
from traywise.plans import workbooks as WB

ORACLE_SQL: dict[str, str] = {
    "projection_efficiency": EF.PROJECTION_EFFICIENCY_SQL,
    "estimate_daily_usage": EF.ESTIMATE_DAILY_USAGE_SQL,
    "store_projection_scale": EF.STORE_PROJECTION_SCALE_SQL,
    "store_waste_cost": EF.STORE_WASTE_COST_SQL,
    "correlation_matrix": EF.CORRELATION_MATRIX_SQL,
    "weekly_plan_rollup": TR.WEEKLY_PLAN_ROLLUP_SQL,
    "daily_coverage_profile": TR.DAILY_COVERAGE_PROFILE_SQL,
    "duplicate_weekly_reports": TR.DUPLICATE_WEEKLY_REPORTS_SQL,
    "daily_sales_first_days": TR.DAILY_SALES_FIRST_DAYS_SQL,
    "weekly_usage_first_reports": TR.WEEKLY_USAGE_FIRST_REPORTS_SQL,
    "csv_round_trip_weekly_usage": TR.CSV_ROUND_TRIP_WEEKLY_USAGE_SQL,
    "daily_tray_sizing": SC.DAILY_TRAY_SIZING_SQL,
    "weekly_scenario_breads": SC.WEEKLY_SCENARIO_BREADS_SQL,
    "compare_tray_values": SC.COMPARE_TRAY_VALUES_SQL,
    "scenario_summary": SC.SCENARIO_SUMMARY_SQL,
    "scenario_first_periods": SC.SCENARIO_FIRST_PERIODS_SQL,
    "tray_value_sweep": SC.TRAY_VALUE_SWEEP_SQL,
    "best_tray_value": SC.BEST_TRAY_VALUE_SQL,
    "extract_daily_sales": WB.EXTRACT_DAILY_SALES_SQL,
    "extract_weekly_usage": WB.EXTRACT_WEEKLY_USAGE_SQL,
    "extract_item_usage": WB.EXTRACT_ITEM_USAGE_SQL,
    "plan_vs_policy_trays": WB.PLAN_VS_POLICY_TRAYS_SQL,
    "daily_sales_upsert": WB.DAILY_SALES_UPSERT_SQL,
    "daily_sales_history": SH.DAILY_SALES_HISTORY_SQL,
    "item_loss_from_reports": IL.ITEM_LOSS_SQL,
    "weekly_usage_upsert": WB.WEEKLY_USAGE_UPSERT_SQL,
    "report_periods": WB.REPORT_PERIODS_SQL,
    "parse_cell_numbers": WB.PARSE_CELL_NUMBERS_SQL,
    "parse_metric_numbers": WB.PARSE_METRIC_NUMBERS_SQL,
    "parse_cell_dates": WB.PARSE_CELL_DATES_SQL,
    "workbook_ingest_audit": WB.WORKBOOK_INGEST_AUDIT_SQL,
}

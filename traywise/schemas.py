"""Declared schemas of the tables the jobs read and write.

Spark infers an all-blank CSV column as string, so every CSV read uses one of
these instead of inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven report metrics: report header text -> output column, in output order.
METRIC_HEADERS = [
    ("Actual Usage", "actual_usage"),
    ("Theoretical Usage", "theoretical_usage"),
    ("Adjusted Sales", "adjusted_sales"),
    ("Usage Variance", "usage_variance"),
    ("Usage Variance ($)", "usage_variance_usd"),
    ("Actual UPK", "actual_upk"),
    ("Average UPK", "avg_upk"),
    ("UPK Variance", "upk_variance"),
    ("Actual COGS %", "actual_cogs_pct"),
    ("Theoretical COGS %", "theoretical_cogs_pct"),
    ("COGS % Variance", "cogs_pct_variance"),
]
METRIC_COLUMNS = [name for _, name in METRIC_HEADERS]

PLAN_COLUMNS = [
    "bread_am_projection",
    "bread_in_process_by_11",
    "bread_pm_projection",
    "bread_total_projection",
]

FEATURE_COLUMNS = ["total_sales", "dow", "lag_1", "roll7", "sales_roll7"]
"""Model inputs, in the order the model is trained and saved with."""

LABEL_COLUMN = "bread_used_est"

CELLS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])

DAILY_SALES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("sheet", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PLAN_COLUMNS]
)

SHIFT_SALES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("am_projected_sales", T.DoubleType()),
    T.StructField("pm_projected_sales", T.DoubleType()),
])

WEEKLY_USAGE = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("item", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
    + [
        T.StructField("week", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("file", T.StringType()),
    ]
)

DAILY_USAGE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("bread_used_est", T.DoubleType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampNTZType()),
])

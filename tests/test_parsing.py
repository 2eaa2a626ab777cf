"""Cell-reading rules: money, metrics, dates, report periods and the analysis calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import duck
from traywise.functions import calendar as C
from traywise.functions import parsing as P
from traywise.functions import sql_text as S

MONEY = [
    ("$1,840.20", 1840.2), (" -35.0", -35.0), ("1e3", 1000.0), ("", None), ("-", None), ("--", None),
    ("5%", None), ("(12.5)", None), ("1d", None), ("nan", None), ("inf", None), ("1_000", None),
    ("n/a", None), ("  12.5\t", 12.5), (".5", 0.5), ("+3.", 3.0),
]
METRICS = [("2.5%", 2.5), ("1,130", 1130.0), (" -52.8", -52.8), ("-$17.50", -17.5), ("#DIV/0!", None),
           ("", None), ("ea", None)]
TEXT_DATES = [(" 1/5 ", dt.date(2025, 1, 5)), ("01/05", dt.date(2025, 1, 5)), ("1/5/2025", None),
              ("2/29", None), ("12/29", dt.date(2025, 12, 29)), ("13/1", None), ("Jan 5", None)]
FILES = [("Week 7, 2025.xlsx", 7, 2025), ("week7-2025.xlsx", 7, 2025), ("Week 7 - 2025.xlsx", 7, 2025),
         ("Week 07 2025.xlsx", 7, 2025), ("week12-2025.xls", 12, 2025), ("Week 12025.xlsx", 1, 2025),
         ("Week 3_2025.xlsx", None, None), ("Usage_Week7_2025.xlsx", None, None),
         ("Bread Usage 2025-W07.xlsx", None, None), ("synthetic_week_01.xls", None, None)]


def _one_column(spark, values, expr, schema="text string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_money_text(spark):
    got = _one_column(spark, [t for t, _ in MONEY], P.currency_text("text"))
    assert got == [want for _, want in MONEY]


def test_money_numbers_pass_through(spark):
    df = spark.createDataFrame([(None, 0.025), ("junk", None), (None, None)], "text string, num double")
    assert [r[0] for r in df.select(P.currency_value()).collect()] == [0.025, None, None]


def test_metric_text_keeps_scale(spark):
    got = _one_column(spark, [t for t, _ in METRICS], P.metric_text("text"))
    assert got == [want for _, want in METRICS]
    df = spark.createDataFrame([(None, 0.025)], "text string, num double")
    assert df.select(P.metric_value()).first()[0] == 0.025


def test_text_dates(spark):
    got = _one_column(spark, [t for t, _ in TEXT_DATES], P.cell_date("text", F.lit(None).cast("timestamp_ntz")))
    assert got == [want for _, want in TEXT_DATES]
    like = _one_column(spark, ["2/29", "1/5/2025", " 3/4 "], P.is_month_day("text"))
    assert like == [True, False, True]


def test_date_cells_drop_time_and_numbers_are_not_dates(spark):
    df = spark.createDataFrame([(None, dt.datetime(2024, 12, 28, 6, 30))], "text string, ts timestamp_ntz")
    assert df.select(P.cell_date()).first()[0] == dt.date(2024, 12, 28)
    df = spark.createDataFrame([("45658", None)], "text string, ts timestamp_ntz")
    assert df.select(P.cell_date()).first()[0] is None


def test_report_periods(spark):
    df = spark.createDataFrame([(f,) for f, _, _ in FILES], "file string")
    got = [(r[0], r[1]) for r in df.select(P.report_week("file"), P.report_year("file")).collect()]
    assert got == [(w, y) for _, w, y in FILES]


def test_calendar_buckets(spark):
    days = ["2024-12-31", "2025-01-01", "2025-01-07", "2025-01-08", "2025-10-07", "2025-10-08"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("date"))
    got = C.horizon_filter(df).select(C.week_index("date")).collect()
    assert [r[0] for r in got] == [1, 1, 2, 40]


@pytest.mark.parametrize("values,spark_expr,sql", [
    ([t for t, _ in MONEY], lambda: P.currency_value("text", F.lit(None).cast("double")), S.currency("text", "NULL")),
    ([t for t, _ in METRICS], lambda: P.metric_value("text", F.lit(None).cast("double")), S.metric("text", "NULL")),
    ([t for t, _ in TEXT_DATES], lambda: P.month_day_date("text"), S.month_day_date("text")),
])
def test_sql_spelling_agrees(spark, values, spark_expr, sql):
    got = _one_column(spark, values, spark_expr())
    con = duck("/nonexistent")
    want = [r[0] for r in con.execute(
        f"SELECT {sql} FROM (SELECT unnest($v) AS text, unnest(range(len($v))) AS i) ORDER BY i",
        {"v": values}).fetchall()]
    assert got == want

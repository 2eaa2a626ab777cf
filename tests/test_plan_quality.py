"""Plan quality reports on small tables whose results were worked out by hand."""

import datetime as dt

import pytest

from tests.test_efficiency import _daily, _w, _weekly
from traywise.plans import table_reports as TR
from traywise.schemas import DAILY_SALES


def _day(day, am=2.0, pm=1.0, sales=100.0, store=1, month=1):
    total = None if am is None or pm is None else am + pm
    return store, dt.date(2025, month, day), sales, "Projection Sheet", am, None, pm, total


def _sales(spark, rows):
    return spark.createDataFrame(rows, DAILY_SALES)


def test_first_rows_are_cut_before_the_shuffle(spark):
    sales = _sales(spark, [_day(d, store=s) for s in (1, 2) for d in (9, 3, 3, 5)] + [_day(1, store=3)])
    found = TR.daily_sales_first_days(sales, n=3)
    assert sorted((r.store_id, r.position, r.date.day) for r in found.collect()) == [
        (1, 1, 3), (1, 2, 3), (1, 3, 5), (2, 1, 3), (2, 2, 3), (2, 3, 5), (3, 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]


@pytest.mark.parametrize("years", [[2026, None, 2025]])
def test_reports_without_a_year_come_last(spark, years):
    weekly = _weekly(spark, [_w(1, float(i), 1.0, 0.0, 0.0) for i in range(3)])
    rows = [tuple(r[c] if c != "year" else years[int(r.actual_usage)] for c in weekly.columns) for r in weekly.collect()]
    found = TR.weekly_usage_first_reports(spark.createDataFrame(rows, weekly.schema)).orderBy("position").collect()
    assert [r.year for r in found] == [2025, 2026, None]

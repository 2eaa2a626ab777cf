"""Whole runs from workbook cells, with restarts after a stop."""

import pytest

from tests.support import data_dir
from traywise.plans import from_workbooks as FW
from traywise.sources.tables import read_table

STAGES = ["daily_sales", "weekly_usage", "daily_usage", "features", "fold_scores"]


@pytest.fixture(scope="module")
def cells(spark):
    return [read_table(spark, data_dir("sf0.001"), name) for name in ("projection_cells", "usage_report_cells")]


def test_weeks_with_one_side_only(spark):
    import datetime as dt

    from tests.test_efficiency import _w, _weekly
    from traywise.schemas import DAILY_SALES, SHIFT_SALES

    daily = spark.createDataFrame([(1, dt.date(2025, 1, 1), 1.0, "s", 2.0, None, 1.0, 3.0)], DAILY_SALES)
    shifts = spark.createDataFrame([(1, dt.date(2025, 1, 8), 275.0, 550.0)], SHIFT_SALES)
    weekly = _weekly(spark, [_w(week, 9.0, 8.0, -1.0, -0.5) for week in (1, 2, 3, None)])
    found = {r.week: (r.plan_breads, r.breads_275, r.breads_300) for r in FW.weekly_report(daily, shifts, weekly).collect()}
    assert found == {1: (36.0, None, None), 2: (None, 24, 24)}


def test_no_cells_is_an_error(cells, tmp_path):
    with pytest.raises(RuntimeError, match="daily_sales"):
        FW.train_from_workbooks(cells[0].limit(0), cells[1], str(tmp_path / "run"))

"""Loss per inventory item on small reports whose results were worked out by hand."""

import datetime as dt

from tests.test_usage_report import _cells
from traywise.plans import item_loss as IL
from traywise.schemas import WORKBOOK_FILES

HEAD = ["Item", "Usage Variance", "Usage Variance ($)"]


def _report(spark, name, *lines):
    return _cells(spark, [("Usage", [(r, line) for r, line in enumerate([HEAD, *lines], start=1)])], path=f"/raw/{name}")


def test_items_reports_and_second_copies(spark):
    cells = (_report(spark, "Week 1, 2025.xlsx", ["Bread", -3, -1.5], [" Ham ", 2, "$4.00"], ["Total", None, None])
             .unionByName(_report(spark, "Week 1, 2025 (1).xlsx", ["Bread", -5, "-2.5"]))
             .unionByName(_report(spark, "Week 2, 2025.xlsx", ["Bread", 1, 0.25], ["bread", None, -1]))
             .unionByName(_report(spark, "undated.xlsx", ["Ham", -7, None]))
             .unionByName(_report(spark, "undated too.xlsx", ["Ham", -7, -9])))
    files = spark.createDataFrame(
        [("/raw/Week 1, 2025.xlsx", "", 1, "weekly", 1, dt.datetime(2025, 1, 9)),
         ("/raw/Week 1, 2025 (1).xlsx", "", 1, "weekly", 1, dt.datetime(2025, 1, 8))], WORKBOOK_FILES)
    found = {r.item: tuple(r)[2:] for r in IL.item_loss(cells, files).collect()}
    # The first copy of week 1 was saved later. Ham counts week 1 and both undated reports.
    assert found == {"Bread": (2, 2.0, 1.25), "bread": (1, None, 1.0), "Ham": (3, 12.0, 5.0)}


def test_report_without_cost_columns_still_counts(spark):
    cells = _report(spark, "Week 1, 2025.xlsx", ["Bread", -3, -1.5]).unionByName(_cells(
        spark, [("Usage", [(1, ["Item", "Unit"]), (2, ["Bread", "each"])])], path="/raw/Week 2, 2025.xlsx"))
    found = IL.item_loss(cells, spark.createDataFrame([], WORKBOOK_FILES)).collect()
    assert [tuple(r)[1:] for r in found] == [("Bread", 2, 3.0, 1.5)]

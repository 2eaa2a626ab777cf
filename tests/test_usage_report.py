"""Weekly usage report rules on hand-built report sheets."""

import pytest
from traywise.plans import workbooks as WB
from traywise.schemas import CELLS

ITEM = "French Bread 32 ct"
HEADER = ["ITEM", "Actual Usage", "Theoretical Usage", "Usage Variance", "Usage Variance ($)",
          "Actual COGS %", "actual upk"]


def _cells(spark, sheets, path="/raw/weekly/store_id=1/Week 1, 2025.xlsx", store=1):
    rows = []
    for index, (name, grid) in enumerate(sheets):
        for r, values in grid:
            for c, v in enumerate(values, start=1):
                if v is None:
                    continue
                text = v if isinstance(v, str) else None
                num = float(v) if not isinstance(v, str) else None
                rows.append((store, path, path.rsplit("/", 1)[-1], name, index, r, c, text, num, None))
    return spark.createDataFrame(rows, CELLS)


BASE = [
    ("Cover", [(1, ["Weekly usage"])]),
    ("Usage", [
        (3, HEADER),
        (4, ["Lettuce", 9, 9, 0, 0, 1, 1]),
        (5, [" French Bread 32 ct ", "1,560", 1525, -35, "-$17.50", "2.5%", 47.2]),
        (6, [ITEM, 1, 1, 0, 0, 1, 1]),
    ]),
]


def test_base_record(spark):
    got = WB.extract_weekly_usage(_cells(spark, BASE)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.actual_usage, r.theoretical_usage, r.usage_variance, r.usage_variance_usd,
            r.actual_cogs_pct, r.week, r.year) == (1560.0, 1525.0, -35.0, -17.5, 2.5, 1, 2025)
    assert r.actual_upk is None and r.adjusted_sales is None and r.avg_upk is None


@pytest.mark.parametrize("gap,found", [(60, True), (61, False)])
def test_header_reach(spark, gap, found):
    sheet = [("Usage", [(1, ["Item", "Actual Usage"]), (1 + gap, [ITEM, 5])])]
    assert (WB.extract_weekly_usage(_cells(spark, sheet)).count() == 1) is found


def test_item_in_title_rejects_sheet(spark):
    sheet = [("Usage", [(1, [f"{ITEM} report"]), (2, [ITEM]), (3, ["Item", "Actual Usage"]), (4, [ITEM, 5])])]
    assert WB.extract_weekly_usage(_cells(spark, sheet)).count() == 0


def test_item_name_is_case_sensitive(spark):
    sheet = [("Usage", [(1, ["Item", "Actual Usage"]), (2, [ITEM.lower(), 5])])]
    assert WB.extract_weekly_usage(_cells(spark, sheet)).count() == 0


def test_leftmost_repeated_header_wins_even_when_blank(spark):
    sheet = [("Usage", [(1, ["Item", "Actual Usage", "Actual Usage"]), (2, [ITEM, None, 7])])]
    assert WB.extract_weekly_usage(_cells(spark, sheet)).first().actual_usage is None


def test_several_items_at_once(spark):
    sheet = [("Usage", [(1, ["Item", "Actual Usage"]), (2, [ITEM, 5]), (3, ["Wheat Loaf 16 ct", 6])])]
    got = {(r.item, r.actual_usage) for r in WB.extract_item_usage(
        _cells(spark, sheet), [ITEM, "Wheat Loaf 16 ct", "Turkey Breast 5 lb"]).collect()}
    assert got == {(ITEM, 5.0), ("Wheat Loaf 16 ct", 6.0)}

"""The history of daily figures: what was known when, whatever the order of merges."""

import datetime as dt

import pytest

from traywise.plans import sales_history as SH

DAY = dt.date(2025, 1, 1)
SCHEMA = """store_id long, date date, total_sales double, bread_am_projection double, bread_in_process_by_11 double,
            bread_pm_projection double, bread_total_projection double, path string, modification_time timestamp_ntz"""


def _at(month):
    return dt.datetime(2025, month, 1)


def _revisions(spark):
    # Sales by save month: 10, 10 again, 20 (its rival of the same time has the smaller path), then back to 10.
    figures = [(2, 10.0, "a"), (3, 10.0, "b"), (4, 99.0, "c"), (4, 20.0, "d"), (5, 10.0, "e")]
    rows = [(1, DAY, sales, 1.0, None, 2.0, 3.0, path, _at(month)) for month, sales, path in figures]
    rows.append((1, DAY, 5.0, None, None, None, None, "unlisted", None))
    return spark.createDataFrame(rows, SCHEMA)


def _history(spark, root):
    return [(r.total_sales, r.valid_from, r.valid_to) for r in SH.read_history(spark, root).orderBy("valid_from").collect()]


@pytest.mark.parametrize("batches", [["abcde"], ["e", "c", "a", "bd"], ["abcde", "ca", "e"]])
def test_history_does_not_depend_on_merges(spark, tmp_path, batches):
    root = str(tmp_path / "history")
    for batch in batches:
        SH.merge_revisions(root, _revisions(spark).filter(f"path IN ({','.join(repr(p) for p in batch)}, 'unlisted')"))
    assert _history(spark, root) == [(10.0, _at(2), _at(4)), (20.0, _at(4), _at(5)), (10.0, _at(5), None)]


def test_a_late_workbook_changes_the_past_only(spark, tmp_path):
    root = str(tmp_path / "history")
    SH.merge_revisions(root, _revisions(spark).filter("path IN ('a', 'e')"))
    assert _history(spark, root) == [(10.0, _at(2), None)]
    SH.merge_revisions(root, _revisions(spark).filter("path = 'd'"))
    assert _history(spark, root)[-1] == (10.0, _at(5), None) and len(_history(spark, root)) == 3

"""Extraction jobs write where the caller says, name every report file and fail when they find nothing."""

import pytest

from tests.support import data_dir
from traywise import jobs
from traywise.sources.tables import read_table


def test_weekly_usage_goes_to_the_chosen_folder_with_a_status_per_file(spark, tmp_path):
    tables, out = data_dir("sf0.001"), str(tmp_path / "weekly")
    rows = jobs.extract_weekly_usage(spark, tables, out=out).count()
    assert spark.read.parquet(out).count() == rows > 0
    status = spark.read.parquet(f"{out}_files")
    assert status.filter("status = 'extracted'").count() == rows
    assert "path" in status.columns


@pytest.mark.parametrize(("table", "job"), [("usage_report_cells", jobs.extract_weekly_usage), ("projection_cells", jobs.extract_daily_sales)])
def test_nothing_extracted_is_an_error(spark, tmp_path, table, job):
    for name in (table, "workbook_files"):
        read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(RuntimeError, match="extracted"):
        job(spark, str(tmp_path))

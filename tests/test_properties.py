"""Laws the plans must keep whatever the data: partitioning, store independence, monotone sizing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import row_key, close_rows, data_dir, rows_of
from traywise import jobs
from traywise.operators import inventory as inv
from traywise.plans import efficiency as EF
from traywise.plans import workbooks as WB
from traywise.sources.tables import read_table


def _sorted(df):
    return sorted(rows_of(df.toPandas()), key=row_key)


def test_repartitioning_does_not_change_results(spark):
    tables = data_dir("sf0.001")
    daily = read_table(spark, tables, "daily_sales")
    weekly = read_table(spark, tables, "weekly_usage")
    base = _sorted(EF.projection_efficiency(daily, weekly))
    shuffled = _sorted(EF.projection_efficiency(daily.repartition(7, "date"), weekly.repartition(3)))
    close_rows(base, shuffled)
    cells = read_table(spark, tables, "projection_cells")
    assert _sorted(WB.extract_daily_sales(cells)) == _sorted(WB.extract_daily_sales(cells.repartition(5, "row")))


def test_one_store_never_changes_another(spark):
    tables = data_dir("sf0.001")
    daily = read_table(spark, tables, "daily_sales")
    weekly = read_table(spark, tables, "weekly_usage")
    stores = sorted(r[0] for r in daily.select("store_id").distinct().collect())
    keep, drop = stores[0], stores[1:]
    alone = EF.store_waste_cost(EF.projection_efficiency(daily.filter(F.col("store_id") == keep), weekly))
    together = EF.store_waste_cost(EF.projection_efficiency(daily, weekly)).filter(F.col("store_id") == keep)
    close_rows(_sorted(alone), _sorted(together))
    assert drop


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 5000, allow_nan=False), st.floats(0, 5000, allow_nan=False)),
                min_size=1, max_size=5))
def test_larger_tray_value_never_needs_more_trays(spark, sales):
    rows = [(1, dt.date(2025, 1, 1) + dt.timedelta(days=i), am, pm) for i, (am, pm) in enumerate(sales)]
    df = spark.createDataFrame(rows, "store_id long, date date, am_projected_sales double, pm_projected_sales double")
    sized = inv.tray_sizing(df, (250, 275, 300, 325)).select("date", "tray_value", "am_trays", "pm_trays")
    by_day = {}
    for r in sized.collect():
        by_day.setdefault(r.date, []).append((r.tray_value, r.am_trays, r.pm_trays))
    for values in by_day.values():
        values.sort()
        for (_, a1, p1), (_, a2, p2) in zip(values, values[1:]):
            assert a2 <= a1 and p2 <= p1


def test_every_training_date_precedes_every_test_date(spark):
    folds = jobs.expanding_folds(spark, data_dir("sf0.001"))
    bounds = folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("role") == "test", F.col("date"))).alias("first_test"),
        F.max(F.when(F.col("role") == "test", F.col("date"))).alias("last_test")).orderBy("fold").collect()
    for r in bounds:
        assert r.last_train < r.first_test
    for a, b in zip(bounds, bounds[1:]):
        assert a.last_test < b.first_test


def test_flagship_filters_reach_the_parquet_scan(spark, capsys):
    jobs.projection_efficiency(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date,2025-01-01)" in plan and "LessThan(date,2025-10-08)" in plan
    assert "EqualTo(item,French Bread 32 ct)" in plan
    daily_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "date:date" in line]
    assert daily_schema and all("sheet" not in line for line in daily_schema)

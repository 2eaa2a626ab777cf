"""Plan against usage on small hand-built tables."""

import datetime as dt

import pytest

from traywise.plans import efficiency as EF
from traywise.schemas import DAILY_SALES, WEEKLY_USAGE

ITEM = "French Bread 32 ct"


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SALES)


def _weekly(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_USAGE)


def _w(week, actual, theoretical, variance, variance_usd, store=1, item=ITEM, year=2025, file="w.xlsx"):
    return (store, item, actual, theoretical, None, variance, variance_usd, 47.2, 49.0, -1.8,
            None, None, None, week, year, file)


SAMPLE_DAILY = [
    (1, dt.date(2025, 1, 1), 1125.50, "Projection Sheet", 4.0, 3.0, 2.0, 6.0),
    (1, dt.date(2025, 1, 2), 1840.20, "Projection Sheet", 5.0, 4.0, 2.0, 7.0),
    (1, dt.date(2025, 1, 3), 2215.75, "Projection Sheet", 6.0, 4.0, 3.0, 9.0),
    (1, dt.date(2025, 1, 4), 1960.40, "Projection Sheet", 5.0, 4.0, 2.0, 7.0),
    (1, dt.date(2025, 1, 5), 1510.10, "Projection Sheet", 4.0, 3.0, 2.0, 6.0),
]
SAMPLE_WEEKLY = [_w(1, 560.0, 525.0, -35.0, -17.5), _w(2, 602.0, 575.0, -27.0, -13.5),
                 _w(3, 588.0, 590.0, 2.0, 1.0), _w(4, 630.0, 610.0, -20.0, -10.0)]


def test_sample_week(spark):
    rows = EF.projection_efficiency(_daily(spark, SAMPLE_DAILY), _weekly(spark, SAMPLE_WEEKLY)).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    expected = {
        "week": 1, "projected_am": 24, "projected_pm": 11, "projected_total": 35, "total_sales": 8651.95,
        "projected_breads": 420, "projected_vs_actual_usage": -140, "projected_vs_theoretical_usage": -105,
        "projected_vs_actual_usage_$": -70, "unused_breads_from_usage_variance": 35, "unused_breads_$": 17.5,
        "projected_unused_breads_vs_theoretical": -105, "projected_unused_gap": -140,
        "actual_per_projected_unit": 16, "theoretical_per_projected_unit": 15,
        "usage_variance_per_projected_unit": -1, "projected_as_theoretical_usage": 525,
        "projected_vs_theoretical_error": 0, "projected_vs_actual_error": -35,
    }
    for k, v in expected.items():
        assert r[k] == pytest.approx(v), k
    corr = EF.correlation_matrix(EF.projection_efficiency(_daily(spark, SAMPLE_DAILY), _weekly(spark, SAMPLE_WEEKLY)))
    assert corr.count() == 64 and corr.filter("corr is not null").count() == 0


def test_scale_is_mean_of_ratios(spark):
    daily = [(1, dt.date(2025, 1, 1), 1.0, "Projection Sheet", 10.0, 0.0, 0.0, 10.0),
             (1, dt.date(2025, 1, 8), 1.0, "Projection Sheet", 20.0, 0.0, 0.0, 20.0)]
    weekly = [_w(1, 100.0, 100.0, 0.0, 0.0), _w(2, 400.0, 400.0, 0.0, 0.0)]
    eff = EF.projection_efficiency(_daily(spark, daily), _weekly(spark, weekly))
    assert EF.store_projection_scale(eff).first().scale == pytest.approx(15.0)
    errors = sorted(r.projected_vs_theoretical_error for r in eff.collect())
    assert errors == pytest.approx([-100.0, 50.0])


def test_zero_divisors_are_null_and_skipped(spark):
    daily = [(1, dt.date(2025, 1, 1), 1.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 8), 1.0, "Projection Sheet", 2.0, 0.0, 1.0, 3.0)]
    weekly = [_w(1, 10.0, 12.0, 0.0, 0.0), _w(2, 30.0, 36.0, 6.0, 3.0)]
    eff = EF.projection_efficiency(_daily(spark, daily), _weekly(spark, weekly)).orderBy("week").collect()
    assert eff[0].projected_total == 0 and eff[0].actual_per_projected_unit is None
    assert eff[0]["projected_vs_actual_usage_$"] is None
    assert eff[1].projected_as_theoretical_usage == pytest.approx(36.0)
    waste = EF.store_waste_cost(EF.projection_efficiency(_daily(spark, daily), _weekly(spark, weekly))).first()
    assert (waste.weeks, waste.unused_breads, waste.unused_cost) == (2, -6.0, -3.0)


def test_other_items_and_repeats(spark):
    weekly = SAMPLE_WEEKLY + [_w(1, 1.0, 1.0, 0.0, 0.0, item="Cups 32 oz"), _w(1, 560.0, 525.0, -35.0, -17.5, year=2024)]
    eff = EF.projection_efficiency(_daily(spark, SAMPLE_DAILY), _weekly(spark, weekly))
    assert eff.count() == 2
    assert EF.projection_efficiency(_daily(spark, SAMPLE_DAILY), _weekly(spark, weekly), year=2025).count() == 1


def test_correlation_pairs_use_own_complete_rows(spark):
    import pandas as pd
    pdf = pd.DataFrame({"store_id": [1] * 5, "a": [1.0, 2.0, 3.0, 4.0, None], "b": [2.0, 4.0, 6.0, 9.0, 1.0],
                        "c": [5.0, 5.0, 5.0, 5.0, 5.0]})
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): r.corr for r in EF.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == got[("b", "a")] == pytest.approx(pdf[["a", "b"]].dropna().corr().iloc[0, 1])


def test_daily_usage_estimate_spreads_weekly_usage_by_sales(spark):
    daily = [(1, dt.date(2025, 1, 1), 100.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 2), 300.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 2), 300.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 8), 0.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 9), 0.0, "Projection Sheet", None, None, None, None),
             (1, dt.date(2025, 1, 15), 50.0, "Projection Sheet", None, None, None, None)]
    weekly = [_w(1, 40.0, 0.0, 0.0, 0.0), _w(2, 10.0, 0.0, 0.0, 0.0), _w(2, 30.0, 0.0, 0.0, 0.0, file="b")]
    got = {r.date.day: r.bread_used_est for r in EF.estimate_daily_usage(
        _daily(spark, daily), _weekly(spark, weekly)).collect()}
    assert got == pytest.approx({1: 10.0, 2: 30.0, 8: 10.0, 9: 10.0})


def test_daily_usage_estimate_leaves_out_other_years(spark):
    daily = [(1, dt.date(2025, 1, 1), 100.0, "Projection Sheet", None, None, None, None)]
    weekly = [_w(1, 40.0, 0.0, 0.0, 0.0), _w(1, 90.0, 0.0, 0.0, 0.0, year=2024), _w(1, 90.0, 0.0, 0.0, 0.0, year=2026)]
    rows = EF.estimate_daily_usage(_daily(spark, daily), _weekly(spark, weekly)).collect()
    assert [r.bread_used_est for r in rows] == [40.0]

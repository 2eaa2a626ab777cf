"""Tray policies on a small table whose results were worked out by hand."""

import datetime as dt

import pytest

from tests.test_efficiency import SAMPLE_DAILY, SAMPLE_WEEKLY, _daily, _w, _weekly
from traywise.plans import efficiency as EF
from traywise.plans import scenarios as SC
from traywise.schemas import SHIFT_SALES

# Trays at 275: 4 + 2, 5 + 2, then 1 + 0. Trays at 300: 4 + 2, 4 + 1, then 1 + 0. A tray holds 12 breads.
SHIFTS = [(1, dt.date(2025, 1, 1), 1100.0, 1100.0), (1, dt.date(2025, 1, 2), 1200.0, 600.0), (1, dt.date(2025, 1, 8), 275.0, 0.0)]
USAGE = [_w(1, 160.0, 150.0, -10.0, -5.0), _w(2, 20.0, 10.0, 4.0, 2.0)]


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(SHIFTS, SHIFT_SALES), _weekly(spark, USAGE)


def _holds(row, expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_compare_tray_values(tables):
    first, second = SC.compare_tray_values(*tables).orderBy("week").collect()
    _holds(first, {"projected_breads_275": 156, "projected_breads_300": 132, "difference_300_minus_275": -24,
                   "projected_vs_actual_275": -4, "projected_vs_actual_300": -28, "projected_vs_theoretical_275": 6,
                   "projected_vs_theoretical_300": -18, "unused_breads_from_usage_variance": 10, "unused_breads_$": 5})
    _holds(second, {"projected_breads_275": 12, "projected_breads_300": 12, "difference_300_minus_275": 0,
                    "projected_vs_theoretical_275": 2, "unused_breads_from_usage_variance": -4, "unused_breads_$": -2})


def test_scenario_summary_and_preview(tables):
    scenarios = SC.compare_tray_values(*tables)
    _holds(SC.scenario_summary(scenarios).first(), {
        "weeks": 2, "avg_projected_breads_275": 84, "avg_projected_breads_300": 72, "avg_difference_300_minus_275": -12,
        "avg_projected_vs_theoretical_275": 4, "avg_projected_vs_theoretical_300": -8,
        "avg_unused_breads_from_usage_variance": 3, "total_unused_cost": 3})
    assert [(r.position, r.week, r.actual_usage) for r in SC.scenario_first_periods(scenarios, n=1).collect()] == [(1, 1, 160)]


def test_tray_value_sweep(tables):
    found = {r.tray_value: (r.weeks, r.mean_gap, r.mean_abs_gap) for r in SC.tray_value_sweep(*tables, tray_values=(275, 300)).collect()}
    assert found == {275: (2, 4.0, 4.0), 300: (2, -8.0, 10.0)}


def test_efficiency_summary(spark):
    # One week is compared: 35 trays of 12 breads against a usage of 560 and a theoretical one of 525.
    efficiency = EF.projection_efficiency(_daily(spark, SAMPLE_DAILY), _weekly(spark, SAMPLE_WEEKLY))
    _holds(EF.efficiency_summary(efficiency).first(), {
        "weeks": 1, "avg_projected_breads": 420, "avg_actual_usage": 560, "avg_unused_breads_from_usage_variance": 35,
        "avg_unused_breads_$": 17.5, "avg_projected_vs_actual_usage": -140, "avg_projected_vs_theoretical_usage": -105,
        "avg_actual_per_projected_unit": 16, "avg_theoretical_per_projected_unit": 15})

"""Windows answered from derived tables, bars stored under wrong times, and retention of month copies."""

import os

import pytest
from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators import calendar, presence, resolution, rollup, window_metrics
from sessionbars.plans import analytics
from sessionbars.sources import tables

NINE = 1738335600  # 09:00 in Chicago on 2025-01-31


def _bars(spark, stored):
    """Made-up bars from (instant, stored date, stored minute)."""
    return spark.createDataFrame([(1, ts, day, m, 5., 5., 5., 5., 1, 1, None) for ts, day, m in stored], schemas.MINUTE_BARS)


def test_an_instant_under_two_half_hours_counts_once_at_both_resolutions(spark):
    for other in (603, 543, 570):  # another half hour, the same one, and the next one
        bars = _bars(spark, [(NINE, 20250131, 540), (NINE, 20250131, other), (NINE + 86400, 20250201, 540)])
        got = resolution.window_bars_auto_resolution(bars, rollup.rollup_30m_with_instants(bars), {"day": [win.RTH]})
        assert {(r.trading_date_ct_int, r.bar_count, r.volume) for r in got.collect()} == {(20250131, 1, 2), (20250201, 1, 1)}


def test_a_bar_off_the_full_minute_fills_no_gap(spark):
    day = [(NINE - 57600 + 60 * i, 20250131, (1020 + i) % 1440) for i in range(1380)]
    missing = day.pop(5)
    runs = calendar.minute_gap_report(_bars(spark, [*day, (missing[0] + 30, *missing[1:])]))
    assert [tuple(r)[2:] for r in runs.collect()] == [(missing[0], missing[0], 1)]


def test_an_instant_under_several_minutes_counts_once(spark):
    bars = _bars(spark, [(NINE, 20250131, m) for m in (540, 541, 603, 20)] + [(NINE + 60, 20250131, 541), (NINE + 3600, 20250201, 600)])
    rows = presence.present_minutes(bars)
    grid = {(r.start_minute_ct, r.end_minute_ct): r for r in presence.window_support_grid(rows, 0.999).collect()}
    for w in (win.RTH, DayWindow("A", 540, 569), DayWindow("B", 570, 29), DayWindow("C", 541, 603)):
        want = {r.trading_date_ct_int: r for r in window_metrics.window_coverage(bars, [w], 0.999).collect()}
        got = {r.trading_date_ct_int: r for r in presence.coverage_from_presence(rows, w, 0.999).collect()}
        assert {d: r.observed_bar_count for d, r in got.items()} == {d: r.observed_bar_count for d, r in want.items()}
        if w.name != "C":
            assert grid[w.start, w.end].mean_missing_ratio == pytest.approx(sum(r.missing_ratio for r in want.values()) / 2)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_windows_from_presence_equal_those_from_bars(spark, data_root, folder):
    bars = tables.minute_bars(spark, os.path.join(data_root, folder))
    windows = [win.ON, win.RTH, DayWindow("DRIVE", 510, 524), DayWindow("NIGHT", 1431, 127), DayWindow("ALL", 0, 1439), DayWindow("ONE", 90, 90)]
    columns = ["instrument_id", "trading_date_ct_int", "observed_bar_count", "expected_bar_count", "missing_bar_count", "missing_ratio", "is_complete", "reason"]
    rows = presence.present_minutes(bars)
    want = window_metrics.window_coverage(bars, windows)
    for w in windows:
        a, b = want.where(F.col("window_name") == w.name).select(*columns), presence.coverage_from_presence(rows, w).select(*columns)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_grid_of_windows(spark, data_root):
    base = os.path.join(data_root, "odd")
    grid = analytics.window_support_grid(spark, base)
    assert grid.count() == 2304 * tables.minute_bars(spark, base).select("instrument_id").distinct().count()
    aligned = [win.ON, win.RTH, DayWindow("LATE", 1410, 29), DayWindow("ALL", 0, 1439)]
    judged = window_metrics.window_coverage(tables.minute_bars(spark, base), aligned)
    want = {(r.instrument_id, r.window_name): tuple(r)[2:] for r in judged.groupBy("instrument_id", "window_name").agg(
        F.count("*"), F.count_if("is_complete"), F.count_if(F.col("reason") == "NO_DATA"), F.avg("missing_ratio")).collect()}
    found = {(r.instrument_id, r.start_minute_ct, r.end_minute_ct): tuple(r)[3:] for r in grid.collect()}
    for (instrument, name), figures in want.items():
        w = next(w for w in aligned if w.name == name)
        assert found[instrument, w.start, w.end] == pytest.approx(figures)

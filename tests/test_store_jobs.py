"""Jobs that write, repair or report from a bar store, against plain replays and their own laws."""

import datetime
import os

import pytest

from sessionbars import schemas
from sessionbars.functions import text
from sessionbars.operators import analyses, ingest, merge, rollup, saved_windows
from sessionbars.operators import window_metrics as wm
from sessionbars.plans import analytics, loads, report
from sessionbars.sources import tables
from sessionbars.sources.store import BarStore

DAY_START = 1736204400  # 2025-01-06 17:00 in Chicago, when trading date 2025-01-07 starts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _day(instrument, day, price_at, step=1):
    """A whole made-up trading day of one-minute bars around the given prices."""
    date = datetime.date(2025, 1, 7) + datetime.timedelta(days=day)
    out = []
    for i in range(0, 1380, step):
        p = float(price_at((1020 + i) % 1440))
        out.append((instrument, DAY_START + 86400 * day + 60 * i, int(date.strftime("%Y%m%d")), (1020 + i) % 1440,
                    p, p + 1, p - 1, p, 10 + i % 7, 2, None))
    return out


def test_breakout_and_return_to_the_level(spark):
    def prices(minute):  # overnight range 99 to 101; the session leaves it upwards twice, then falls below it
        return {520: 103, 521: 107, 530: 102, 531: 100, 540: 110, 700: 90}.get(minute, 100)
    rows = _day(1, 0, prices) + _day(1, 1, lambda m: 100)  # a touch of the range on the second day is no break
    got = _rows(analyses.breakout_retrace(spark.createDataFrame(rows + rows[:50], schemas.MINUTE_BARS)))
    at = {r[3]: r[1] for r in rows[:1380]}
    assert got == [(1, 20250107, "down", 99.0, at[700], at[701], 1, 10.0), (1, 20250107, "up", 101.0, at[520], at[522], 2, 7.0)]


def test_break_that_never_returns(spark):
    rows = _day(1, 0, lambda m: 100 if m >= 1020 or m < 950 else 105)
    got = _rows(analyses.breakout_retrace(spark.createDataFrame(rows, schemas.MINUTE_BARS)))
    at = {r[3]: r[1] for r in rows}
    assert got == [(1, 20250107, "up", 101.0, at[950], None, None, 5.0)]


def test_breakouts_match_the_daily_range_breaks(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    daily = analytics.range_break_daily(spark, base).where("is_included")
    want = {(r.instrument_id, r.trading_date_ct_int, d) for r in daily.collect() for d in ("up", "down") if r[f"broke_{d}"]}
    rows = analytics.breakout_retrace(spark, base).collect()
    assert {(r.instrument_id, r.trading_date_ct_int, r.direction) for r in rows} == want and len(rows) == len(want)


def test_revisions_lead_from_old_to_new_statistics(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    after = BarStore(spark, os.path.join(scratch_dir, "after"))
    loads.write_merged(spark, base, after)

    def table(bars):
        rows = wm.session_summary_daily(bars).collect()
        return {(r.instrument_id, r.trading_date_ct_int, r.session): (
            r.open, r.high, r.low, r.close, r.volume, r.trades_count, r.bar_count, r.is_complete) for r in rows}

    old, new = table(tables.minute_bars(spark, base)), table(after.read("minute_bars"))
    nothing = (None,) * 8
    want = {k: ("added" if k not in old else "dropped" if k not in new else "revised", old.get(k, nothing), new.get(k, nothing))
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    got = {tuple(r[:3]): (r[3], tuple(r[4::2]), tuple(r[5::2])) for r in loads.session_summary_revisions(spark, base).collect()}
    assert want and got == want


def test_report_from_half_hour_bars_agrees_with_one_minute_bars(spark, scratch_dir):
    rows = [b for day in range(4) for b in _day(1, day, lambda m, d=day: 100 + d + (m % 50) / 10)] + _day(2, 1, lambda m: 50)
    bars = spark.createDataFrame(rows, schemas.MINUTE_BARS)
    store = BarStore(spark, scratch_dir)
    store.overwrite("instruments", spark.createDataFrame([(1, "AAA", None, "x"), (2, "BBB", None, "x")], schemas.INSTRUMENTS))
    store.overwrite("bars_30m", rollup.rollup_30m(bars))
    got = {(r.section, r.metric): r.value for r in report.symbol_stats(store, ["AAA", "nope"], 20250108, 20250110).collect()}
    ranged = bars.where("instrument_id = 1 and trading_date_ct_int between 20250108 and 20250110")
    gaps = analyses.gap_fill_summary(analyses.gap_fill_daily(ranged)).first().asDict()
    breaks = analyses.range_break_summary(analyses.range_break_daily(ranged)).first().asDict()
    want = {("gap_fill", k): v for k, v in gaps.items()} | {("range_break", k): v for k, v in breaks.items()}
    for r in analyses.metrics_summary(wm.session_summary_daily(ranged), ["instrument_id", "session"]).collect():
        want |= {(r.session, k): v for k, v in r.asDict().items() if k != "session"}
    want = {k: v for k, v in want.items() if k[1] != "instrument_id"}
    assert gaps["total_pairs_evaluated"] == 2 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_registering_symbols_twice_adds_them_once(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    store = BarStore(spark, scratch_dir)
    store.overwrite("instruments", tables.instruments(spark, base))
    loads.register_symbols(store, tables.bar_loads(spark, base))
    once = _rows(store.read("instruments"))
    loads.register_symbols(store, tables.bar_loads(spark, base))
    assert _rows(store.read("instruments")) == once
    assert {r[1] for r in once} >= {r.symbol for r in tables.bar_loads(spark, base).collect()}


def test_range_scan_reads_only_the_months_of_the_range(spark, scratch_dir):
    store = BarStore(spark, scratch_dir)
    store.overwrite("minute_bars", spark.createDataFrame(_day(1, 0, lambda m: 5, 60) + _day(1, 40, lambda m: 5, 60), schemas.MINUTE_BARS))
    df = store.read_dates("minute_bars", 20250201, 20250228)
    assert {r.trading_date_ct_int for r in df.collect()} == {20250216}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trading_month" in plan


def test_wall_times_around_clock_changes_and_in_legacy_zones(spark):
    # Made-up wall times. 2025: forward on 9 March, back on 2 November in Chicago.
    cases = [("America/Chicago", "2025-03-09 02:30", "nonexistent", None), ("America/Chicago", "2025-11-02 01:30", "ambiguous", -300),
             ("America/Chicago", "2025-07-01 12:00", "ok", -300), ("EST", "2025-07-01 12:00", "ok", -300),
             ("HST", "2025-07-01 12:00", "ok", -600), ("ROC", "2025-07-01 12:00", "ok", 480),
             ("GMT+0", "2025-07-01 12:00", "ok", 0), ("est", "2025-07-01 12:00", "bad_zone", None)]
    header = ["time", "open", "high", "low", "close", "volume", "# of trades"]
    asked = datetime.datetime(2025, 1, 1)
    files = spark.createDataFrame([(i, "a.csv", "X", c[0], "skip", asked, header) for i, c in enumerate(cases)], schemas.BAR_LOADS)
    records = spark.createDataFrame([(i, "a.csv", 2, [c[1], "1", "1", "1", "1", "1", "1"]) for i, c in enumerate(cases)], schemas.LOAD_ROWS)
    got = {r.load_id: r for r in ingest.LoadChecks(spark, files, records).localized().collect()}
    for i, (zone, wall, status, offset) in enumerate(cases):
        assert (got[i].zone, got[i].status, got[i].offset_minutes) == (zone, status, offset)
        if offset is not None:
            utc = datetime.datetime.fromisoformat(wall).replace(tzinfo=datetime.timezone.utc).timestamp()
            assert got[i].ts_utc == utc - offset * 60
    assert set(text.LEGACY_ZONES) <= set(text.valid_zone_names(spark))


def _batch(spark, rows):
    """Batches from (load_id, instant, price) of one instrument, all with the policy 'overwrite'."""
    t = datetime.datetime(2025, 1, 1)
    full = [(n, t + datetime.timedelta(seconds=n), "overwrite", 1, ts, 20250107, 0, v, v, v, v, 1, 1, n) for n, ts, v in rows]
    return spark.createDataFrame(full, "load_id bigint, requested_at timestamp, merge_policy string, "
                                 + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MINUTE_BARS))


def test_reports_on_overlapping_late_and_correcting_loads(spark):
    batches = _batch(spark, [(1, 0, 5.0), (1, 60, 5.0), (2, 60, 6.0), (2, 120, 5.0), (3, 0, 5.0), (3, 60, 6.0)])
    store = spark.createDataFrame([(1, 0, 20250107, 0, 4.0, 4.0, 4.0, 4.0, 1, 1, None), (1, 90, 20250107, 1, 4.0, 4.0, 4.0, 4.0, 1, 1, None)],
                                  schemas.MINUTE_BARS)
    assert _rows(merge.load_overlap_pairs(batches)) == [(1, 2, 1, 1, 1), (1, 3, 1, 2, 1), (2, 3, 1, 1, 0)]
    diffs = merge.correction_diff(store, merge.sequenced(batches, store)).select("load_id", "ts_start_utc", "old_open", "new_open")
    assert _rows(diffs) == [(1, 0, 4.0, 5.0), (2, 60, 5.0, 6.0)]
    late = merge.late_bar_report(store, batches).select("load_id", "prior_max_ts", "n_batch_keys", "n_late")
    assert _rows(late) == [(1, 90, 2, 2), (2, 90, 2, 1), (3, 120, 2, 2)]
    bounds = merge.import_bounds(batches).select("load_id", "ts_min_utc", "ts_max_utc")
    assert _rows(bounds) == [(1, 0, 60), (2, 60, 120), (3, 0, 60)]


def test_repeated_instants_of_a_file_keep_the_lowest_line(spark):
    cols = "load_id bigint, line int, ts_utc bigint, open double, high double, low double, close double, volume bigint, trades_count bigint"
    rows = [(1, 4, 60, 1., 1., 1., 1., 1, 1), (1, 2, 60, 1., 1., 1., 1., 1, 1), (1, 3, 120, 1., 1., 1., 1., 1, 1),
            (1, 5, 120, 2., 2., 2., 2., 1, 1), (1, 6, 180, 1., 1., 1., 1., 1, 1), (1, 7, None, 1., 1., 1., 1., 1, 1)]
    got = ingest.batch_duplicate_keys(spark.createDataFrame(rows, cols))
    assert _rows(got) == [(1, 120, 2, 3, True), (1, 60, 2, 2, False)]


def test_bars_in_several_saved_windows(spark):
    names = [("night", "TRADING_DATE_CT", 1430, 5, None), ("early", "TRADING_DATE_CT", 0, 9, None), ("bad", "OTHER", 0, 9, None)]
    minutes = [1429, 1430, 3, 5, 6, 9, 10]
    bars = spark.createDataFrame([(1, 60 * m, 20250107, m, 1., 1., 1., 1., v, 1, None) for m in minutes for v in (1, 2)], schemas.MINUTE_BARS)
    got = {(r.ct_minute_of_day, r.window_name) for r in saved_windows.window_slice(bars, spark.createDataFrame(names, schemas.TIME_WINDOWS)).collect()}
    assert got == {(1430, "night"), (3, "night"), (5, "night"), (3, "early"), (5, "early"), (6, "early"), (9, "early")}


def test_approximate_statistics_equal_the_exact_counts_and_lie_among_the_values(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r.instrument_id: r for r in analytics.window_metrics_summary(spark, base).collect()}
    rough = {r.instrument_id: r for r in analytics.window_metrics_summary_approx(spark, base).collect()}
    values = {}
    for r in analytics.window_metrics_daily(spark, base).where("is_complete").collect():
        values.setdefault(r.instrument_id, []).append(r.range)
    assert exact.keys() == rough.keys() and values
    for k, r in rough.items():
        assert r.included_days == exact[k].included_days == len(values.get(k, []))
        if k in values:
            ranked = sorted(values[k])
            assert r.median_range in ranked[(len(ranked) - 1) // 2:len(ranked) // 2 + 1]


def test_analyses_of_chosen_symbols_and_dates(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ids = {r.symbol: r.instrument_id for r in tables.instruments(spark, base).collect()}
    everything = analytics.range_break_daily(spark, base).collect()
    symbol = next(s for s, i in ids.items() if i == everything[0].instrument_id)
    dates = sorted(r.trading_date_ct_int for r in everything if r.instrument_id == ids[symbol])
    chosen = analytics.Selection([symbol, "nope"], dates[1], dates[-2])
    want = [r for r in everything if r.instrument_id == ids[symbol] and dates[1] <= r.trading_date_ct_int <= dates[-2]]
    assert want and sorted(analytics.range_break_daily(spark, base, chosen).collect()) == sorted(want)

"""Calendar fields, session labels, windows, resolution choice and the missing-data policy."""

import os

import pytest
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.functions import windows as win
from sessionbars.operators import bars
from sessionbars.sources import store


def _one(spark, expr, value, type_="bigint"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("ts, minute, day", [
    (1735828200, 510, 20250102),   # 2025-01-02 08:30 CT
    (1735858740, 1019, 20250102),  # 16:59 CT stays on the same trading date
    (1735858800, 1020, 20250103),  # 17:00 CT rolls to the next date
    (1762065000, 90, 20251102),    # 01:30 CDT, first of the repeated autumn hour
    (1762068600, 90, 20251102),    # 01:30 CST, second occurrence
])
def test_minute_and_trading_date(spark, ts, minute, day):
    assert _one(spark, cal.ct_minute_of_day, ts) == minute
    assert _one(spark, cal.trading_date_int, ts) == day


def test_trading_day_lengths_across_clock_changes(spark):
    assert _one(spark, cal.trading_day_minutes, 20250309, "int") == 1380
    assert _one(spark, cal.trading_day_minutes, 20251102, "int") == 1500
    assert _one(spark, cal.trading_day_minutes, 20250310, "int") == 1440
    assert _one(spark, cal.trading_day_start_utc, 20250102, "int") == 1735772400


def test_local_time_conversion_and_gap(spark):
    df = spark.createDataFrame([("2025-11-02 01:30:00",), ("2025-03-09 02:30:00",), ("2025-01-01 08:30:00",)], "s string")
    local = F.col("s").cast("timestamp_ntz")
    rows = df.select(cal.local_to_epoch(local, "America/Chicago").alias("t")).collect()
    assert rows[0].t == 1762065000  # ambiguous: earlier instant
    assert rows[2].t == 1735741800


@pytest.mark.parametrize("b, session, idx, tpo", [
    (1020, "ON", 0, "a"), (0, "ON", 14, "o"), (330, "ON", 25, "z"), (360, "ON", 26, "aa"), (480, "ON", 30, "ae"),
    (510, "RTH", 0, "A"), (930, "RTH", 14, "O"), (960, None, None, None), (990, None, None, None),
])
def test_session_labels(spark, b, session, idx, tpo):
    df = spark.createDataFrame([(b,)], "b int")
    r = df.select(cal.session_of_minute("b").alias("s"), cal.period_index("b").alias("i"),
                  cal.tpo_label("b").alias("t")).first()
    assert (r.s, r.i, r.t) == (session, idx, tpo)


def test_pair_verdicts_follow_the_minutes_of_both_windows(spark):
    cases = [(540, 600, 580, 650), (600, 700, 510, 599), (1080, 1199, 510, 959), (1020, 509, 510, 959), (1000, 1030, 510, 600),
             (510, 600, 1000, 1030), (1020, 1019, 510, 600), (510, 959, 1020, 509), (1400, 10, 11, 12), (960, 1019, 1020, 1100)]

    def expected(ys, ye, xs, xe):
        y, x = ([(s + k) % 1440 for k in range((e - s) % 1440 + 1)] for s, e in ((ys, ye), (xs, xe)))
        if set(y) & set(x):
            return "overlap"
        if any({1019, 1020} <= set(w) for w in (y, x)):
            return "straddles_rollover"
        return "valid" if (y[-1] - 1020) % 1440 < (x[0] - 1020) % 1440 else "order"

    rows = spark.createDataFrame(cases, "ys int, ye int, xs int, xe int")
    got = rows.select("*", win.pair_verdict(*map(F.col, rows.columns)).alias("verdict")).collect()
    assert [r.verdict for r in got] == [expected(*c) for c in cases]


def test_analyses_refuse_windows_out_of_order(spark, data_root):
    from sessionbars.operators import window_metrics as wm
    from sessionbars.sources import tables

    bars = tables.minute_bars(spark, f"{data_root}/sf0.001")
    with pytest.raises(Exception, match="RTH must end before ON starts: order"):
        wm.window_pair(bars, x=win.ON, y=win.RTH).collect()


def test_saved_windows_match_a_plain_replay(spark, data_root):
    from collections import Counter

    from sessionbars.operators import saved_windows
    from sessionbars.sources import tables

    base = f"{data_root}/odd"
    windows = tables.time_windows(spark, base)
    valid = {w.name: {(w.start + k) % 1440 for k in range((w.end - w.start) % 1440 + 1)} for w in saved_windows.window_list(windows)}
    bars = tables.minute_bars(spark, base)
    minutes = Counter(r.ct_minute_of_day for r in bars.select("instrument_id", "ts_start_utc", "trading_date_ct_int", "ct_minute_of_day").distinct().collect())
    got = {r.window_name: r["count"] for r in saved_windows.window_slice(bars, windows).groupBy("window_name").count().collect()}
    assert got == {n: c for n, held in valid.items() if (c := sum(minutes[m] for m in held))}
    assert saved_windows.window_pair_rules(windows).count() == len(valid) * (len(valid) - 1)


def test_matrix_agrees_with_the_single_pair(spark, data_root):
    from sessionbars.operators import analyses, saved_windows
    from sessionbars.sources import tables

    base = f"{data_root}/sf0.001"
    bars = tables.minute_bars(spark, base)
    one = analyses.range_break_summary(analyses.range_break_daily(bars)).collect()
    many = saved_windows.range_break_matrix(bars, tables.time_windows(spark, base)).where("y_name = 'ON' and x_name = 'RTH'").collect()
    fields = ["instrument_id", "days_in_range", "total_days_evaluated", "break_up_count", "break_down_count", "no_break_count"]
    assert sorted(tuple(r[f] for f in fields) for r in one) == sorted(tuple(r[f] for f in fields) for r in many)


@pytest.mark.parametrize("observed, expected, tol, complete, reason", [
    (30, 30, 0.0, True, None),
    (29, 30, 0.0, False, "MISSING_EXCEEDS_TOLERANCE"),
    (27, 30, 0.1, True, None),
    (24, 30, 0.2, True, None),
    (0, 30, 1.0, False, "NO_DATA"),
])
def test_coverage_verdicts(spark, observed, expected, tol, complete, reason):
    df = spark.createDataFrame([(observed, expected)], "o bigint, e bigint")
    cov = win.coverage_columns(F.col("o"), F.col("e"), tol)
    r = df.select(*[c.alias(n) for n, c in cov.items()]).first()
    assert (r.is_complete, r.reason) == (complete, reason)


def test_daily_analyses_take_more_partitions_for_larger_tables(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "bars")
    spark.range(20000).selectExpr("id % 3 as instrument_id", "cast(id % 400 as int) as trading_date_ct_int", "id as ts_start_utc").write.parquet(path)
    stored = spark.read.parquet(path)
    size = store.input_bytes(stored)
    assert size == sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    monkeypatch.setattr(bars, "PART_BYTES", size // 50)
    assert bars.distinct_bars(stored).rdd.getNumPartitions() > 50
    assert bars.distinct_bars(stored).count() == 20000

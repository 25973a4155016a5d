"""Alarms of a bar stream: what stands at the end, and what was logged on the way."""

import os

from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.operators.calendar import minute_gap_report
from sessionbars.sources import tables
from sessionbars.streaming.silence_alarms import SilenceAlarms

DAY, START = 20240110, 1704841200  # 17:00 CT on 9 January 2024


def _write(spark, folder, rows):
    """Add a file of made-up bars, given as instrument and minute of the trading day."""
    bars = spark.createDataFrame([(i, START + 60 * m, DAY) for i, m in rows], "instrument_id bigint, ts_start_utc bigint, trading_date_ct_int int")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MINUTE_BARS.fields if f.name not in bars.columns]
    bars.select("*", *missing).select(*schemas.BAR_COLUMNS).coalesce(1).write.mode("append").parquet(folder)


def _log(alarms, step):
    return sorted((r.event, r.instrument_id, (r.silent_from_utc - START) // 60) for r in alarms.read("log").where(F.col("step") == step).collect())


def _standing(alarms):
    return sorted((r.instrument_id, (r.silent_from_utc - START) // 60, r.n_minutes) for r in alarms.standing().collect())


def test_alarms_follow_the_clock_and_late_bars_over_restarts(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "bars"), os.path.join(scratch_dir, "out")
    _write(spark, source, [(1, m) for m in range(30)] + [(2, m) for m in range(10)])
    SilenceAlarms(spark, out).run(source)
    assert _log(SilenceAlarms(spark, out), 0) == []

    _write(spark, source, [(1, m) for m in range(30, 41)])  # 30 minutes without a bar of 2 are over when minute 40 comes
    SilenceAlarms(spark, out).run(source)
    assert _log(SilenceAlarms(spark, out), 2) == [("raised", 2, 10)]

    _write(spark, source, [(1, m) for m in range(41, 101)])
    SilenceAlarms(spark, out).run(source)
    assert _log(SilenceAlarms(spark, out), 4) == [] and _standing(SilenceAlarms(spark, out)) == [(2, 10, 90)]

    _write(spark, source, [(2, 50), (2, 50)])  # late: cuts the silence in two long parts
    alarms = SilenceAlarms(spark, out)
    last = alarms.run(source)
    assert _log(alarms, 6) == [("raised", 2, 10), ("raised", 2, 51), ("withdrawn", 2, 10)]
    assert _standing(alarms) == [(2, 10, 40), (2, 51, 49)]

    before = alarms.read("log").collect()
    late = spark.read.parquet(source).where("instrument_id = 2 and ts_start_utc = " + str(START + 3000))
    alarms.take(late, last)  # a step that is repeated after a stop
    assert sorted(alarms.read("log").collect()) == sorted(before)

    assert alarms.run(source) == last
    alarms.close_days(last)
    alarms.close_days(last)
    assert _log(alarms, 7) == [("raised", 1, 101)]
    assert _standing(alarms) == [(1, 101, 1279), (2, 10, 40), (2, 51, 1329)]


def test_arrival_order_does_not_change_what_stands(spark, data_root, scratch_dir):
    bars = tables.minute_bars(spark, os.path.join(data_root, "odd"))
    source = os.path.join(scratch_dir, "bars")
    bars.repartition(3, F.rand(5)).write.parquet(source)
    bars.limit(50).coalesce(1).write.mode("append").parquet(source)
    alarms = SilenceAlarms(spark, os.path.join(scratch_dir, "out"))
    alarms.close_days(alarms.run(source))
    want = minute_gap_report(bars).where("n_minutes >= 30").select("instrument_id", "trading_date_ct_int", "gap_start_utc", F.col("gap_start_utc") + 1800, "n_minutes")
    got = alarms.standing()
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Each alarm that stands was raised once more than it was withdrawn; all others as often.
    balance = alarms.read("log").groupBy("instrument_id", "silent_from_utc").agg(F.sum(F.when(F.col("event") == "raised", 1).otherwise(-1)).alias("n")).where("n != 0")
    assert balance.where("n != 1").count() == 0
    assert sorted(map(tuple, balance.select("instrument_id", "silent_from_utc").collect())) == sorted(map(tuple, got.select("instrument_id", "silent_from_utc").collect()))

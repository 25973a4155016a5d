"""Trading calendar and missing-minute runs.

The calendar has one row per trading date, so it grows with the date span, never
with the number of bars or instruments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.functions import windows as win


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every calendar date from the least to the greatest stored trading date.

    first_ts_utc is 17:00 CT on the day before; n_minutes counts the one-minute
    instants up to 17:00 CT on the date (1380 or 1500 across a clock change), and the
    *_expected columns count those instants that fall in each session.
    """
    bounds = bars.agg(F.min("trading_date_ct_int").alias("lo"), F.max("trading_date_ct_int").alias("hi"))
    dates = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(cal.int_to_date(F.col("lo")), cal.int_to_date(F.col("hi")))).alias("d"))
    d = F.col("trading_date_ct_int")
    df = dates.select(cal.date_to_int(F.col("d")).alias("trading_date_ct_int"))
    return df.select(
        d,
        cal.trading_day_start_utc(d).alias("first_ts_utc"),
        cal.trading_day_minutes(d).alias("n_minutes"),
        *[win.expected_bar_count(d, F.lit(w.start), F.lit(w.end)).cast("int").alias(f"{alias}_expected")
          for alias, w in (("on", win.ON), ("rth", win.RTH), ("full_day", win.FULL_DAY))],
    ).withColumn("is_clock_change", F.col("n_minutes") != cal.MINUTES_PER_DAY)


def day_instants(bars: DataFrame) -> DataFrame:
    """Each row's expected instant `_ts` under the instrument's trading day that it belongs to.

    The 16:00 hour and bars off the full minute give no instant. A day is `_listed` if a row is filed under it; a
    misfiled row's instant belongs to another day than its file.
    """
    stored, derived = F.col("trading_date_ct_int"), cal.trading_date_int("ts_start_utc")
    # The 16:00 hour is the last 60 instants of every trading day; a bar off the full minute is none of them.
    expected = F.when((F.col("ts_start_utc") % 60 == 0) & ~cal.ct_minute_of_day("ts_start_utc").between(960, 1019), F.col("ts_start_utc"))
    rows = bars.select("instrument_id", stored.alias("_stored"), derived.alias("_derived"), expected.alias("_ts"))

    def mark(day: str, ts: Column, is_listed: bool) -> Column:
        return F.struct(F.col(day).alias("trading_date_ct_int"), ts.alias("_ts"), F.lit(is_listed).alias("_listed"))

    nothing = F.lit(None).cast("bigint")
    marks = F.when(F.col("_stored") == F.col("_derived"), F.array(mark("_stored", F.col("_ts"), True))).otherwise(
        F.array(mark("_stored", nothing, True), mark("_derived", F.col("_ts"), False)))
    return rows.select("instrument_id", F.inline(marks))


def missing_runs(present: Column, until: Column | None = None) -> Column:
    """The runs of expected instants of `trading_date_ct_int` that a sorted array of instants lacks, as first instant and length.

    Only instants before `until` count, if it is given; none of the array may be later.
    """
    day = F.col("trading_date_ct_int")
    end = cal.trading_day_end_utc(day) - 3600
    before = F.concat(F.array(cal.trading_day_start_utc(day) - 60), present)
    after = F.concat(present, F.array(end if until is None else F.least(end, until)))
    gaps = F.filter(F.arrays_zip(before.alias("a"), after.alias("b")), lambda p: p["b"] - p["a"] > 60)
    return F.transform(gaps, lambda p: F.struct((p["a"] + 60).alias("first"), ((p["b"] - p["a"]) / 60 - 1).cast("bigint").alias("n")))


def minute_gap_report(bars: DataFrame) -> DataFrame:
    """Runs of consecutive missing one-minute instants in each instrument's trading days.

    Expected instants run from 17:00 CT the day before to 15:59 CT (the 16:00 hour is
    out of session); they are contiguous in UTC even across a clock change. An instant
    is present if the instrument stores any row with it, under whatever trading date. One
    shuffle gathers the instants of an instrument-day (1,500 at most); gaps between neighbours,
    with the minutes just before and after the day added, are the missing runs.
    """
    days = (day_instants(bars).groupBy("instrument_id", "trading_date_ct_int")
            .agg(F.max("_listed").alias("_listed"), F.array_sort(F.collect_set("_ts")).alias("_present")).where("_listed"))
    runs = days.select("instrument_id", "trading_date_ct_int", F.inline(missing_runs(F.col("_present"))))
    return runs.select("instrument_id", "trading_date_ct_int", F.col("first").alias("gap_start_utc"),
                       (F.col("first") + 60 * (F.col("n") - 1)).alias("gap_end_utc"), F.col("n").alias("n_minutes"))

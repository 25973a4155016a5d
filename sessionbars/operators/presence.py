"""Which minutes have bars: one small row per instrument and trading day that answers any time-of-day window.

`minutes` holds a whole number for each half hour of the clock, whose bit k stands for its minute k. Minutes that hold
several instants, as in the repeated autumn hour, are listed in `repeated` once for each further instant. An instant that is
stored under several minutes has these in `shared`, as it counts once in a window that holds more than one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators.bars import DAY_KEY, distinct_bars

HALF_HOURS = 48


def present_minutes(bars: DataFrame) -> DataFrame:
    """The presence row of every instrument and stored trading date, from distinct instants."""
    minute = F.col("ct_minute_of_day")
    instants = distinct_bars(bars, [*DAY_KEY, "ct_minute_of_day", "ts_start_utc"])
    per_minute = instants.groupBy(*DAY_KEY, "ct_minute_of_day").agg(F.count(F.lit(1)).alias("n"))
    more = F.flatten(F.collect_list(F.when(F.col("n") > 1, F.array_repeat(minute, (F.col("n") - 1).cast("int")))))
    halves = per_minute.groupBy(*DAY_KEY, F.floor(minute / 30).cast("int").alias("half")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(minute, F.lit(30)))).alias("bits"), more.alias("more"))
    days = halves.groupBy(*DAY_KEY).agg(F.map_from_entries(F.collect_list(F.struct("half", "bits"))).alias("bits"),
                                        F.array_sort(F.flatten(F.collect_list("more"))).alias("repeated"))
    shared = (instants.groupBy(*DAY_KEY, "ts_start_utc").agg(F.array_sort(F.collect_set("ct_minute_of_day")).alias("m")).where(F.size("m") > 1)
              .groupBy(*DAY_KEY).agg(F.array_sort(F.collect_list("m")).alias("shared")))
    minutes = F.transform(F.sequence(F.lit(0), F.lit(HALF_HOURS - 1)), lambda h: F.coalesce(F.try_element_at("bits", h), F.lit(0)))
    return days.join(shared, DAY_KEY, "left").select(*DAY_KEY, minutes.alias("minutes"), "repeated",
                                                     F.coalesce("shared", F.array().cast("array<array<int>>")).alias("shared"))


def counted_again(start: Column, end: Column) -> Column:
    """How often a window from `start` to `end` counts an instant that it has already counted under another minute."""
    return F.aggregate("shared", F.lit(0), lambda n, minutes: n + F.greatest(
        F.size(F.filter(minutes, lambda m: win.minute_in_window(m, start, end))) - 1, F.lit(0)))


def observed_minutes(window: DayWindow) -> Column:
    """Instants of a presence row inside a window, half-hour aligned or not."""
    inside = [[(m >= window.start) & (m <= window.end) if window.start <= window.end else (m >= window.start) | (m <= window.end)
               for m in range(30 * h, 30 * h + 30)] for h in range(HALF_HOURS)]
    masks = {h: sum(1 << k for k, hit in enumerate(bits) if hit) for h, bits in enumerate(inside)}
    once = sum((F.bit_count(F.get("minutes", F.lit(h)).bitwiseAND(F.lit(mask))) for h, mask in masks.items() if mask), F.lit(0))
    again = F.size(F.filter("repeated", lambda m: win.minute_in_window(m, F.lit(window.start), F.lit(window.end))))
    return (once + again - counted_again(F.lit(window.start), F.lit(window.end))).cast("bigint")


def coverage_from_presence(presence: DataFrame, window: DayWindow, tolerance: float = 0.05) -> DataFrame:
    """Observed against expected minutes of one window per instrument and trading day, with the verdict."""
    counted = presence.select(*DAY_KEY, observed_minutes(window).alias("observed_bar_count"),
                              win.expected_bar_count("trading_date_ct_int", F.lit(window.start), F.lit(window.end)).alias("expected_bar_count"))
    return counted.withColumns(win.coverage_columns(F.col("observed_bar_count"), F.col("expected_bar_count"), tolerance))


def _running(counts: Column) -> Column:
    """Sums of the first 0, 1, 2, ... half hours."""
    return F.aggregate(counts, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def window_support_grid(presence: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """On how many days each half-hour aligned window of the day is complete, per instrument.

    Days with the same number of bars in every half hour are judged once and weighted by their count.
    """
    day = F.col("trading_date_ct_int")
    half_hours = F.sequence(F.lit(0), F.lit(HALF_HOURS - 1))

    def per_half_hour(minutes: Column) -> Column:
        return F.transform(half_hours, lambda h: F.size(F.filter(minutes, lambda m: F.floor(m / 30) == h)))

    again = F.when(F.size("repeated") > 0, per_half_hour(F.col("repeated"))).otherwise(F.array_repeat(F.lit(0), HALF_HOURS))
    observed = F.zip_with("minutes", again, lambda bits, n: F.bit_count(bits) + n)
    expected = F.when(cal.trading_day_minutes(day) == cal.MINUTES_PER_DAY, F.array_repeat(F.lit(30), HALF_HOURS)).otherwise(
        per_half_hour(cal.trading_day_instant_minutes(day)))
    kinds = presence.groupBy("instrument_id", "shared", observed.alias("observed"), expected.alias("expected")).agg(F.count(F.lit(1)).alias("n"))
    sums = kinds.select("instrument_id", "shared", "n", _running(F.col("observed")).alias("o"), _running(F.col("expected")).alias("e"))
    windows = sums.select("*", F.explode(half_hours).alias("first")).select("*", F.explode(half_hours).alias("last"))

    def inside(name: str) -> Column:
        until, before = F.get(name, F.col("last") + 1), F.get(name, F.col("first"))
        return until - before + F.when(F.col("first") > F.col("last"), F.get(name, F.lit(HALF_HOURS))).otherwise(0)

    start, end = F.col("first") * 30, F.col("last") * 30 + 29
    judged = windows.select("instrument_id", "n", start.alias("start_minute_ct"), end.alias("end_minute_ct"),
                            (inside("o") - counted_again(start, end)).alias("o"), inside("e").alias("e"))
    judged = judged.select("instrument_id", "n", "start_minute_ct", "end_minute_ct",
                           *[c.alias(k) for k, c in win.coverage_columns(F.col("o"), F.col("e"), tolerance).items()])

    def days(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return judged.groupBy("instrument_id", "start_minute_ct", "end_minute_ct").agg(
        F.sum("n").alias("days"), days(F.col("is_complete")).alias("complete_days"), days(F.coalesce(F.col("reason") == win.REASON_NO_DATA, F.lit(False))).alias("no_data_days"),
        (F.sum(F.col("n") * F.col("missing_ratio")) / F.sum("n")).alias("mean_missing_ratio"))

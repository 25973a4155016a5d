"""Bars of 1, 2, 4, ... minutes, so that any time-of-day window is a union of a few of them.

Blocks lie along the trading day from 17:00 on: block `place` of `minutes` covers the positions place * minutes and on. Together with
the table of present minutes (see `presence`) they answer windows to the minute without reading one-minute bars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import windows as win
from sessionbars.operators import analyses
from sessionbars.operators.bars import DAY_KEY, by_day
from sessionbars.operators.presence import counted_again

SIZES = [2**k for k in range(11)]


@dataclass(frozen=True)
class Span:
    """A window in one of several roles of a question, such as the opening range of `key` minutes. Both ends are CT minutes."""

    key: int
    role: str
    start: int
    end: int

    def blocks(self) -> list[tuple[int, int]]:
        """The few blocks (minutes, place) that make up the window."""
        at, last = ((m - 1020) % 1440 for m in (self.start, self.end))
        if at > last:
            raise ValueError(f"the window from {self.start} to {self.end} runs over the end of the trading day")
        found = []
        while at <= last:
            size = max(s for s in SIZES if at % s == 0 and at + s - 1 <= last)
            found.append((size, at // size))
            at += size
        return found


def block_bars(bars: DataFrame) -> DataFrame:
    """High, low and number of instants of every block that has a bar."""
    place = win.day_position(F.col("ct_minute_of_day"))
    per_minute = by_day(bars).groupBy(*DAY_KEY, place.alias("at")).agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.count_distinct("ts_start_utc").alias("n"))
    sizes = F.explode(F.array(*[F.lit(s) for s in SIZES])).alias("minutes")
    return per_minute.select("*", sizes).groupBy(*DAY_KEY, "minutes", F.floor(F.col("at") / F.col("minutes")).cast("int").alias("place")).agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("n"))


def span_bars(blocks: DataFrame, presence: DataFrame, spans: list[Span]) -> DataFrame:
    """High, low and distinct instants of each span on each day on which it has a bar."""
    spark = blocks.sparkSession
    parts = spark.createDataFrame([(s.key, s.role, s.start, s.end, *b) for s in spans for b in s.blocks()],
                                  "key int, role string, start int, end int, minutes int, place int")
    found = blocks.join(parts, ["minutes", "place"]).groupBy(*DAY_KEY, "key", "role", "start", "end").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("n"))
    again = counted_again(F.col("start"), F.col("end"))
    return found.join(presence.select(*DAY_KEY, "shared"), DAY_KEY).withColumn("n", F.col("n") - again).drop("shared")


def opening_range_sweep(blocks: DataFrame, presence: DataFrame, x_tolerance: float = 0.05, y_tolerance: float = 0.10) -> DataFrame:
    """For every length of the opening range, on how many days the rest of the regular session breaks its high or low."""
    start, end = win.RTH.start, win.RTH.end
    lengths = range(1, end - start + 1)
    spans = [s for n in lengths for s in (Span(n, "y", start, start + n - 1), Span(n, "x", start + n, end))]
    tolerance = F.when(F.col("role") == "x", x_tolerance).otherwise(y_tolerance)
    bars = span_bars(blocks, presence, spans)
    judged = bars.withColumn("ok", win.coverage_columns(F.col("n"), F.col("end") - F.col("start") + 1, tolerance)["is_complete"])
    pairs = judged.groupBy(*DAY_KEY, F.col("key").alias("range_minutes")).agg(
        (F.count_if("ok") == 2).alias("is_included"), *[F.max(F.when(F.col("role") == r, F.col(c))).alias(f"{r}_{c}") for r in "xy" for c in ("high", "low")])
    up, down = F.col("x_high") > F.col("y_high"), F.col("x_low") < F.col("y_low")
    daily = pairs.select("instrument_id", "range_minutes", "is_included", up.alias("broke_up"), down.alias("broke_down"),
                         (up | down).alias("broke_either"), (up & down).alias("broke_both"))
    counts = ["total_days_evaluated", *[f"{c}_count" for c in ("break_up", "break_down", "break_either", "break_both", "no_break")]]
    key = ["instrument_id", "range_minutes"]
    found = analyses.range_break_summary(daily.where("is_included"), key).select(*key, *counts)
    every = presence.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("days_in_range")).select(
        "instrument_id", F.explode(F.sequence(F.lit(lengths[0]), F.lit(lengths[-1]))).alias("range_minutes"), "days_in_range")
    return every.join(found, key, "left").select(*key, "days_in_range", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])

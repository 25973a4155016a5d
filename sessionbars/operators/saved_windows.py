"""Jobs over the table of saved time-of-day windows: validation, pair rules and metrics of every window.

The table is configuration that people write; it doesn't grow with the bars. Pairs of windows
are joins of its rows. Where every window of every day needs a row, the windows travel as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators import window_metrics as wm
from sessionbars.operators.bars import DAY_KEY


def window_spec_check(time_windows: DataFrame) -> DataFrame:
    """Validate each saved window; derive wrap, length and half-hour alignment of valid ones."""
    s, e = F.col("start_minute_ct"), F.col("end_minute_ct")
    last = cal.MINUTES_PER_DAY - 1
    reason = (F.when(F.col("anchor").isNull() | (F.col("anchor") != win.ANCHOR_TRADING_DATE), F.lit("bad_anchor"))
              .when(s.isNull() | e.isNull(), F.lit("null_bound"))
              .when((s < 0) | (s > last), F.lit("start_out_of_range"))
              .when((e < 0) | (e > last), F.lit("end_out_of_range")))
    valid = reason.isNull()
    return time_windows.select(
        "window_name", valid.alias("is_valid"), reason.alias("reason"),
        F.when(valid, s > e).alias("wraps"),
        F.when(valid, win.window_length(s, e)).alias("length_minutes"),
        F.when(valid, (F.pmod(s, F.lit(30)) == 0) & (F.pmod(e + 1, F.lit(30)) == 0)).alias("is_30m_aligned"),
    )


def valid_windows(time_windows: DataFrame) -> DataFrame:
    """Rows (name, start, end) of the valid saved windows."""
    checked = window_spec_check(time_windows).where("is_valid").select("window_name")
    return time_windows.join(checked, "window_name", "left_semi").select(
        F.col("window_name").alias("name"), F.col("start_minute_ct").cast("int").alias("start"), F.col("end_minute_ct").cast("int").alias("end"))


def window_list(time_windows: DataFrame) -> list[DayWindow]:
    """The valid saved windows as operator arguments, in name order."""
    return [DayWindow(*row) for row in valid_windows(time_windows).orderBy("name").collect()]


def window_pair_rules(time_windows: DataFrame) -> DataFrame:
    """For every ordered pair (Y, X) of different valid windows, whether Y ends before X starts on the trading day."""
    y, x = (valid_windows(time_windows).select(*(F.col(c).alias(f"{side}_{c}") for c in DayWindow._fields)) for side in "yx")
    return y.join(x, F.col("y_name") != F.col("x_name")).select(
        "y_name", "x_name", win.pair_verdict(*map(F.col, ("y_start", "y_end", "x_start", "x_end"))).alias("verdict"))


def window_slice(bars: DataFrame, time_windows: DataFrame) -> DataFrame:
    """Each distinct bar key with every valid saved window holding its stored minute (none: no row)."""
    keys = bars.select("instrument_id", "ts_start_utc", "trading_date_ct_int", "ct_minute_of_day").distinct()
    steps = F.explode(F.sequence(F.lit(0), win.window_length(F.col("start"), F.col("end")) - 1))
    minutes = (valid_windows(time_windows).select("name", "start", steps.alias("step"))
               .select(F.pmod(F.col("start") + F.col("step"), F.lit(cal.MINUTES_PER_DAY)).alias("ct_minute_of_day"), F.col("name").alias("window_name")))
    return keys.join(minutes, "ct_minute_of_day").select(*keys.columns, "window_name")


def multi_window_metrics(bars: DataFrame, windows: Sequence[DayWindow], tolerance: float = 0.05) -> DataFrame:
    """Daily window metrics for every saved window at once."""
    long = wm.with_coverage(wm.window_day_rows(bars, windows), F.col("bar_count"), F.col("_start"), F.col("_end"), tolerance)
    return long.select(*DAY_KEY, "window_name", *wm.METRIC_COLUMNS, "expected_bar_count", "is_complete", "reason")


def range_break_matrix(bars: DataFrame, time_windows: DataFrame, x_tolerance: float = 0.05, y_tolerance: float = 0.10,
                       min_break_size: float = 0.0) -> DataFrame:
    """Range-break counts per instrument for every valid ordered (Y, X) pair of saved windows.

    All windows are aggregated once per instrument-day. A day's rows then meet in the table of valid pairs.
    """
    pairs = window_pair_rules(time_windows).where("verdict = 'valid'").select("y_name", "x_name")
    long = wm.window_day_rows(bars, window_list(time_windows))
    long = long.withColumn("_expected", win.expected_bar_count(F.col("trading_date_ct_int"), F.col("_start"), F.col("_end")))

    def side(letter: str, tolerance: float) -> DataFrame:
        whole = win.coverage_columns(F.col("bar_count"), F.col("_expected"), tolerance)["is_complete"]
        return long.select(*DAY_KEY, F.col("window_name").alias(f"{letter}_name"), F.col("high").alias(f"{letter}_high"),
                           F.col("low").alias(f"{letter}_low"), whole.alias(f"{letter}_whole"))

    days = side("x", x_tolerance).join(pairs, "x_name").join(side("y", y_tolerance), [*DAY_KEY, "y_name"])
    sizes = {"up": F.col("x_high") - F.col("y_high"), "down": F.col("y_low") - F.col("x_low")}
    days = days.select("y_name", "x_name", "instrument_id", (F.col("x_whole") & F.col("y_whole")).alias("counts"),
                       *(((s > 0) & (s >= min_break_size)).alias(n) for n, s in sizes.items()))
    counts, up, down = F.col("counts"), F.col("up"), F.col("down")
    return days.groupBy("y_name", "x_name", "instrument_id").agg(
        F.count(F.lit(1)).alias("days_in_range"), F.count_if(counts).alias("total_days_evaluated"),
        F.count_if(counts & up).alias("break_up_count"), F.count_if(counts & down).alias("break_down_count"),
        F.count_if(counts & (up | down)).alias("break_either_count"), F.count_if(counts & up & down).alias("break_both_count"),
        F.count_if(counts & ~(up | down)).alias("no_break_count"))

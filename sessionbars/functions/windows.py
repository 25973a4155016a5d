"""Time-of-day windows as rows, and their rules as column expressions.

A window is a row (name, start, end): an inclusive range of CT minutes of day on the trading
date. `start > end` wraps midnight, as the overnight session 1020-509 does. Whether a minute lies in
a window, how long it is, how two windows lie to each other and whether enough bars are present
are expressions over such rows, be they literals or columns of a table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal

ANCHOR_TRADING_DATE = "TRADING_DATE_CT"
REASON_NO_DATA = "NO_DATA"
REASON_MISSING = "MISSING_EXCEEDS_TOLERANCE"


class DayWindow(NamedTuple):
    name: str
    start: int
    end: int


ON = DayWindow("ON", 1020, 509)
RTH = DayWindow("RTH", 510, 959)
FULL_DAY = DayWindow("FULL_DAY", 1020, 959)
RTH_FIRST_HOUR = DayWindow("RTH_FIRST_HOUR", 510, 569)
SESSIONS = (ON, RTH, FULL_DAY)


def minute_in_window(minute: Column | str, start: Column | int, end: Column | int) -> Column:
    """Whether a CT minute of day lies in a window, both ends included."""
    minute = F.col(minute) if isinstance(minute, str) else minute
    start, end = (F.lit(b) if isinstance(b, int) else b for b in (start, end))
    return F.when(start <= end, minute.between(start, end)).otherwise((minute >= start) | (minute <= end))


def window_length(start: Column, end: Column) -> Column:
    """Minutes of a window on an ordinary day."""
    return (F.pmod(end - start, F.lit(cal.MINUTES_PER_DAY)) + 1).cast("int")


def day_position(minute: Column | int) -> Column:
    """Place of a CT minute on the trading day, which starts at 17:00 with 0."""
    minute = F.lit(minute) if isinstance(minute, int) else minute
    return F.pmod(minute - cal.ON_START, F.lit(cal.MINUTES_PER_DAY))


def pair_verdict(y_start: Column | int, y_end: Column | int, x_start: Column | int, x_end: Column | int) -> Column:
    """How a comparison window Y lies to an analysed window X.

    'overlap' if they share a minute; 'straddles_rollover' if one of them runs on past 17:00 into the next
    trading day; 'valid' if Y ends before X starts; else 'order'.
    """
    x_first, y_first = (F.lit(b) if isinstance(b, int) else b for b in (x_start, y_start))
    shared = minute_in_window(x_first, y_start, y_end) | minute_in_window(y_first, x_start, x_end)
    last_minute = F.lit(cal.ON_START - 1)
    runs_on = [minute_in_window(last_minute, s, e) & minute_in_window(last_minute + 1, s, e) for s, e in ((y_start, y_end), (x_start, x_end))]
    return (F.when(shared, "overlap").when(runs_on[0] | runs_on[1], "straddles_rollover")
            .when(day_position(y_end) < day_position(x_start), "valid").otherwise("order"))


def require_order(y: DayWindow, x: DayWindow) -> Column:
    """A filter that keeps all rows, or fails the query if Y doesn't end before X starts."""
    verdict = pair_verdict(y.start, y.end, x.start, x.end)
    told = F.concat(F.lit(f"window {y.name} must end before {x.name} starts: "), verdict)
    return F.when(verdict == "valid", True).otherwise(F.raise_error(told).cast("boolean"))


def coverage_columns(observed: Column, expected: Column, tolerance: float | Column) -> dict[str, Column]:
    """Missing count and ratio, completeness and reason of one window on one day.

    missing = max(0, expected - observed); ratio = missing / expected in DOUBLE (0 when
    nothing is expected); complete iff something was observed and ratio <= tolerance.
    """
    tol = F.lit(float(tolerance)) if not isinstance(tolerance, Column) else tolerance
    missing = F.greatest(F.lit(0).cast("bigint"), (expected - observed).cast("bigint"))
    ratio = F.when(expected == 0, F.lit(0.0)).otherwise(missing.cast("double") / expected.cast("double"))
    complete = (observed > 0) & (ratio <= tol)
    reason = (F.when(complete, F.lit(None).cast("string"))
              .when(observed == 0, F.lit(REASON_NO_DATA))
              .otherwise(F.lit(REASON_MISSING)))
    return {"missing_bar_count": missing, "missing_ratio": ratio, "is_complete": complete, "reason": reason}


def expected_bar_count(trading_date: Column | str, start: Column, end: Column) -> Column:
    """Instants of the trading day whose CT minute lies in [start, end].

    On ordinary days that is the window length. On clock-change days the skipped or
    repeated hour is counted from the day's actual instants.
    """
    n_minutes = cal.trading_day_minutes(trading_date)
    counted = F.size(F.filter(cal.trading_day_instant_minutes(trading_date),
                              lambda m: minute_in_window(m, start, end)))
    return F.when(n_minutes == cal.MINUTES_PER_DAY, window_length(start, end)).otherwise(counted).cast("bigint")

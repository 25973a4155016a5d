"""Trading-calendar column expressions.

All instants are epoch seconds (UTC) held in BIGINT columns. Wall-clock times are
TIMESTAMP_NTZ values, so nothing here depends on the session time zone: epoch
seconds become a UTC wall time by NTZ arithmetic, and `convert_timezone` moves
wall times between zones with the JVM's tz rules.

The Chicago trading date rolls at 17:00 CT: 17:00-23:59 belongs to the next
calendar day. Minute of day is the CT wall clock `hour * 60 + minute`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_TZ = "America/Chicago"

# Session boundaries in CT minutes of day.
ON_START = 1020  # 17:00, start of the overnight session and of the trading day
RTH_START = 510  # 08:30
RTH_END = 959  # 15:59
MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall(ts_utc: Column | str) -> Column:
    """Epoch seconds -> UTC wall clock (TIMESTAMP_NTZ), independent of the session zone."""
    return F.timestamp_add("SECOND", _col(ts_utc), epoch_ntz())


def wall_to_epoch_utc(utc_wall_ntz: Column) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) -> epoch seconds."""
    return F.timestamp_diff("SECOND", epoch_ntz(), utc_wall_ntz)


def local_wall(ts_utc: Column | str, tz: str | Column = EXCHANGE_TZ) -> Column:
    """Epoch seconds -> wall clock in `tz` (TIMESTAMP_NTZ)."""
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz_col, utc_wall(ts_utc))


def local_to_epoch(local: Column, tz: str | Column) -> Column:
    """Wall clock in `tz` -> epoch seconds.

    Times in a spring-forward gap are pushed forward by the gap; times that occur
    twice take the earlier instant. Use `is_nonexistent_local` to detect gaps.
    """
    return local_seconds_to_epoch(wall_to_epoch_utc(local), tz)


def local_seconds_to_epoch(seconds: Column, tz: str | Column) -> Column:
    """The same for a wall clock given as `local_seconds`."""
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(seconds), F.lit(tz) if isinstance(tz, str) else tz))


def local_seconds(ts_utc: Column | str, tz: str | Column = EXCHANGE_TZ) -> Column:
    """Wall clock in `tz` of an instant, as seconds since the wall clock's 1970-01-01 00:00.

    A fixed zone is looked up once, not for each row as in `local_wall`.
    """
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(ts_utc)), F.lit(tz) if isinstance(tz, str) else tz))


def minute_of_day(wall: Column) -> Column:
    """hour * 60 + minute of a wall-clock time (seconds ignored)."""
    return (F.hour(wall) * 60 + F.minute(wall)).cast("int")


def date_to_int(d: Column) -> Column:
    """DATE -> YYYYMMDD integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def int_to_date(yyyymmdd: Column | str) -> Column:
    """YYYYMMDD integer -> DATE."""
    return F.to_date(_col(yyyymmdd).cast("string"), "yyyyMMdd")


def ct_minute_of_day(ts_utc: Column | str) -> Column:
    """CT minute of day of an instant."""
    return (F.pmod(local_seconds(ts_utc), F.lit(86400)) / 60).cast("int")


def trading_date_int(ts_utc: Column | str) -> Column:
    """Chicago trading date (YYYYMMDD) of an instant, with the 17:00 rollover.

    Adding seven hours to the CT wall clock moves 17:00 onto the next midnight, so
    the calendar date of the shifted time is the trading date. There is no weekend
    or holiday logic: Friday 17:00 belongs to Saturday.
    """
    shifted = local_seconds(ts_utc) + 60 * (MINUTES_PER_DAY - ON_START)
    return date_to_int(F.date_from_unix_date(F.floor(shifted / 86400).cast("int")))


def trading_day_start_utc(trading_date: Column | str) -> Column:
    """Epoch of 17:00 CT on the calendar day before the trading date."""
    midnight = int_to_date(trading_date).cast("timestamp_ntz")
    start_local = F.timestamp_add("MINUTE", F.lit(ON_START - MINUTES_PER_DAY), midnight)
    return local_to_epoch(start_local, EXCHANGE_TZ)


def trading_day_end_utc(trading_date: Column | str) -> Column:
    """Epoch of 17:00 CT on the trading date itself (exclusive end of the trading day)."""
    midnight = int_to_date(trading_date).cast("timestamp_ntz")
    end_local = F.timestamp_add("MINUTE", F.lit(ON_START), midnight)
    return local_to_epoch(end_local, EXCHANGE_TZ)


def trading_day_minutes(trading_date: Column | str) -> Column:
    """Number of one-minute instants in the trading day: 1440, or 1380 / 1500 on clock-change days."""
    return ((trading_day_end_utc(trading_date) - trading_day_start_utc(trading_date)) / 60).cast("int")


def trading_day_instant_minutes(trading_date: Column | str) -> Column:
    """ARRAY<INT> of the CT minute of day of every one-minute instant of the trading day.

    Only worth evaluating on clock-change days; other days hold each minute once.
    """
    start = trading_day_start_utc(trading_date)
    end = trading_day_end_utc(trading_date)
    instants = F.sequence(start, end - 60, F.lit(60).cast("bigint"))
    return F.transform(instants, lambda t: ct_minute_of_day(t))


# --- half-hour buckets, sessions and period letters --------------------------------

def bucket_minute(minute: Column | str) -> Column:
    """Start minute of the half-hour bucket holding a CT minute of day."""
    m = _col(minute)
    return (m - F.pmod(m, F.lit(30))).cast("int")


def session_of_minute(b: Column | str) -> Column:
    """'ON' for 17:00-08:29, 'RTH' for 08:30-15:59, NULL for the 16:00 hour."""
    b = _col(b)
    return (F.when((b >= ON_START) | (b < RTH_START), F.lit("ON"))
            .when(b <= RTH_END, F.lit("RTH")))


def period_index(b: Column | str) -> Column:
    """Zero-based half-hour period within the session: ON 0-30, RTH 0-14, else NULL."""
    b = _col(b)
    on_idx = F.pmod(b - ON_START, F.lit(MINUTES_PER_DAY)) / 30
    rth_idx = (b - RTH_START) / 30
    return (F.when((b >= ON_START) | (b < RTH_START), F.floor(on_idx))
            .when(b <= RTH_END, F.floor(rth_idx))).cast("int")


def period_letter(idx: Column | str, upper: Column) -> Column:
    """Spreadsheet-style letters for a zero-based period index: a..z, then aa, ab, ...

    `upper` selects A-based (regular session) rather than a-based (overnight) letters.
    """
    i = _col(idx)
    base = F.when(upper, F.lit(65)).otherwise(F.lit(97))
    one = F.char(base + i)
    two = F.concat(F.char(base + F.floor(i / 26) - 1), F.char(base + F.pmod(i, F.lit(26))))
    return F.when(i.isNull(), F.lit(None).cast("string")).when(i < 26, one).otherwise(two)


def tpo_label(b: Column | str) -> Column:
    """Period letter of a bucket minute: lower case overnight, upper case regular session."""
    sess = session_of_minute(b)
    return F.when(sess.isNotNull(), period_letter(period_index(b), sess == F.lit("RTH")))

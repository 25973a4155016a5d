"""Per instrument, trading day and time-of-day window: OHLC, range, volume and coverage.

The aggregation runs in two hash-aggregate levels on top of `distinct_bars`, all on
the (instrument_id, trading_date_ct_int) partitioning, so it adds no shuffle:

1. per instrument, day and instant: for each window, whether a row of that instant
   falls in it and the smallest open / close, largest high, smallest low and summed
   volume and trades of those rows (a key stored twice with different values
   collapses here, and the smallest value wins a tie);
2. per instrument and day: open at the least instant, close at the greatest (each
   instant is now unique, so `min_by` / `max_by` keyed on the BIGINT instant stay in
   a fixed-width HashAggregate), max high, min low, sums, and the number of distinct
   instants in the window.

Bars outside all windows are dropped before the shuffle. The days that are left without a bar come
back from a separate list of instrument-days, which is aggregated before it is shuffled.

30-minute bars can take the place of one-minute bars where all windows begin and end on a half hour:
their `bar_count_1m` then counts, instead of one for each instant.

The result has one struct column per window; `explode_windows` turns it into one row
per window, so every day of an instrument appears for every window, with NULL prices
and zero counts where the window is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators.bars import DAY_KEY, distinct_bars

METRIC_COLUMNS = ["open", "high", "low", "close", "range", "volume", "trades_count", "bar_count"]


def _c(i: int, name: str) -> str:
    return f"_w{i}_{name}"


def day_window_aggregates(bars: DataFrame, windows: Sequence[DayWindow]) -> DataFrame:
    """One row per instrument and trading day with a struct column `w<i>` per window.

    Each struct holds open, high, low, close, range, volume, trades_count and
    bar_count of the distinct stored rows whose stored minute lies in the window.
    """
    in_any = reduce(or_, [win.minute_in_window("ct_minute_of_day", w.start, w.end) for w in windows])
    # Distinct over every stored column keeps rows that differ only in lineage.
    base = distinct_bars(bars.where(in_any))
    held = F.col("bar_count_1m") if "bar_count_1m" in bars.columns else None

    lvl1 = []
    for i, w in enumerate(windows):
        inside = win.minute_in_window("ct_minute_of_day", w.start, w.end)
        count = F.max(inside.cast("int")) if held is None else F.sum(F.when(inside, held).otherwise(0))
        lvl1 += [
            F.max(inside).alias(_c(i, "in")),
            count.alias(_c(i, "bar_count")),
            F.min(F.when(inside, F.col("open"))).alias(_c(i, "open")),
            F.max(F.when(inside, F.col("high"))).alias(_c(i, "high")),
            F.min(F.when(inside, F.col("low"))).alias(_c(i, "low")),
            F.min(F.when(inside, F.col("close"))).alias(_c(i, "close")),
            F.sum(F.when(inside, F.col("volume"))).alias(_c(i, "volume")),
            F.sum(F.when(inside, F.col("trades_count"))).alias(_c(i, "trades")),
        ]
    per_instant = base.groupBy(*DAY_KEY, "ts_start_utc").agg(*lvl1)

    lvl2 = []
    for i, _ in enumerate(windows):
        order_key = F.when(F.col(_c(i, "in")), F.col("ts_start_utc"))
        lvl2 += [
            F.sum(_c(i, "bar_count")).alias(_c(i, "bar_count")),
            F.min_by(F.col(_c(i, "open")), order_key).alias(_c(i, "open")),
            F.max(_c(i, "high")).alias(_c(i, "high")),
            F.min(_c(i, "low")).alias(_c(i, "low")),
            F.max_by(F.col(_c(i, "close")), order_key).alias(_c(i, "close")),
            F.sum(_c(i, "volume")).alias(_c(i, "volume")),
            F.sum(_c(i, "trades")).alias(_c(i, "trades")),
        ]
    days = bars.select(*DAY_KEY).distinct()
    per_day = days.join(per_instant.groupBy(*DAY_KEY).agg(*lvl2), DAY_KEY, "left")

    out = [F.col(k) for k in DAY_KEY]
    zero = F.lit(0).cast("bigint")
    for i, _ in enumerate(windows):
        out.append(F.struct(
            F.col(_c(i, "open")).alias("open"),
            F.col(_c(i, "high")).alias("high"),
            F.col(_c(i, "low")).alias("low"),
            F.col(_c(i, "close")).alias("close"),
            (F.col(_c(i, "high")) - F.col(_c(i, "low"))).alias("range"),
            F.coalesce(F.col(_c(i, "volume")), zero).alias("volume"),
            F.coalesce(F.col(_c(i, "trades")), zero).alias("trades_count"),
            F.coalesce(F.col(_c(i, "bar_count")), zero).alias("bar_count"),
        ).alias(f"w{i}"))
    return per_day.select(*out)


_VALUES = {"open": "double", "high": "double", "low": "double", "close": "double", "volume": "bigint", "trades_count": "bigint"}


def window_day_rows(bars: DataFrame, windows: Sequence[DayWindow], values: bool = True) -> DataFrame:
    """One row per instrument, trading day and window, for any number of windows.

    Each distinct bar is tagged with the windows holding its minute (an explode of a
    literal array, no join). One marker row per instrument-day and window, with no
    instant, makes every window of every day appear even when it is empty. The
    aggregates are the same two levels as `day_window_aggregates`, now keyed by
    window too, so the generated code stays the same size however many windows
    there are. With `values=False` only bar_count is computed, and prices aren't shuffled.
    """
    carried = _VALUES if values else {}
    needed = [*DAY_KEY, "ct_minute_of_day", "ts_start_utc"]
    base = distinct_bars(bars, None if values else needed).select(*needed, *carried)
    spec = F.array(*[F.struct(F.lit(w.name).alias("n"), F.lit(w.start).alias("s"), F.lit(w.end).alias("e")) for w in windows]
                   ).cast("array<struct<n:string,s:int,e:int>>")
    m = F.col("ct_minute_of_day")
    tagged = base.select(*DAY_KEY, "ts_start_utc", *carried, F.lit(True).alias("_in"),
                         F.explode(F.filter(spec, lambda w: win.minute_in_window(m, w["s"], w["e"]))).alias("_w"))
    markers = base.select(*DAY_KEY).distinct().select(
        *DAY_KEY, F.lit(None).cast("bigint").alias("ts_start_utc"), *[F.lit(None).cast(t).alias(c) for c, t in carried.items()],
        F.lit(False).alias("_in"), F.explode(spec).alias("_w"))
    rows = tagged.unionByName(markers).select("*", F.col("_w.n").alias("window_name"), F.col("_w.s").alias("_start"), F.col("_w.e").alias("_end"))
    wkey = [*DAY_KEY, "window_name", "_start", "_end"]
    low = {"open": F.min, "high": F.max, "low": F.min, "close": F.min, "volume": F.sum, "trades_count": F.sum}
    per_instant = rows.groupBy(*wkey, "ts_start_utc").agg(F.max("_in").alias("_in"), *[low[c](c).alias(c) for c in carried])
    count = F.count_if(F.col("_in")).cast("bigint").alias("bar_count")
    if not values:
        return per_instant.groupBy(*wkey).agg(count)
    order_key = F.when(F.col("_in"), F.col("ts_start_utc"))
    zero = F.lit(0).cast("bigint")
    return per_instant.groupBy(*wkey).agg(
        F.min_by("open", order_key).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", order_key).alias("close"), (F.max("high") - F.min("low")).alias("range"),
        F.coalesce(F.sum("volume"), zero).alias("volume"), F.coalesce(F.sum("trades_count"), zero).alias("trades_count"), count)


def with_coverage(df: DataFrame, observed: Column, start: Column, end: Column, tolerance: float,
                  prefix: str = "") -> DataFrame:
    """Add expected_bar_count, is_complete and reason (names prefixed) for one window per row."""
    expected = win.expected_bar_count(F.col("trading_date_ct_int"), start, end)
    df = df.withColumn(f"{prefix}expected_bar_count", expected)
    cov = win.coverage_columns(observed, F.col(f"{prefix}expected_bar_count"), tolerance)
    return (df.withColumn(f"{prefix}is_complete", cov["is_complete"])
              .withColumn(f"{prefix}reason", cov["reason"]))


def explode_windows(wide: DataFrame, windows: Sequence[DayWindow], name_col: str = "window_name") -> DataFrame:
    """One row per instrument, day and window from `day_window_aggregates` output."""
    items = [
        F.struct(F.lit(w.name).alias("_name"), F.lit(w.start).alias("_start"), F.lit(w.end).alias("_end"),
                 F.col(f"w{i}").alias("_m"))
        for i, w in enumerate(windows)
    ]
    exploded = wide.select(*DAY_KEY, F.explode(F.array(*items)).alias("_x"))
    return exploded.select(*DAY_KEY, F.col("_x._name").alias(name_col), F.col("_x._start").alias("_start"),
                           F.col("_x._end").alias("_end"), "_x._m.*")


def window_metrics(bars: DataFrame, windows: Sequence[DayWindow], tolerance: float,
                   name_col: str = "window_name") -> DataFrame:
    """Daily metrics and coverage of a few windows, one row per instrument, day and window.

    Each window adds columns to the aggregates; for tables of windows see `window_day_rows`.
    """
    long = explode_windows(day_window_aggregates(bars, windows), windows, name_col)
    long = with_coverage(long, F.col("bar_count"), F.col("_start"), F.col("_end"), tolerance)
    return long.select(*DAY_KEY, name_col, *METRIC_COLUMNS, "expected_bar_count", "is_complete", "reason")


def window_metrics_daily(bars: DataFrame, window: DayWindow = win.RTH, tolerance: float = 0.05) -> DataFrame:
    """Per instrument and trading day: OHLC, range, volume, trades, bar count and coverage of one window."""
    return window_metrics(bars, [window], tolerance).drop("window_name")


def session_summary_daily(bars: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Per instrument, trading day and standard session (ON, RTH, FULL_DAY): window metrics."""
    return window_metrics(bars, list(win.SESSIONS), tolerance, name_col="session")


def window_coverage(bars: DataFrame, windows: Sequence[DayWindow], tolerance: float = 0.05) -> DataFrame:
    """Observed against expected bars per instrument, trading day and window, with the verdict."""
    long = window_day_rows(bars, windows, values=False)
    expected = win.expected_bar_count(F.col("trading_date_ct_int"), F.col("_start"), F.col("_end"))
    long = long.withColumnRenamed("bar_count", "observed_bar_count").withColumn("expected_bar_count", expected)
    cov = win.coverage_columns(F.col("observed_bar_count"), F.col("expected_bar_count"), tolerance)
    return long.select(*DAY_KEY, "window_name", "observed_bar_count", "expected_bar_count",
                       *(cov[c].alias(c) for c in ("missing_bar_count", "missing_ratio", "is_complete", "reason")))


def window_pair(bars: DataFrame, x: DayWindow = win.RTH, y: DayWindow = win.ON) -> DataFrame:
    """High, low and bar count of X and of the earlier window Y side by side per instrument and trading day."""
    wide = day_window_aggregates(bars, [x, y]).where(win.require_order(y, x))
    return wide.select(
        *DAY_KEY,
        F.col("w0.high").alias("x_high"), F.col("w0.low").alias("x_low"), F.col("w0.bar_count").alias("x_bar_count"),
        F.col("w1.high").alias("y_high"), F.col("w1.low").alias("y_low"), F.col("w1.bar_count").alias("y_bar_count"),
    )

"""Serving window aggregates from 30-minute or one-minute bars.

A run whose windows all start and end on half hours reads 30-minute buckets (30x
fewer rows); any other run reads one-minute bars. Both paths return the same
columns, so callers never see which one served them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators import window_metrics as wm
from sessionbars.operators.bars import DAY_KEY

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "trades_count", "bar_count"]


def metrics_from_buckets(buckets: DataFrame, windows: Sequence[DayWindow], count_col: str = "bar_count_1m") -> DataFrame:
    """Window aggregates from 30-minute buckets whose bucket minute lies in each window.

    open comes from the bucket with the least start, close from the greatest; the
    bar count sums `count_col` over the buckets. One row per instrument, day and
    window that has at least one bucket.
    """
    b = F.col("bucket_ct_minute_of_day")
    names = F.array(*[F.when(win.minute_in_window(b, w.start, w.end), F.lit(w.name)) for w in windows])
    tagged = buckets.select("*", F.explode(F.filter(names, lambda n: n.isNotNull())).alias("window_name"))
    return tagged.groupBy(*DAY_KEY, "window_name").agg(
        F.min_by("open", "bucket_start_utc").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bucket_start_utc").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("trades_count").cast("bigint").alias("trades_count"),
        F.sum(count_col).cast("bigint").alias("bar_count"),
    )


def metrics_from_minutes(bars: DataFrame, windows: Sequence[DayWindow]) -> DataFrame:
    """Window aggregates from one-minute bars, one row per instrument, day and non-empty window."""
    long = wm.explode_windows(wm.day_window_aggregates(bars, windows), windows)
    return long.where(F.col("bar_count") > 0).select(*DAY_KEY, "window_name", *VALUE_COLUMNS)


def window_bars_auto_resolution(bars: DataFrame, buckets: DataFrame,
                                runs: dict[str, Sequence[DayWindow]]) -> DataFrame:
    """For each named run of windows, aggregates served at the run's resolution.

    `buckets` must carry `n_instants` and `is_regular` (see `rollup_30m_with_instants`), so the bar
    count is the number of distinct instants at both resolutions. Days with an irregular bucket
    are served from one-minute bars.
    """
    irregular = buckets.where(~F.col("is_regular")).select(*DAY_KEY).distinct()
    regular, other_days = buckets.join(irregular, DAY_KEY, "left_anti"), bars.join(irregular, DAY_KEY, "left_semi")

    def half_hourly(windows: Sequence[DayWindow]) -> DataFrame:
        return metrics_from_buckets(regular, windows, count_col="n_instants").unionByName(metrics_from_minutes(other_days, windows))

    parts = []
    for run_name, windows in runs.items():
        if not windows:
            raise ValueError(f"run {run_name} has no windows")
        edges = {edge % 30 for w in windows for edge in (w.start, w.end + 1)}
        resolution, df = (("30m", half_hourly(windows)) if edges == {0}
                          else ("1m", metrics_from_minutes(bars, windows)))
        parts.append(df.select(F.lit(run_name).alias("run_name"), F.lit(resolution).alias("resolution"),
                               "window_name", *DAY_KEY, *VALUE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolution_agreement_check(bars: DataFrame, buckets: DataFrame, windows: Sequence[DayWindow]) -> DataFrame:
    """Rows where half-hour aligned window metrics differ between 1m and 30m sources.

    Compares every metric of every instrument, day and window (NULL equals NULL); a
    correct rollup over a clean store yields no row.
    """
    one = wm.explode_windows(wm.day_window_aggregates(bars, windows), windows) \
        .select(*DAY_KEY, "window_name", *VALUE_COLUMNS)
    thirty = metrics_from_buckets(buckets, windows)
    joined = one.alias("a").join(thirty.alias("b"), [*DAY_KEY, "window_name"], "left")
    zero = F.lit(0).cast("bigint")
    pairs = []
    for m in VALUE_COLUMNS:
        right = F.col(f"b.{m}")
        if m in ("volume", "trades_count", "bar_count"):
            right = F.coalesce(right, zero)
        pairs.append(F.struct(F.lit(m).alias("metric"), F.col(f"a.{m}").cast("double").alias("value_1m"),
                              right.cast("double").alias("value_30m")))
    long = joined.select(*DAY_KEY, "window_name", F.explode(F.array(*pairs)).alias("p")).select(
        *DAY_KEY, "window_name", "p.*")
    return long.where(~F.col("value_1m").eqNullSafe(F.col("value_30m")))

"""Time-of-day analyses over daily window metrics.

Each daily analysis is one row per instrument and trading day built by
`day_window_aggregates` (one shuffle of the bars). Summaries group those daily rows,
which are ~1/1,400 of the bar count, by instrument. Rolling statistics use a
20-row frame over one instrument's days; an instrument contributes one row per day,
so even decades of history stay a few thousand rows per window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions import windows as win
from sessionbars.functions.windows import DayWindow
from sessionbars.operators import window_metrics as wm
from sessionbars.operators.bars import DAY_KEY

PERCENTILES = (0.5, 0.25, 0.75, 0.9)


def _pct(count: Column, total: Column) -> Column:
    """100 * count / total as DOUBLE, NULL when total is 0."""
    return F.try_divide(count.cast("double") * 100.0, total.cast("double"))


# --- range breaks -------------------------------------------------------------------

def range_break_daily(bars: DataFrame, x: DayWindow = win.RTH, y: DayWindow = win.ON,
                      x_tolerance: float = 0.05, y_tolerance: float = 0.10,
                      min_break_size: float = 0.0, direction: str = "either") -> DataFrame:
    """Whether the X window breaks Y's high or low, per instrument and trading day.

    A break is strict (a touch is no break) and needs size >= min_break_size. Days
    where either window misses more than its tolerance are excluded: their flags and
    sizes are NULL and the reasons say why.
    """
    if direction not in ("up", "down", "either", "both"):
        raise ValueError(f"unknown break direction {direction!r}")
    df = wm.day_window_aggregates(bars, [x, y]).where(win.require_order(y, x)).select(
        *DAY_KEY,
        F.col("w0.high").alias("x_high"), F.col("w0.low").alias("x_low"),
        F.col("w1.high").alias("y_high"), F.col("w1.low").alias("y_low"),
        F.col("w0.bar_count").alias("_x_n"), F.col("w1.bar_count").alias("_y_n"),
    )
    df = wm.with_coverage(df, F.col("_x_n"), F.lit(x.start), F.lit(x.end), x_tolerance, "_x_")
    df = wm.with_coverage(df, F.col("_y_n"), F.lit(y.start), F.lit(y.end), y_tolerance, "_y_")
    included = F.col("_x_reason").isNull() & F.col("_y_reason").isNull()
    up = F.col("x_high") - F.col("y_high")
    down = F.col("y_low") - F.col("x_low")
    mb = F.lit(float(min_break_size))
    broke_up = (up > 0) & (up >= mb)
    broke_down = (down > 0) & (down >= mb)
    flags = {
        "broke_up": broke_up,
        "broke_down": broke_down,
        "broke_either": broke_up | broke_down,
        "broke_both": broke_up & broke_down,
        "break_up_size": F.greatest(F.lit(0.0), up),
        "break_down_size": F.greatest(F.lit(0.0), down),
    }
    breach = {"up": "broke_up", "down": "broke_down", "either": "broke_either", "both": "broke_both"}[direction]
    cols = [*DAY_KEY, "x_high", "x_low", "y_high", "y_low"]
    out = df.select(*cols, included.alias("is_included"), F.col("_x_reason").alias("x_reason"),
                    F.col("_y_reason").alias("y_reason"),
                    *[F.when(included, e).alias(n) for n, e in flags.items()])
    return out.select(*cols, *flags.keys(), F.col(breach).alias("is_breach"), "is_included", "x_reason", "y_reason")


def range_break_summary(daily: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Share of included days with an up, down, either, both or no break, per instrument."""
    keys = group_cols or ["instrument_id"]
    inc = F.col("is_included")
    counts = {
        "break_up": F.count_if(inc & F.col("broke_up")),
        "break_down": F.count_if(inc & F.col("broke_down")),
        "break_either": F.count_if(inc & F.col("broke_either")),
        "break_both": F.count_if(inc & F.col("broke_both")),
        "no_break": F.count_if(inc & ~F.col("broke_either")),
    }
    agg = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days_in_range"),
        F.count_if(inc).alias("total_days_evaluated"),
        *[c.alias(f"{n}_count") for n, c in counts.items()],
    )
    out = [*keys, "days_in_range", "total_days_evaluated",
           (F.col("days_in_range") - F.col("total_days_evaluated")).alias("excluded_days")]
    for n in counts:
        out += [F.col(f"{n}_count"), _pct(F.col(f"{n}_count"), F.col("total_days_evaluated")).alias(f"{n}_pct")]
    return agg.select(*out)


def breakout_retrace(bars: DataFrame, x: DayWindow = win.RTH, y: DayWindow = win.ON,
                     x_tolerance: float = 0.05, y_tolerance: float = 0.10) -> DataFrame:
    """When X first breaks Y's high ('up') or low ('down'), how far it runs and when it comes back.

    One row per included day and direction with a break. The price is back at the level with the first
    later bar that touches it; `extension` is the greatest distance from the level before that.
    """
    daily = range_break_daily(bars, x, y, x_tolerance, y_tolerance)
    # A fall below the low is a rise above it with all prices negated.
    sides = F.array(
        F.struct(F.lit("up").alias("direction"), F.lit(1).alias("sign"), F.col("y_high").alias("level"), F.col("broke_up").alias("broke")),
        F.struct(F.lit("down").alias("direction"), F.lit(-1).alias("sign"), F.col("y_low").alias("level"), F.col("broke_down").alias("broke")))
    breaks = daily.where("broke_either").select(*DAY_KEY, F.inline(sides)).where("broke").drop("broke")
    inside = bars.where(win.minute_in_window("ct_minute_of_day", x.start, x.end)).select(*DAY_KEY, "ts_start_utc", "high", "low")
    far = F.when(F.col("sign") > 0, F.col("high") - F.col("level")).otherwise(F.col("level") - F.col("low"))
    near = F.when(F.col("sign") > 0, F.col("low") - F.col("level")).otherwise(F.col("level") - F.col("high"))
    rows = inside.join(breaks, DAY_KEY).select(*DAY_KEY, "direction", "level", "ts_start_utc", far.alias("_far"), near.alias("_near"))
    ts = F.col("ts_start_utc")
    day_side = Window.partitionBy(*DAY_KEY, "direction")
    rows = rows.withColumn("breakout_ts", F.min(F.when(F.col("_far") > 0, ts)).over(day_side))
    rows = rows.withColumn("retrace_ts", F.min(F.when((ts > F.col("breakout_ts")) & (F.col("_near") <= 0), ts)).over(day_side))
    runs = (ts >= F.col("breakout_ts")) & (F.col("retrace_ts").isNull() | (ts < F.col("retrace_ts")))
    return (rows.where(runs).groupBy(*DAY_KEY, "direction", "level", "breakout_ts", "retrace_ts")
            .agg(F.max("_far").alias("extension"))
            .select(*DAY_KEY, "direction", "level", "breakout_ts", "retrace_ts",
                    F.floor((F.col("retrace_ts") - F.col("breakout_ts")) / 60).alias("minutes_to_retrace"), "extension"))


def _rolling(df: DataFrame, included: Column, hit: Column, length: int, order_col: str,
             names: tuple[str, str, str, str]) -> DataFrame:
    frame = Window.partitionBy("instrument_id").orderBy(order_col).rowsBetween(1 - length, 0)
    n = F.sum(included.cast("int")).over(frame)
    k = F.sum((included & hit).cast("int")).over(frame)
    excl = F.sum((~included).cast("int")).over(frame)
    return df.select("instrument_id", order_col, n.cast("int").alias(names[0]), k.cast("int").alias(names[1]),
                     excl.cast("int").alias(names[3])) \
        .withColumn(names[2], F.try_divide(F.col(names[1]).cast("double"), F.col(names[0]).cast("double"))) \
        .select("instrument_id", order_col, *[names[0], names[1], names[2], names[3]])


def rolling_breach_rate(daily: DataFrame, length: int = 20) -> DataFrame:
    """Per instrument and day, the breach rate over that day and the up to length-1 days before it.

    Excluded days take a slot in the frame but count neither as evaluated nor as breach.
    """
    return _rolling(daily, F.col("is_included"), F.coalesce(F.col("is_breach"), F.lit(False)), length,
                    "trading_date_ct_int",
                    ("rolling_n", "rolling_breach_count", "rolling_breach_rate", "rolling_excluded_days"))


def rolling_breach_cross_symbol(rolling: DataFrame) -> DataFrame:
    """Per trading day: how many instruments have a rate, their mean, sample deviation, min and max."""
    return (rolling.where(F.col("rolling_breach_rate").isNotNull())
            .groupBy("trading_date_ct_int")
            .agg(F.count(F.lit(1)).alias("n_symbols"),
                 F.avg("rolling_breach_rate").alias("avg_rate"),
                 F.stddev_samp("rolling_breach_rate").alias("stddev_rate"),
                 F.min("rolling_breach_rate").alias("min_rate"),
                 F.max("rolling_breach_rate").alias("max_rate")))


# --- distributions ------------------------------------------------------------------

def metrics_summary(daily: DataFrame, group_cols: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Included and excluded day counts, then mean, median, p25, p75 and p90 of range,
    volume and trades over included (complete) days.

    Exact percentiles interpolate linearly at q * (n - 1). With `approx_accuracy`, the
    percentiles come from Spark's mergeable quantile sketch instead, whose rank error
    is at most n / accuracy, for groups too large to hold their values in memory.
    """
    inc = F.col("is_complete")
    aggs = [
        F.count(F.lit(1)).alias("days_in_range"),
        F.count_if(inc).alias("included_days"),
        F.count_if(F.col("reason") == win.REASON_NO_DATA).alias("excluded_no_data"),
        F.count_if(F.col("reason") == win.REASON_MISSING).alias("excluded_missing"),
    ]
    metrics = {"range": "range", "volume": "volume", "trades": "trades_count"}
    for short, src in metrics.items():
        v = F.when(inc, F.col(src).cast("double"))
        aggs.append(F.avg(v).alias(f"mean_{short}"))
        if approx_accuracy:
            q = F.percentile_approx(v, list(PERCENTILES), approx_accuracy)
        else:
            q = F.percentile(v, list(PERCENTILES))
        aggs.append(q.alias(f"_q_{short}"))
    agg = daily.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, "days_in_range", "included_days", "excluded_no_data", "excluded_missing"]
    for short in metrics:
        qa = F.col(f"_q_{short}")
        out += [F.col(f"mean_{short}"),
                qa[0].cast("double").alias(f"median_{short}"), qa[1].cast("double").alias(f"p25_{short}"),
                qa[2].cast("double").alias(f"p75_{short}"), qa[3].cast("double").alias(f"p90_{short}")]
    return agg.select(*out)


def window_metrics_monthly(daily: DataFrame) -> DataFrame:
    """Per instrument and trading month: day counts and the range and volume of complete days."""
    inc = F.col("is_complete")
    rng = F.when(inc, F.col("range"))
    return (daily.withColumn("trading_month", (F.col("trading_date_ct_int") / 100).cast("int"))
            .groupBy("instrument_id", "trading_month")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(inc).alias("included_days"),
                 F.avg(rng).alias("mean_range"),
                 F.percentile(rng, 0.5).cast("double").alias("median_range"),
                 F.max(rng).alias("max_range"),
                 F.coalesce(F.sum(F.when(inc, F.col("volume"))), F.lit(0).cast("bigint")).alias("total_volume"),
                 F.avg(F.when(inc, F.col("volume").cast("double"))).alias("mean_volume")))


# --- opening gaps -------------------------------------------------------------------

def gap_fill_daily(bars: DataFrame, close_window: DayWindow = win.RTH, open_window: DayWindow = win.RTH,
                   fill_window: DayWindow = win.RTH, first_fill_window: DayWindow = win.RTH_FIRST_HOUR,
                   prev_tolerance: float = 0.10, tolerance: float = 0.05) -> DataFrame:
    """Opening gap of each trading day against the previous day's close, and whether it fills.

    Pairs are consecutive trading days of the instrument, formed before exclusion, so
    a gap never skips over a bad day. The prior close window has its own tolerance.
    """
    roles = [close_window, open_window, fill_window, first_fill_window]
    unique = list(dict.fromkeys(roles))  # the same window in several roles is aggregated once
    w = [f"w{unique.index(r)}" for r in roles]
    wide = wm.day_window_aggregates(bars, unique)
    df = wide.select(*DAY_KEY,
                     F.col(f"{w[0]}.close").alias("_close"), F.col(f"{w[0]}.bar_count").alias("_n0"),
                     F.col(f"{w[1]}.open").alias("_open"), F.col(f"{w[1]}.bar_count").alias("_n1"),
                     F.col(f"{w[2]}.high").alias("_fh"), F.col(f"{w[2]}.low").alias("_fl"),
                     F.col(f"{w[2]}.bar_count").alias("_n2"),
                     F.col(f"{w[3]}.high").alias("_h1h"), F.col(f"{w[3]}.low").alias("_h1l"),
                     F.col(f"{w[3]}.bar_count").alias("_n3"))
    df = wm.with_coverage(df, F.col("_n0"), F.lit(close_window.start), F.lit(close_window.end), prev_tolerance, "_p_")
    df = wm.with_coverage(df, F.col("_n1"), F.lit(open_window.start), F.lit(open_window.end), tolerance, "_o_")
    df = wm.with_coverage(df, F.col("_n2"), F.lit(fill_window.start), F.lit(fill_window.end), tolerance, "_f_")
    df = wm.with_coverage(df, F.col("_n3"), F.lit(first_fill_window.start), F.lit(first_fill_window.end),
                          tolerance, "_h_")
    by_day = Window.partitionBy("instrument_id").orderBy("trading_date_ct_int")
    df = df.select("*",
                   F.lag("trading_date_ct_int").over(by_day).alias("prev_trading_date"),
                   F.lag("_close").over(by_day).alias("prev_close"),
                   F.lag("_p_reason").over(by_day).alias("_prev_reason"))
    df = df.where(F.col("prev_trading_date").isNotNull())
    open_reason = F.when(F.col("_o_reason").isNotNull(), F.col("_o_reason")).otherwise(F.col("_f_reason"))
    reason = (F.when(F.col("_prev_reason").isNotNull(), F.concat(F.lit("prev_rth:"), F.col("_prev_reason")))
              .when(open_reason.isNotNull(), F.concat(F.lit("rth:"), open_reason))
              .when(F.col("_h_reason").isNotNull(), F.concat(F.lit("first_hour:"), F.col("_h_reason"))))
    gap = F.col("_open") - F.col("prev_close")
    direction = F.when(gap > 0, F.lit("up")).when(gap < 0, F.lit("down")).otherwise(F.lit("flat"))

    def filled(hi: str, lo: str) -> Column:
        return (F.when(gap > 0, F.col(lo) <= F.col("prev_close"))
                .when(gap < 0, F.col(hi) >= F.col("prev_close"))
                .otherwise(F.lit(True)))

    inc = reason.isNull()
    return df.select(
        "instrument_id", "prev_trading_date", "trading_date_ct_int",
        "prev_close", F.col("_open").alias("next_open"),
        F.when(inc, gap).alias("gap_size"), F.when(inc, direction).alias("gap_direction"),
        F.when(inc, filled("_fh", "_fl")).alias("filled_in_rth"),
        F.when(inc, filled("_h1h", "_h1l")).alias("filled_in_first_hour"),
        inc.alias("is_included"), reason.alias("exclusion_reason"),
    )


def gap_fill_summary(daily: DataFrame) -> DataFrame:
    """Per instrument: how often gaps go up, down or flat and fill, with gap size statistics."""
    inc = F.col("is_included")
    counts = {
        "fill_rth": F.count_if(inc & F.col("filled_in_rth")),
        "fill_first_hour": F.count_if(inc & F.col("filled_in_first_hour")),
        "gap_up": F.count_if(inc & (F.col("gap_direction") == "up")),
        "gap_down": F.count_if(inc & (F.col("gap_direction") == "down")),
        "gap_flat": F.count_if(inc & (F.col("gap_direction") == "flat")),
    }
    up = F.when(inc & (F.col("gap_direction") == "up"), F.col("gap_size"))
    down = F.when(inc & (F.col("gap_direction") == "down"), F.col("gap_size"))
    agg = daily.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("total_pairs"), F.count_if(inc).alias("total_pairs_evaluated"),
        *[c.alias(f"{n}_count") for n, c in counts.items()],
        F.min(up).alias("gap_up_min"), F.max(up).alias("gap_up_max"), F.avg(up).alias("gap_up_avg"),
        F.min(down).alias("gap_down_min"), F.max(down).alias("gap_down_max"), F.avg(down).alias("gap_down_avg"),
    )
    out = ["instrument_id", "total_pairs", "total_pairs_evaluated",
           (F.col("total_pairs") - F.col("total_pairs_evaluated")).alias("excluded_pairs")]
    for n in counts:
        out += [F.col(f"{n}_count"), _pct(F.col(f"{n}_count"), F.col("total_pairs_evaluated")).alias(f"{n}_pct")]
    out += ["gap_up_min", "gap_up_max", "gap_up_avg", "gap_down_min", "gap_down_max", "gap_down_avg"]
    return agg.select(*out)


def rolling_gap_fill_rate(daily: DataFrame, length: int = 20) -> DataFrame:
    """Per instrument and pair, the regular-session fill rate over that pair and the length-1 before it."""
    return _rolling(daily, F.col("is_included"), F.coalesce(F.col("filled_in_rth"), F.lit(False)), length,
                    "trading_date_ct_int",
                    ("rolling_n", "rolling_fill_count", "rolling_fill_rate", "rolling_excluded"))

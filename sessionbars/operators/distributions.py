"""Where the market traded within a day, and how large one-minute bars have been over the last year."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.operators.bars import DAY_KEY, session_tag_bars
from sessionbars.sources.store import month_of

#: Size of the quantile sketches: ranks are off by about 0.1 % of the bars.
SKETCH_SIZE = 4096
MONTHS = 12
QUANTILES = (("median", 0.5), ("p90", 0.9), ("p99", 0.99))


def _is_finite(name: str) -> Column:
    return F.coalesce(F.abs(name) < math.inf, F.lit(False))


def market_profile_daily(buckets: DataFrame) -> DataFrame:
    """Per day and session, which lettered half hours traded at each high or low of the day's half-hour bars.

    A bar covers the prices from its low to its high. The levels that the most half hours share are the points of control. A session has
    at most some thirty half hours, so they are compared within one row.
    """
    bars = buckets.where(F.col("session").isNotNull() & _is_finite("high") & _is_finite("low"))
    day = bars.groupBy(*DAY_KEY, "session").agg(F.collect_set(F.struct("period_index", "tpo", "low", "high")).alias("bars"))
    levels = F.array_distinct(F.concat("bars.low", "bars.high"))

    def covering(price: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(F.filter("bars", lambda b: (b["low"] <= price) & (price <= b["high"])),
                                                         lambda b: F.struct(b["period_index"], b["tpo"]))))

    profile = F.filter(F.transform(levels, lambda p: F.struct(p.alias("price"), covering(p).alias("periods"))), lambda x: F.size(x["periods"]) > 0)
    rows = day.select(*DAY_KEY, "session", F.inline(profile)).withColumn("n_periods", F.size("periods"))
    most = F.max("n_periods").over(Window.partitionBy(*DAY_KEY, "session"))
    return rows.select(*DAY_KEY, "session", "price", "n_periods", F.array_join("periods.tpo", " ").alias("letters"),
                       (F.col("n_periods") == most).alias("is_point_of_control"))


def monthly_bar_sketches(bars: DataFrame) -> DataFrame:
    """One summary per instrument, session and trading month: the number of bars, and mergeable sketches of their range and volume."""
    usable = session_tag_bars(bars).where(F.col("session").isNotNull() & _is_finite("high") & _is_finite("low"))
    values = usable.select("instrument_id", "session", month_of().alias("month"), (F.col("high") - F.col("low")).alias("range"), F.col("volume").cast("double").alias("volume"))
    return values.groupBy("instrument_id", "session", "month").agg(
        F.count(F.lit(1)).alias("n_bars"), *[F.call_function("kll_sketch_agg_double", c, F.lit(SKETCH_SIZE)).alias(c) for c in ("range", "volume")])


def trailing_bar_distribution(sketches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Typical and extreme range and volume over each month with bars and the `months` - 1 before it, from monthly summaries alone."""
    number = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100 - 1
    numbered = sketches.withColumn("_m", number.cast("int"))
    asked = numbered.select("instrument_id", "session", F.col("month").alias("trading_month"), F.col("_m").alias("_until"))
    given = numbered.select("instrument_id", "session", "n_bars", "range", "volume", F.explode(F.sequence("_m", F.col("_m") + months - 1)).alias("_until"))
    merged = given.join(asked, ["instrument_id", "session", "_until"]).groupBy("instrument_id", "session", "trading_month").agg(
        F.sum("n_bars").alias("n_bars"), *[F.call_function("kll_merge_agg_double", c, F.lit(SKETCH_SIZE)).alias(c) for c in ("range", "volume")])
    return merged.select("instrument_id", "session", "trading_month", "n_bars", *[
        F.call_function("kll_sketch_get_quantile_double", c, F.lit(q)).alias(f"{name}_{c}") for c in ("range", "volume") for name, q in QUANTILES])

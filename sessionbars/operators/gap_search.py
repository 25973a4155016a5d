"""On which later day the market first comes back to the close before an opening gap.

For every day and k, the lowest low and highest high of the next 2^k days are known. A gap's search skips the longest such
block that doesn't reach its level, then halves the blocks. So each gap is compared with a few blocks, not with all later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_days_to_fill(gaps: DataFrame, days: DataFrame) -> DataFrame:
    """For each included gap of `gap_fill_daily`, its fill date and the days until then.

    `days` has the daily high and low of the session (see `window_metrics_daily`). Days without bars fill no gap, but count. The search
    starts on the gap's own date and ends with the last day; a gap that never fills has a NULL date and all later days as `days_searched`.
    """
    by_date = Window.partitionBy("instrument_id").orderBy("trading_date_ct_int")
    numbered = days.select("instrument_id", "trading_date_ct_int", "low", "high", F.row_number().over(by_date).alias("day"))
    last = numbered.groupBy("instrument_id").agg(F.max("day").alias("last"))
    steps = int(last.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]).bit_length()

    blocks = [by_date.rowsBetween(0, 2**k - 1) for k in range(steps)]
    ahead = numbered.select("instrument_id", F.col("day").alias("at"), F.array(*[F.min("low").over(w) for w in blocks]).alias("lows"),
                            F.array(*[F.max("high").over(w) for w in blocks]).alias("highs"))
    found = (gaps.where("is_included").select("instrument_id", "trading_date_ct_int", "prev_close", "gap_size", "gap_direction")
             .join(numbered.select("instrument_id", "trading_date_ct_int", "day"), ["instrument_id", "trading_date_ct_int"]).withColumn("at", F.col("day")))
    for k in reversed(range(steps)):
        reached = F.when(F.col("gap_direction") == "up", F.get("lows", F.lit(k)) <= F.col("prev_close")).when(
            F.col("gap_direction") == "down", F.get("highs", F.lit(k)) >= F.col("prev_close")).otherwise(True)
        found = (found.join(ahead, ["instrument_id", "at"], "left")
                 .withColumn("at", F.when(F.coalesce(reached, F.lit(False)), F.col("at")).otherwise(F.col("at") + 2**k)).drop("lows", "highs"))
    dates = numbered.select("instrument_id", F.col("day").alias("at"), F.col("trading_date_ct_int").alias("fill_date"))
    out = found.join(dates, ["instrument_id", "at"], "left").join(last, "instrument_id")
    waited = (F.least("at", "last") - F.col("day")).cast("long")
    return out.select("instrument_id", "trading_date_ct_int", "prev_close", "gap_size", "gap_direction", "fill_date",
                      F.when(F.col("fill_date").isNotNull(), waited).alias("days_to_fill"), waited.alias("days_searched"))

"""One-minute bars to session-labelled 30-minute bars, and jobs over those buckets.

A bucket is (instrument, stored trading date, b = stored minute rounded down to the
half hour, g = ts_start_utc div 60 - stored minute % 30). `g` is constant over the 30
instants of an ordinary half hour but differs between the two occurrences of the
repeated autumn hour, so those form separate buckets instead of one of 60 bars.

Like the daily metrics, the rollup is two hash aggregates (per instant, then per
bucket) on the (instrument, trading day) partitioning made by `distinct_bars`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.operators.bars import DAY_KEY, distinct_bars

BUCKET_KEY = [*DAY_KEY, "bucket_ct_minute_of_day", "_g"]


def _bucket_aggregates(bars: DataFrame) -> DataFrame:
    m = F.col("ct_minute_of_day")
    base = distinct_bars(bars).select(
        *DAY_KEY, "ts_start_utc", "open", "high", "low", "close", "volume", "trades_count",
        cal.bucket_minute(m).alias("bucket_ct_minute_of_day"),
        (F.floor(F.col("ts_start_utc") / 60) - F.pmod(m, F.lit(30))).cast("bigint").alias("_g"),
    )
    per_instant = base.groupBy(*BUCKET_KEY, "ts_start_utc").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.min("close").alias("close"), F.sum("volume").alias("volume"),
        F.sum("trades_count").alias("trades_count"), F.count(F.lit(1)).alias("_rows"),
    )
    return per_instant.groupBy(*BUCKET_KEY).agg(
        F.min("ts_start_utc").alias("bucket_start_utc"),
        F.min_by("open", "ts_start_utc").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts_start_utc").alias("close"),
        F.sum("volume").alias("volume"), F.sum("trades_count").alias("trades_count"),
        F.sum("_rows").cast("int").alias("bar_count_1m"),
        F.count(F.lit(1)).alias("_instants"),
    )


def _label(buckets: DataFrame, derived_from: F.Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    b = F.col("bucket_ct_minute_of_day")
    return buckets.select(
        "instrument_id", "bucket_start_utc", "trading_date_ct_int", "bucket_ct_minute_of_day",
        cal.session_of_minute(b).alias("session"), cal.period_index(b).alias("period_index"),
        cal.tpo_label(b).alias("tpo"),
        "open", "high", "low", "close", "volume", "trades_count", "bar_count_1m",
        F.when(F.col("bar_count_1m") == 30, 1).otherwise(0).cast("int").alias("is_complete"),
        (derived_from if derived_from is not None else F.lit(None)).cast("bigint").alias("derived_from_import_id"),
        *extra,
    )


def rollup_30m(bars: DataFrame, derived_from_import_id: F.Column | None = None) -> DataFrame:
    """Session-labelled 30-minute bars from distinct one-minute bars.

    open is the open of the least instant and close the close of the greatest (the
    smaller value when a key is stored twice); high, low, volume and trades aggregate
    all distinct rows; bar_count_1m counts rows and is_complete is 1 iff it is 30.
    bucket_start_utc is the first observed instant, which is not always on the half hour.
    """
    return _label(_bucket_aggregates(bars), derived_from_import_id)


def rollup_30m_with_instants(bars: DataFrame) -> DataFrame:
    """`rollup_30m` plus `n_instants`, the distinct instants of each bucket, and `is_regular`.

    bar_count_1m counts rows, so a key stored twice with different values counts
    twice; window metrics served from buckets use n_instants to count instants. A bucket is
    regular if its bars are stored under the date and minute of their instants. The same instant may
    be in an irregular bucket and in another one.
    """
    agg = _bucket_aggregates(bars).withColumnRenamed("_instants", "n_instants")
    start = F.col("_g") * 60
    regular = ((F.col("_g") % 30 == 0) & (cal.ct_minute_of_day(start) == F.col("bucket_ct_minute_of_day"))
               & (cal.trading_date_int(start) == F.col("trading_date_ct_int")))
    return _label(agg.withColumn("is_regular", regular), extra=("n_instants", "is_regular"))


def bucket_completeness_daily(buckets: DataFrame) -> DataFrame:
    """Complete and partial 30-minute buckets per instrument, trading day and session ('NONE' for none)."""
    return (buckets.withColumn("session", F.coalesce(F.col("session"), F.lit("NONE")))
            .groupBy(*DAY_KEY, "session")
            .agg(F.count(F.lit(1)).alias("n_buckets"),
                 F.count_if(F.col("is_complete") == 1).alias("n_complete"),
                 F.count_if(F.col("is_complete") != 1).alias("n_partial"),
                 F.sum("bar_count_1m").cast("bigint").alias("bars")))


def tpo_period_profile(buckets: DataFrame) -> DataFrame:
    """Typical range, volume and trades of each lettered half-hour period, over complete buckets."""
    rng = F.col("high") - F.col("low")
    return (buckets.where((F.col("is_complete") == 1) & F.col("session").isNotNull())
            .groupBy("instrument_id", "session", "period_index", "tpo")
            .agg(F.count(F.lit(1)).alias("n_buckets"),
                 F.avg(rng).alias("mean_range"),
                 F.percentile(rng, 0.5).cast("double").alias("median_range"),
                 F.avg(F.col("volume").cast("double")).alias("mean_volume"),
                 F.avg(F.col("trades_count").cast("double")).alias("mean_trades")))


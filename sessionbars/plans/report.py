"""Statistics pages answered from stored 30-minute bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.operators import analyses, rollup
from sessionbars.operators import window_metrics as wm
from sessionbars.sources import tables
from sessionbars.sources.store import BarStore, new_scratch_dir


def _long(stats: DataFrame, section: F.Column, keys: Sequence[str]) -> DataFrame:
    """One row per statistic instead of one column."""
    names = [c for c in stats.columns if c not in keys]
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])
    return stats.select("instrument_id", section.alias("section"), F.inline(items))


def symbol_stats(store: BarStore, symbols: Sequence[str], td_min: int, td_max: int) -> DataFrame:
    """Session, range-break and gap-fill statistics of some symbols over a range of trading dates.

    All windows begin and end on a half hour, so the stored 30-minute bars answer: a thirtieth of the
    rows, and of those only the months of the range. Symbols match exactly; unknown ones give no row.
    """
    chosen = store.read("instruments").where(F.col("symbol").isin(list(symbols))).select("instrument_id", "symbol").distinct()
    buckets = store.read_dates("bars_30m", td_min, td_max).join(chosen, "instrument_id", "left_semi").select(
        "instrument_id", "trading_date_ct_int", F.col("bucket_ct_minute_of_day").alias("ct_minute_of_day"),
        F.col("bucket_start_utc").alias("ts_start_utc"), "open", "high", "low", "close", "volume", "trades_count", "bar_count_1m")
    sessions = analyses.metrics_summary(wm.session_summary_daily(buckets), ["instrument_id", "session"])
    parts = [_long(sessions, F.col("session"), ["instrument_id", "session"]),
             _long(analyses.range_break_summary(analyses.range_break_daily(buckets)), F.lit("range_break"), ["instrument_id"]),
             _long(analyses.gap_fill_summary(analyses.gap_fill_daily(buckets)), F.lit("gap_fill"), ["instrument_id"])]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).join(chosen, "instrument_id").select(
        "instrument_id", "symbol", "section", "metric", "value")


def symbol_stats_report(spark: SparkSession, base_dir: str, symbols: Sequence[str] = ("QZM", "BXT", "RNV"),
                        td_min: int = 20230316, td_max: int = 20240310) -> DataFrame:
    """The statistics page of some symbols of `base_dir`, after storing its 30-minute bars in a new store."""
    store = BarStore(spark, new_scratch_dir(spark, "report-store"))
    store.overwrite("instruments", tables.instruments(spark, base_dir))
    store.overwrite("bars_30m", rollup.rollup_30m(tables.minute_bars(spark, base_dir)))
    return symbol_stats(store, symbols, td_min, td_max)

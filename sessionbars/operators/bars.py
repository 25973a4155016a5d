"""Operators over stored one-minute bars: set reads, session tags, calendar checks, range scans.

Every per-day job starts from `distinct_bars`, which hash-partitions the bars on
(instrument_id, trading_date_ct_int) once. Later aggregates keyed by that pair, or by
any superset of it, reuse the partitioning, so a daily analysis costs one shuffle of
the pruned bar columns. An instrument-day holds at most ~1,500 distinct instants, so
no partition key is hot even when one instrument holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.sources.store import input_bytes

DAY_KEY = ["instrument_id", "trading_date_ct_int"]
#: Stored bytes (some 300,000 bars) for which one task aggregates. Bars shuffle to a small part of the memory that
#: aggregates over them take, so partitions that Spark joins by shuffled bytes would need several GB each.
PART_BYTES = 4 * 2**20


def by_day(bars: DataFrame) -> DataFrame:
    """Deal bars out by instrument and trading day, into as many partitions as their stored size asks for."""
    parts = max(bars.sparkSession.sparkContext.defaultParallelism, input_bytes(bars) // PART_BYTES + 1)
    return bars.repartition(parts, *DAY_KEY)


def distinct_bars(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Read bars as a set: exact repeated rows once, partitioned by instrument and trading day."""
    return by_day(bars if columns is None else bars.select(*columns)).distinct()


def session_tag_bars(bars: DataFrame) -> DataFrame:
    """Tag each distinct bar with its session, half-hour period index and period letter."""
    b = cal.bucket_minute(F.col("ct_minute_of_day"))
    return (distinct_bars(bars)
            .withColumn("session", cal.session_of_minute(b))
            .withColumn("period_index", cal.period_index(b))
            .withColumn("tpo", cal.tpo_label(b)))


def bar_range_scan(bars: DataFrame, td_min: int, td_max: int, instrument_ids: list[int] | None = None) -> DataFrame:
    """Stored rows whose stored trading date lies in [td_min, td_max], repeats included.

    The predicate is on a stored column, so it reaches the Parquet reader as a pushed
    filter. `BarStore.read_dates` also skips the months outside the range.
    """
    cond = F.col("trading_date_ct_int").between(td_min, td_max)
    if instrument_ids is not None:
        cond = cond & F.col("instrument_id").isin(list(instrument_ids))
    return bars.where(cond)


def calendar_field_check(bars: DataFrame) -> DataFrame:
    """Distinct stored bars whose stored trading date or minute disagrees with the instant."""
    keys = bars.select("instrument_id", "ts_start_utc", "trading_date_ct_int", "ct_minute_of_day").distinct()
    derived = keys.select(
        "*",
        cal.trading_date_int("ts_start_utc").alias("derived_trading_date"),
        cal.ct_minute_of_day("ts_start_utc").alias("derived_minute"),
    )
    return derived.where(
        (F.col("trading_date_ct_int") != F.col("derived_trading_date"))
        | (F.col("ct_minute_of_day") != F.col("derived_minute"))
    )

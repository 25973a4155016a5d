"""Telling sound stored bars from those that break the store's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars import schemas
from sessionbars.functions import calendar as cal

KEY = list(schemas.BAR_KEY)
PRICES = ("open", "high", "low", "close")
#: Of several sound rows of a key, the one that is greatest in these columns stays.
PREFERENCE = ("volume", "trades_count", "high", "low", "open", "close", "source_import_id")
DERIVED = ("trading_date_ct_int", "ct_minute_of_day", "source_import_id")


def _finite(c: str) -> Column:
    return ~F.isnan(c) & (F.abs(c) != float("inf"))


def judge_bars(bars: DataFrame, instruments: DataFrame, import_runs: DataFrame) -> DataFrame:
    """Every stored row with its verdict and its mended calendar fields and source.

    `reason` says why a row goes to quarantine; `is_kept` marks the one row that stays for its key.
    Rows with neither repeat the kept row. `new_*` are the mended values.
    """
    known = instruments.select("instrument_id", F.lit(True).alias("_known")).distinct()
    runs = import_runs.select(F.col("import_id").alias("source_import_id"), F.lit(True).alias("_run")).distinct()
    df = bars.join(known, "instrument_id", "left").join(runs, "source_import_id", "left")
    all_finite = F.lit(True)
    for c in PRICES:
        all_finite = all_finite & _finite(c)
    fault = (F.when(F.col("_known").isNull(), "unknown_instrument").when(~all_finite, "bad_price")
             .when(F.col("volume") < 0, "negative_volume").when(F.col("trades_count") < 0, "negative_trades")
             .when(F.col("high") < F.col("low"), "high_below_low"))
    df = df.select(*schemas.BAR_COLUMNS, fault.alias("_fault"),
                   cal.trading_date_int("ts_start_utc").alias("new_trading_date_ct_int"),
                   cal.ct_minute_of_day("ts_start_utc").alias("new_ct_minute_of_day"),
                   F.when(F.col("_run"), F.col("source_import_id")).alias("new_source_import_id"))
    values = [F.col("new_source_import_id" if c == "source_import_id" else c) for c in PREFERENCE]
    best_first = Window.partitionBy(*KEY, F.col("_fault").isNull()).orderBy(*[v.desc_nulls_last() for v in values])
    df = df.select("*", F.row_number().over(best_first).alias("_place"), F.first(F.struct(*values)).over(best_first).alias("_best"))
    reason = F.when(F.col("_fault").isNotNull(), F.col("_fault")).when(F.struct(*values) != F.col("_best"), "duplicate_key")
    return df.select(*schemas.BAR_COLUMNS, *[f"new_{c}" for c in DERIVED], reason.alias("reason"),
                     (F.col("_fault").isNull() & (F.col("_place") == 1)).alias("is_kept"))


def mended(judged: DataFrame) -> DataFrame:
    """The rows that stay, with their mended values."""
    return judged.where("is_kept").select(*[F.col(f"new_{c}").alias(c) if c in DERIVED else F.col(c) for c in schemas.BAR_COLUMNS])


def quarantined(judged: DataFrame) -> DataFrame:
    """The rows that go, as they were stored, with the reason."""
    return judged.where(F.col("reason").isNotNull()).select(*schemas.BAR_COLUMNS, "reason")


def changed(judged: DataFrame) -> DataFrame:
    """Rows that don't stay as they were stored."""
    moved = ~F.col("is_kept")
    for c in DERIVED:
        moved = moved | ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
    return judged.where(moved)

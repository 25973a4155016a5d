"""Bring a bar store to the state that its constraints promise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.operators import repair, rollup
from sessionbars.plans.import_job import store_from_tables
from sessionbars.sources.store import MONTH, BarStore, cut_lineage, fingerprint

QUARANTINE = "quarantined_bars"


def repair_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Mend the one-minute bars of a store and return the rows that went to quarantine.

    Only months with a changed row are written: first the quarantined rows (in a folder named for
    their content, so a repeated run writes the same one), then the 30-minute bars, then the
    one-minute bars. A run that stopped before the last step finds the same faults when it is repeated.
    """
    store = BarStore(spark, store_root)
    judged = cut_lineage(repair.judge_bars(store.read("minute_bars"), store.read("instruments"), store.read("import_runs")))
    removed = repair.quarantined(judged)
    months = cut_lineage(repair.changed(judged).select(F.explode(F.array(
        (F.col("trading_date_ct_int") / 100).cast("int"), (F.col("new_trading_date_ct_int") / 100).cast("int"))).alias(MONTH)).distinct())
    if months.isEmpty():
        return removed
    removed.write.mode("overwrite").parquet(os.path.join(store.path(QUARANTINE), f"batch={fingerprint(removed)}"))

    touched = [r[0] for r in months.collect()]  # at most every month of history
    bars = repair.mended(judged).where((F.col("trading_date_ct_int") / 100).cast("int").isin(touched))
    lineage = store.read("bars_30m", F.col(MONTH).isin(touched)).select("instrument_id", "bucket_start_utc", "derived_from_import_id")
    buckets = rollup.rollup_30m(bars).drop("derived_from_import_id").join(
        lineage.dropDuplicates(["instrument_id", "bucket_start_utc"]), ["instrument_id", "bucket_start_utc"], "left")
    store.replace_months("bars_30m", cut_lineage(buckets), months)
    store.replace_months("minute_bars", bars, months)
    return removed


def bar_store_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute bars of `base_dir` after a repair of a copy of its store."""
    root = store_from_tables(spark, base_dir)
    repair_store(spark, root)
    return BarStore(spark, root).read("minute_bars")

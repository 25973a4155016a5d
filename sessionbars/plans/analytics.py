"""Jobs over the stored bar tables of one directory.

Each function takes a SparkSession and the directory holding the store's tables
(`minute_bars.parquet`, `instruments.parquet`, ...) and returns a DataFrame.
Analyses also take a `Selection` of symbols and trading dates. Defaults are the standard analysis settings: X = the regular session with a 5%
missing-data tolerance, Y = the overnight session with 10%, 20-day rolling frames.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.functions import windows as win
from sessionbars.operators import analyses, bars as bar_ops, calendar as cal_ops, quality
from sessionbars.operators import blocks, distributions, gap_search, presence, resolution, rollup, saved_windows, window_metrics as wm
from sessionbars.sources import tables
from sessionbars.sources.store import BarStore, cut_lineage, new_scratch_dir

X_TOLERANCE = 0.05
Y_TOLERANCE = 0.10
SESSION_TOLERANCE = 0.10
ROLLING_DAYS = 20
OPEN_DRIVE = win.DayWindow("OPEN_DRIVE", 510, 524)
RESOLUTION_RUNS = {
    "sessions": (win.ON, win.RTH, win.FULL_DAY, win.RTH_FIRST_HOUR),
    "open": (win.RTH, OPEN_DRIVE),
}
AGREEMENT_WINDOWS = (win.ON, win.RTH, win.FULL_DAY, win.RTH_FIRST_HOUR)


class Selection(NamedTuple):
    """The symbols (exact text; None: all) and the trading dates, both ends included, that an analysis covers."""

    symbols: Sequence[str] | None = None
    td_min: int = 0
    td_max: int = 99991231


EVERYTHING = Selection()


def _bars(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    bars = tables.minute_bars(spark, base_dir)
    if chosen != EVERYTHING:
        bars = bar_ops.bar_range_scan(bars, chosen.td_min, chosen.td_max)
    if chosen.symbols is None:
        return bars
    wanted = tables.instruments(spark, base_dir).where(F.col("symbol").isin(list(chosen.symbols)))
    return bars.join(wanted, "instrument_id", "left_semi")


# --- regular session against the overnight range -----------------------------------

def window_metrics_daily(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return wm.window_metrics_daily(_bars(spark, base_dir, chosen), win.RTH, X_TOLERANCE)


def window_metrics_summary(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.metrics_summary(window_metrics_daily(spark, base_dir, chosen), ["instrument_id"])


def window_metrics_summary_approx(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.metrics_summary(window_metrics_daily(spark, base_dir, chosen), ["instrument_id"],
                                    approx_accuracy=10000)


def window_metrics_monthly(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.window_metrics_monthly(window_metrics_daily(spark, base_dir, chosen))


def range_break_daily(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.range_break_daily(_bars(spark, base_dir, chosen), win.RTH, win.ON, X_TOLERANCE, Y_TOLERANCE)


def range_break_summary(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.range_break_summary(range_break_daily(spark, base_dir, chosen))


def rolling_breach_rate(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.rolling_breach_rate(range_break_daily(spark, base_dir, chosen), ROLLING_DAYS)


def rolling_breach_cross_symbol(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.rolling_breach_cross_symbol(rolling_breach_rate(spark, base_dir, chosen))


def breakout_retrace(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.breakout_retrace(_bars(spark, base_dir, chosen), win.RTH, win.ON, X_TOLERANCE, Y_TOLERANCE)


def window_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return wm.window_pair(_bars(spark, base_dir), win.RTH, win.ON)


# --- sessions -----------------------------------------------------------------------

def session_summary_daily(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return wm.session_summary_daily(_bars(spark, base_dir, chosen), SESSION_TOLERANCE)


def session_summary_stats(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.metrics_summary(session_summary_daily(spark, base_dir, chosen), ["instrument_id", "session"])


def session_summary_stats_approx(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.metrics_summary(session_summary_daily(spark, base_dir, chosen), ["instrument_id", "session"],
                                    approx_accuracy=10000)


# --- opening gaps -------------------------------------------------------------------

def gap_fill_daily(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.gap_fill_daily(_bars(spark, base_dir, chosen), prev_tolerance=SESSION_TOLERANCE, tolerance=X_TOLERANCE)


def gap_fill_summary(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.gap_fill_summary(gap_fill_daily(spark, base_dir, chosen))


def rolling_gap_fill_rate(spark: SparkSession, base_dir: str, chosen: Selection = EVERYTHING) -> DataFrame:
    return analyses.rolling_gap_fill_rate(gap_fill_daily(spark, base_dir, chosen), ROLLING_DAYS)


# --- bars, buckets and calendar -----------------------------------------------------

def session_tag_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.session_tag_bars(_bars(spark, base_dir))


def _buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.rollup_30m(_bars(spark, base_dir))


def rollup_30m(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30-minute bars of all one-minute bars, written to a new store and read from it."""
    store = BarStore(spark, new_scratch_dir(spark, "rollup-store"))
    store.overwrite("bars_30m", _buckets(spark, base_dir))
    return store.read("bars_30m")


def bucket_completeness_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.bucket_completeness_daily(_buckets(spark, base_dir))


def tpo_period_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.tpo_period_profile(_buckets(spark, base_dir))


def trading_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal_ops.trading_calendar(_bars(spark, base_dir).select("trading_date_ct_int"))


def minute_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal_ops.minute_gap_report(_bars(spark, base_dir))


def calendar_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.calendar_field_check(_bars(spark, base_dir))


def bar_range_scan(spark: SparkSession, base_dir: str, td_min: int = 20240101, td_max: int = 20240331) -> DataFrame:
    return bar_ops.bar_range_scan(_bars(spark, base_dir), td_min, td_max)


def window_bars_auto_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = _bars(spark, base_dir)
    return resolution.window_bars_auto_resolution(bars, rollup.rollup_30m_with_instants(bars), RESOLUTION_RUNS)


def resolution_agreement_check(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = _bars(spark, base_dir)
    return resolution.resolution_agreement_check(bars, rollup.rollup_30m(bars), AGREEMENT_WINDOWS)


# --- saved windows ------------------------------------------------------------------

def _windows(spark: SparkSession, base_dir: str) -> list[win.DayWindow]:
    return saved_windows.window_list(tables.time_windows(spark, base_dir))


def window_spec_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_windows.window_spec_check(tables.time_windows(spark, base_dir))


def window_pair_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_windows.window_pair_rules(tables.time_windows(spark, base_dir))


def window_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_windows.window_slice(_bars(spark, base_dir), tables.time_windows(spark, base_dir))


def window_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return wm.window_coverage(_bars(spark, base_dir), _windows(spark, base_dir), X_TOLERANCE)


def opening_range_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range breaks for every length of the opening range, from derived tables that are written first."""
    bars = _bars(spark, base_dir)
    return blocks.opening_range_sweep(cut_lineage(blocks.block_bars(bars)), cut_lineage(presence.present_minutes(bars)), X_TOLERANCE, Y_TOLERANCE)


def market_profile_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.market_profile_daily(_buckets(spark, base_dir))


def trailing_bar_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute range and volume over the last twelve months, from monthly summaries that are written first."""
    return distributions.trailing_bar_distribution(cut_lineage(distributions.monthly_bar_sketches(_bars(spark, base_dir))))


def gap_days_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return gap_search.gap_days_to_fill(cut_lineage(gap_fill_daily(spark, base_dir)), cut_lineage(window_metrics_daily(spark, base_dir)))


def window_support_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete days of every half-hour aligned window, from a newly written table of present minutes."""
    store = BarStore(spark, new_scratch_dir(spark, "presence-store"))
    store.overwrite("present_minutes", presence.present_minutes(_bars(spark, base_dir)))
    return presence.window_support_grid(store.read("present_minutes"), X_TOLERANCE)


def multi_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_windows.multi_window_metrics(_bars(spark, base_dir), _windows(spark, base_dir), X_TOLERANCE)


def range_break_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_windows.range_break_matrix(_bars(spark, base_dir), tables.time_windows(spark, base_dir), X_TOLERANCE, Y_TOLERANCE)


# --- store integrity and audit ------------------------------------------------------

def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.constraint_check(_bars(spark, base_dir), tables.import_runs(spark, base_dir))


def duplicate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_key_check(_bars(spark, base_dir), tables.instruments(spark, base_dir),
                                       tables.import_runs(spark, base_dir))


def orphan_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_check(_bars(spark, base_dir), tables.instruments(spark, base_dir),
                                tables.import_runs(spark, base_dir))


def bar_lineage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bar_lineage_counts(tables.import_runs(spark, base_dir), _bars(spark, base_dir))


def import_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.import_run_summary(tables.import_runs(spark, base_dir))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dataset_overview(tables.instruments(spark, base_dir), _bars(spark, base_dir),
                                    tables.import_runs(spark, base_dir))

"""Jobs over submitted vendor loads: checks, parsing, batches and their merge into the store.

Each function takes a SparkSession and the directory holding `bar_loads`,
`load_rows`, `instruments` and `minute_bars`, and returns a DataFrame. None of them changes
that directory: jobs that write a table write it to a new store under the checkpoint folder.
`sessionbars.plans.import_job` applies loads to a store in place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sessionbars import schemas
from sessionbars.operators import ingest, merge, revisions
from sessionbars.sources import tables
from sessionbars.sources.store import BarStore, cut_lineage, new_scratch_dir


class LoadPlan:
    """Ingest and merge frames for the tables of one directory, built once and shared."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.bar_loads = tables.bar_loads(spark, base_dir)
        self.load_rows = tables.load_rows(spark, base_dir)
        self.instruments = tables.instruments(spark, base_dir)
        self.store = tables.minute_bars(spark, base_dir)
        self.checks = ingest.LoadChecks(spark, self.bar_loads, self.load_rows)

    @cached_property
    def register(self) -> DataFrame:
        return merge.ensure_instruments(self.instruments, self.bar_loads)

    @cached_property
    def batches(self) -> DataFrame:
        return merge.load_batches(self.bar_loads, self.checks.accepted, self.checks.outcomes, self.register)

    def sequenced(self, policy: str | None = None) -> DataFrame:
        return merge.sequenced(self.batches, self.store, policy)


def header_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.header_resolve(tables.bar_loads(spark, base_dir))


def load_preflight(spark: SparkSession, base_dir: str) -> DataFrame:
    from sessionbars.functions import text
    return ingest.load_preflight(tables.bar_loads(spark, base_dir), text.valid_zone_names(spark))


def csv_bar_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.csv_bar_scan(tables.bar_loads(spark, base_dir), tables.load_rows(spark, base_dir))


def _checks(spark: SparkSession, base_dir: str) -> ingest.LoadChecks:
    return ingest.LoadChecks(spark, tables.bar_loads(spark, base_dir), tables.load_rows(spark, base_dir))


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks(spark, base_dir).parsed


def localize_to_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks(spark, base_dir).localized()


def validate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_bars(_checks(spark, base_dir).records)


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.reject_report(_checks(spark, base_dir).records)


def reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks(spark, base_dir).reject_counts()


def cadence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks(spark, base_dir).cadence


def load_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks(spark, base_dir).outcomes


def trading_day_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.trading_day_fields(validate_bars(spark, base_dir))


def batch_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.batch_duplicate_keys(validate_bars(spark, base_dir))


def symbol_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    from sessionbars.operators import symbols
    return symbols.symbol_near_duplicates(tables.bar_loads(spark, base_dir), tables.instruments(spark, base_dir))


def register_symbols(store: BarStore, bar_loads: DataFrame) -> None:
    """Append the symbols of loads that the store's register lacks. Doing it again appends nothing."""
    register = store.read("instruments")
    added = merge.ensure_instruments(register, bar_loads).join(register.select("instrument_id"), "instrument_id", "left_anti")
    store.append("instruments", cut_lineage(added))


def ensure_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The instruments table of a copy of the store after registering all load symbols."""
    store = BarStore(spark, new_scratch_dir(spark, "register-store"))
    store.overwrite("instruments", tables.instruments(spark, base_dir))
    register_symbols(store, tables.bar_loads(spark, base_dir))
    return store.read("instruments")


def import_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.import_bounds(LoadPlan(spark, base_dir).batches)


def write_merged(spark: SparkSession, base_dir: str, target: BarStore, policy: str | None = None) -> None:
    """Write the bars of `base_dir` after all its loads to another store; `policy` replaces the loads' own."""
    p = LoadPlan(spark, base_dir)
    if policy is None:
        written = merge.last_writes(p.sequenced())
    else:
        written = merge.winning_bars(p.bar_loads, p.checks.accepted, p.checks.outcomes, p.register, policy)
    if policy == "skip":
        merged = p.store.unionByName(written.join(p.store.select(*merge.KEY), merge.KEY, "left_anti"))
    else:
        merged = merge.with_written(p.store, cut_lineage(written))
    target.overwrite("minute_bars", merged)


def merge_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    store = BarStore(spark, new_scratch_dir(spark, "merged-store"))
    write_merged(spark, base_dir, store, "skip")
    return store.read("minute_bars")


def merge_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    store = BarStore(spark, new_scratch_dir(spark, "merged-store"))
    write_merged(spark, base_dir, store, "overwrite")
    return store.read("minute_bars")


def session_summary_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    p = LoadPlan(spark, base_dir)
    writes = p.sequenced().where("_writes").select(*schemas.BAR_COLUMNS, "requested_at", "load_id", "_writes")
    return revisions.session_summary_revisions(p.store, cut_lineage(writes))


def merge_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.merge_counts(LoadPlan(spark, base_dir).sequenced())


def correction_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    p = LoadPlan(spark, base_dir)
    return merge.correction_diff(p.store, cut_lineage(merge.corrections(p.sequenced())))


def late_bar_report(spark: SparkSession, base_dir: str) -> DataFrame:
    p = LoadPlan(spark, base_dir)
    return merge.late_bar_report(p.store, p.batches)


def load_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.load_overlap_pairs(LoadPlan(spark, base_dir).batches)




"""Store integrity checks and audit-log summaries.

Plain Parquet enforces no key, value or reference rule, so these jobs find what a
database would have refused. Each one aggregates the large table first (a partial
hash aggregate before the shuffle) and joins only the reduced result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars import schemas

MERGE_POLICIES = ("skip", "overwrite")
STATUSES = ("success", "failed")


def _rules_to_rows(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"`{name}`").cast("bigint").alias("violations"))
        for name in rules
    ])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations")


def constraint_check(minute_bars: DataFrame, import_runs: DataFrame, include_envelope: bool = True) -> DataFrame:
    """Rows breaking each value rule of the store, one row per rule (zero counts included).

    Every stored row counts, repeats too; NULL only breaks the not-null rules. The
    OHLC envelope rule (open and close within [low, high]) is opt-in.
    """
    bar_rules: dict[str, Column] = {
        f"not_null:{c}": F.col(c).isNull() for c in schemas.BAR_COLUMNS if c != "source_import_id"
    }
    m = F.col("ct_minute_of_day")
    bar_rules.update({
        "minute_range": (m < 0) | (m > 1439),
        "volume_nonneg": F.col("volume") < 0,
        "trades_nonneg": F.col("trades_count") < 0,
        "high_ge_low": F.col("high") < F.col("low"),
    })
    if include_envelope:
        lo, hi = F.col("low"), F.col("high")
        bar_rules["ohlc_envelope"] = ((F.col("open") < lo) | (F.col("open") > hi)
                                      | (F.col("close") < lo) | (F.col("close") > hi))
    run_rules = {
        "policy_values": ~F.col("merge_policy").isin(*MERGE_POLICIES),
        "status_values": ~F.col("status").isin(*STATUSES),
        "counts_nonneg": ((F.col("row_count_read") < 0) | (F.col("row_count_inserted") < 0)
                          | (F.col("row_count_updated") < 0) | (F.col("row_count_rejected") < 0)),
    }
    return _rules_to_rows(minute_bars, "minute_bars", bar_rules).unionByName(
        _rules_to_rows(import_runs, "import_runs", run_rules))


def _duplicates(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row, with row and distinct-row counts.

    Keys are counted first, so only the rows of the few repeated keys are compared as a whole.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
    per_row = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
        F.concat_ws(",", *[F.col(k).cast("string") for k in key]).alias("key_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_distinct_rows").cast("bigint").alias("n_distinct_rows"))


def duplicate_key_check(minute_bars: DataFrame, instruments: DataFrame, import_runs: DataFrame) -> DataFrame:
    """Key values stored more than once: bar keys, instrument ids and symbols, import ids."""
    return (_duplicates(minute_bars, "minute_bars", ["instrument_id", "ts_start_utc"])
            .unionByName(_duplicates(instruments, "instruments", ["instrument_id"]))
            .unionByName(_duplicates(instruments, "instruments", ["symbol"]))
            .unionByName(_duplicates(import_runs, "import_runs", ["import_id"])))


def _orphans(df: DataFrame, table: str, column: str, target: DataFrame, target_col: str) -> DataFrame:
    refs = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    known = target.select(F.col(target_col).alias("value")).distinct()
    return refs.join(known, "value", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows")


def orphan_check(minute_bars: DataFrame, instruments: DataFrame, import_runs: DataFrame) -> DataFrame:
    """References to instruments or imports that do not exist (NULL references never count)."""
    return (_orphans(minute_bars, "minute_bars", "instrument_id", instruments, "instrument_id")
            .unionByName(_orphans(import_runs, "import_runs", "instrument_id", instruments, "instrument_id"))
            .unionByName(_orphans(minute_bars, "minute_bars", "source_import_id", import_runs, "import_id")))


def bar_lineage_counts(import_runs: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """For each recorded import: how many distinct stored bar keys still name it as their source."""
    keys = (minute_bars.where(F.col("source_import_id").isNotNull())
            .select("source_import_id", "instrument_id", "ts_start_utc").distinct())
    per_import = keys.groupBy(F.col("source_import_id").alias("import_id")).agg(
        F.count(F.lit(1)).alias("n_bars_now"), F.min("ts_start_utc").alias("first_ts"),
        F.max("ts_start_utc").alias("last_ts"))
    return (import_runs.select("import_id", "instrument_id", "status", "row_count_inserted")
            .join(per_import, "import_id", "left")
            .select("import_id", "instrument_id", "status", "row_count_inserted",
                    F.coalesce(F.col("n_bars_now"), F.lit(0).cast("bigint")).alias("n_bars_now"),
                    "first_ts", "last_ts"))


def import_run_summary(import_runs: DataFrame) -> DataFrame:
    """Per instrument: runs by outcome, row totals, first and last start, and the latest failure text."""
    failed = F.col("status") == "failed"
    latest_failed = F.when(failed, F.struct("started_at_utc", "import_id"))
    return import_runs.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(failed).alias("n_failed"),
        F.count_if(F.col("finished_at_utc").isNull()).alias("n_unfinished"),
        F.sum("row_count_read").cast("bigint").alias("rows_read"),
        F.sum("row_count_inserted").cast("bigint").alias("rows_inserted"),
        F.sum("row_count_updated").cast("bigint").alias("rows_updated"),
        F.sum("row_count_rejected").cast("bigint").alias("rows_rejected"),
        F.min("started_at_utc").alias("first_started"),
        F.max("started_at_utc").alias("last_started"),
        F.max_by("error_summary", latest_failed).alias("last_error"),
    )


def dataset_overview(instruments: DataFrame, minute_bars: DataFrame, import_runs: DataFrame) -> DataFrame:
    """Per instrument (registered or only stored): coverage of its bars and its latest import."""
    cover = minute_bars.groupBy("instrument_id").agg(
        F.min("ts_start_utc").alias("first_ts"), F.max("ts_start_utc").alias("last_ts"),
        F.min("trading_date_ct_int").alias("first_trading_date"),
        F.max("trading_date_ct_int").alias("last_trading_date"),
        F.count_distinct("ts_start_utc").alias("n_bars"),
        F.count_distinct("trading_date_ct_int").alias("n_days"),
    )
    latest = import_runs.groupBy("instrument_id").agg(
        F.max_by(F.struct("import_id", "status", "started_at_utc"),
                 F.struct("started_at_utc", "import_id")).alias("_last"))
    ids = instruments.select("instrument_id", "symbol")
    zero = F.lit(0).cast("bigint")
    return (ids.join(cover, "instrument_id", "full_outer")
            .join(latest, "instrument_id", "left")
            .select("instrument_id", "symbol", "first_ts", "last_ts", "first_trading_date", "last_trading_date",
                    F.coalesce(F.col("n_bars"), zero).alias("n_bars"),
                    F.coalesce(F.col("n_days"), zero).alias("n_days"),
                    F.col("_last.import_id").alias("last_import_id"),
                    F.col("_last.status").alias("last_import_status"),
                    F.col("_last.started_at_utc").alias("last_import_started")))

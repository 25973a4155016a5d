"""Fixed schemas of the bar store tables and of the vendor load tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


INSTRUMENTS = _s(
    ("instrument_id", LongType(), False),
    ("symbol", StringType(), False),
    ("description", StringType(), True),
    ("tz_exchange", StringType(), False),
)

IMPORT_RUNS = _s(
    ("import_id", LongType(), False),
    ("instrument_id", LongType(), False),
    ("source_name", StringType(), False),
    ("source_hash", StringType(), True),
    ("input_timezone", StringType(), False),
    ("bar_interval_seconds", IntegerType(), False),
    ("merge_policy", StringType(), False),
    ("started_at_utc", LongType(), False),
    ("finished_at_utc", LongType(), True),
    ("ts_min_utc", LongType(), True),
    ("ts_max_utc", LongType(), True),
    ("row_count_read", LongType(), False),
    ("row_count_inserted", LongType(), False),
    ("row_count_updated", LongType(), False),
    ("row_count_rejected", LongType(), False),
    ("status", StringType(), False),
    ("error_summary", StringType(), True),
)

MINUTE_BARS = _s(
    ("instrument_id", LongType(), False),
    ("ts_start_utc", LongType(), False),
    ("trading_date_ct_int", IntegerType(), False),
    ("ct_minute_of_day", IntegerType(), False),
    ("open", DoubleType(), False),
    ("high", DoubleType(), False),
    ("low", DoubleType(), False),
    ("close", DoubleType(), False),
    ("volume", LongType(), False),
    ("trades_count", LongType(), False),
    ("source_import_id", LongType(), True),
)

BARS_30M = _s(
    ("instrument_id", LongType(), False),
    ("bucket_start_utc", LongType(), False),
    ("trading_date_ct_int", IntegerType(), False),
    ("bucket_ct_minute_of_day", IntegerType(), False),
    ("session", StringType(), True),
    ("period_index", IntegerType(), True),
    ("tpo", StringType(), True),
    ("open", DoubleType(), False),
    ("high", DoubleType(), False),
    ("low", DoubleType(), False),
    ("close", DoubleType(), False),
    ("volume", LongType(), False),
    ("trades_count", LongType(), False),
    ("bar_count_1m", IntegerType(), False),
    ("is_complete", IntegerType(), False),
    ("derived_from_import_id", LongType(), True),
)

BAR_LOADS = _s(
    ("load_id", LongType(), False),
    ("file_name", StringType(), False),
    ("symbol", StringType(), False),
    ("input_timezone", StringType(), False),
    ("merge_policy", StringType(), False),
    ("requested_at", TimestampType(), False),
    ("header", ArrayType(StringType()), False),
)

LOAD_ROWS = _s(
    ("load_id", LongType(), False),
    ("file_name", StringType(), False),
    ("line", IntegerType(), False),
    ("cells", ArrayType(StringType()), False),
)

LOAD_MANIFESTS = _s(
    ("load_id", LongType(), False),
    ("record_count", LongType(), True),
)

TIME_WINDOWS = _s(
    ("window_name", StringType(), False),
    ("anchor", StringType(), False),
    ("start_minute_ct", IntegerType(), True),
    ("end_minute_ct", IntegerType(), True),
    ("note", StringType(), True),
)

MISFILED_BARS = _s(
    ("instrument_id", LongType(), False),
    ("ts_start_utc", LongType(), False),
    ("stored_month", IntegerType(), False),
    ("derived_month", IntegerType(), False),
)

DELIVERIES = StructType([
    StructField("load_id", LongType(), False),
    StructField("requested_at", TimestampType(), False),
    StructField("merge_policy", StringType(), False),
    *MINUTE_BARS.fields,
])

BAR_VERSIONS = StructType([
    *MINUTE_BARS.fields,
    StructField("valid_from_load_id", LongType(), True),
    StructField("valid_to_load_id", LongType(), True),
])

PRESENT_MINUTES = _s(
    ("instrument_id", LongType(), False),
    ("trading_date_ct_int", IntegerType(), False),
    ("minutes", ArrayType(IntegerType()), False),
    ("repeated", ArrayType(IntegerType()), False),
    ("shared", ArrayType(ArrayType(IntegerType())), False),
)

APPLIED_LOADS = _s(
    ("load_id", LongType(), False),
    ("requested_at", TimestampType(), False),
    ("instrument_id", LongType(), False),
    ("td_min", IntegerType(), False),
    ("td_max", IntegerType(), False),
)

WITHDRAWN_LOADS = _s(("load_id", LongType(), False))

COUNT_CORRECTIONS = _s(
    ("load_id", LongType(), False),
    ("inserted", LongType(), False),
    ("updated", LongType(), False),
)

REJECTED_RECORDS = _s(
    ("load_id", LongType(), False),
    ("line", IntegerType(), False),
    ("reason", StringType(), False),
)

JOURNAL = _s(
    ("batch", StringType(), False),
    ("stage", StringType(), False),
    ("is_done", BooleanType(), False),
)

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "import_runs": IMPORT_RUNS,
    "minute_bars": MINUTE_BARS,
    "bars_30m": BARS_30M,
    "bar_loads": BAR_LOADS,
    "load_rows": LOAD_ROWS,
    "load_manifests": LOAD_MANIFESTS,
    "time_windows": TIME_WINDOWS,
    "misfiled_bars": MISFILED_BARS,
    "deliveries": DELIVERIES,
    "original_bars": MINUTE_BARS,
    "bar_versions": BAR_VERSIONS,
    "present_minutes": PRESENT_MINUTES,
    "applied_loads": APPLIED_LOADS,
    "withdrawn_loads": WITHDRAWN_LOADS,
    "count_corrections": COUNT_CORRECTIONS,
    "rejected_records": REJECTED_RECORDS,
    "journal": JOURNAL,
}

BAR_KEY = ("instrument_id", "ts_start_utc")
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "trades_count")
BAR_COLUMNS = tuple(f.name for f in MINUTE_BARS.fields)
BARS_30M_COLUMNS = tuple(f.name for f in BARS_30M.fields)

